"""Row-by-row Python statements of the export rules, used to check the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import math
import re

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ALIASES = ["permalink", "url", "item_url", "detail_url"]
HINTS = ["/MLM", "/p/", "/up/"]


def _reject_constant(name):
    raise ValueError(name)


def classify(line):
    if line is None or line.strip() == "":
        return "blank", None
    s = line.strip()
    try:
        val = json.loads(s, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if isinstance(val, dict):
        return "object", s
    return "other", None


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def recover(obj):
    for name in ALIASES:
        v = obj.get(name)
        if isinstance(v, str) and v != "":
            p = v.strip()
            if p:
                return p, name
            break
    for k, v in obj.items():
        if isinstance(v, str) and "mercadolibre" in v.lower() and any(h in v for h in HINTS):
            return v, k
    return None, None


def parse_price(raw):
    if is_num(raw):
        f = float(raw)
        return f if math.isfinite(f) else None
    if isinstance(raw, str) and DECIMAL.fullmatch(raw):
        f = float(raw)
        return f if math.isfinite(f) else None
    return None


def raw_price(obj):
    pm = obj.get("price_mxn")
    return pm if pm else obj.get("price")


def gate(obj):
    permalink, _ = recover(obj)
    if not permalink:
        return "missing_permalink", None, permalink
    title = obj.get("title")
    title = title.strip() if isinstance(title, str) else ""
    if len(title) < 3:
        return "invalid_payload", None, permalink
    price = parse_price(raw_price(obj))
    if price is None or price <= 0:
        return "missing_price", None, permalink
    cur = obj.get("currency")
    cur = "MXN" if not cur else (cur.upper() if isinstance(cur, str) else None)
    if cur != "MXN":
        return "invalid_currency", None, permalink
    return None, price, permalink


def recheck(obj):
    attrs = obj.get("attributes")
    if isinstance(attrs, str):
        try:
            attrs = json.loads(attrs)
        except ValueError:
            attrs = None
    jsonld = attrs.get("jsonld") if isinstance(attrs, dict) else None
    has = isinstance(jsonld, (dict, list)) and len(jsonld) > 0
    flag_false = obj.get("needs_enrichment") is False
    present = raw_price(obj) is not None
    return not (has or flag_false or present)


def _s(obj, k):
    v = obj.get(k)
    if not isinstance(v, str):
        return None
    v = v.strip()
    return v or None


def key_of(obj, permalink):
    url = (permalink or "").strip()
    item, prod, up = _s(obj, "item_id"), _s(obj, "product_id"), _s(obj, "up_id")
    key, src = _s(obj, "channel_item_id"), _s(obj, "id_source") or "hash"
    if key and src in ("product_id", "up_id", "item_id", "hash"):
        return key
    if item is None and prod is None and up is None and url:
        m = re.search(r"(?i)/up/(MLMU[0-9]+)", url)
        if m:
            up = m.group(1)
        else:
            m = re.search(r"(?i)/p/(MLM[0-9]+)", url)
            if m:
                prod = m.group(1)
            else:
                m = re.search(r"/MLM-([0-9]{6,15})", url)
                if m:
                    item = "MLM" + m.group(1)
                else:
                    m = re.search(r"(?i)(MLM[0-9]{6,15})", url)
                    if m:
                        item = m.group(1)
    if prod or up or item:
        return prod or up or item
    return hashlib.sha1(url.encode("utf-8")).hexdigest() if url else ""
