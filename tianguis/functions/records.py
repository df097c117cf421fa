"""Record conformance: required fields, type coercion, defaults and unknown fields.

A record type is a list of fields, each with a type, whether it is required,
whether it may be null and its default.  Conforming a JSON object (held as a
VARIANT) projects exactly those fields, coerced the way a lax validator
coerces them, and lists every problem in an ``errors`` array, so valid rows
and rejects are two filters of one pass.  Unknown fields are dropped.

Coercion: text fields take JSON strings only; integers take integers, whole
floats and integer text; floats take finite numbers and decimal text; flags
take booleans, 0 and 1 and the words true, false, yes, no, on, off, 1, 0 in
any case; text lists take arrays of strings; objects take JSON objects.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.jsonvals import field, kind
from tianguis.functions.text import DECIMAL_TEXT, is_finite

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
TRUE_WORDS = ["true", "yes", "on", "1", "t", "y"]
FALSE_WORDS = ["false", "no", "off", "0", "f", "n"]


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # string, long, double, boolean, string_list, object
    required: bool = False
    nullable: bool = True
    default: Any = None


SPARK_TYPES = {"string": "string", "long": "bigint", "double": "double", "boolean": "boolean",
               "string_list": "array<string>", "object": "string"}

# Record types of the crawl: a seller reference, a listing card and an item.
RECORD_TYPES = {
    "seller": [
        Field("seller_id", "long", required=True, nullable=False),
        Field("seller_url", "string", required=True, nullable=False),
        Field("source_url", "string"),
    ],
    "card": [
        Field("permalink", "string", required=True, nullable=False),
        Field("title", "string", required=True, nullable=False),
        Field("item_id", "string"), Field("product_id", "string"), Field("up_id", "string"),
        Field("channel_item_id", "string", nullable=False, default=""),
        Field("id_source", "string", nullable=False, default="hash"),
        Field("needs_enrichment", "boolean", nullable=False, default=False),
        Field("seller_id", "long"), Field("price_mxn", "double"),
        Field("currency", "string", nullable=False, default="MXN"),
        Field("filtered_out", "boolean", nullable=False, default=False),
        Field("filtered_reasons", "string_list", nullable=False, default=[]),
    ],
    "item": [
        Field("source", "string", nullable=False, default="mercadolibre_scrape"),
        Field("permalink", "string", required=True, nullable=False),
        Field("title", "string", required=True, nullable=False),
        Field("item_id", "string"), Field("product_id", "string"), Field("up_id", "string"),
        Field("channel_item_id", "string", nullable=False, default=""),
        Field("id_source", "string", nullable=False, default="hash"),
        Field("needs_enrichment", "boolean", nullable=False, default=False),
        Field("seller_id", "long"), Field("price_mxn", "double"),
        Field("currency", "string", nullable=False, default="MXN"),
        Field("condition", "string"), Field("brand", "string"),
        Field("pictures", "string_list"), Field("attributes", "object"),
        Field("raw_snippet", "string"),
        Field("captured_at_utc", "string", required=True, nullable=False),
    ],
}


def _coerce(x: Column, k: Column, ftype: str) -> Column:
    """The variant ``x`` of JSON type ``k`` as a field of type ``ftype``; null if it does not fit."""
    text = F.when(k == "string", F.try_variant_get(x, "$", "string"))
    number = F.when(k == "number", F.try_variant_get(x, "$", "double"))
    if ftype == "string":
        return text
    if ftype == "long":
        # A double holds whole numbers up to 2 ** 53 only, so those written as such are read as they are.
        whole = F.when(k == "number", F.try_variant_get(x, "$", "decimal(38,0)"))
        return (F.when((number == F.floor(number)) & (F.abs(number) < 9.3e18), whole.try_cast("bigint"))
                .when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint")))
    if ftype == "double":
        value = F.coalesce(number, F.when(F.trim(text).rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")))
        return F.when(is_finite(value), value)
    if ftype == "boolean":
        word = F.lower(F.trim(text))
        return (F.when(k == "boolean", F.try_variant_get(x, "$", "boolean"))
                .when((number == 1) | word.isin(*TRUE_WORDS), F.lit(True))
                .when((number == 0) | word.isin(*FALSE_WORDS), F.lit(False)))
    if ftype == "string_list":
        members = F.try_variant_get(x, "$", "array<variant>")
        all_text = F.forall(members, lambda m: kind(m) == "string")
        return F.when((k == "array") & all_text, F.try_variant_get(x, "$", "array<string>"))
    if ftype == "object":
        return F.when(k == "object", F.to_json(x))
    raise ValueError(f"unknown field type {ftype}")


def conform(objs: DataFrame, record_type: str | list[Field], v: str = "v",
            keep: list[str] | None = None) -> DataFrame:
    """Project every object to the record's fields with ``errors`` and ``valid``.

    An absent field takes its default (an error if required); an explicit null
    is an error for a non-nullable field; a value that cannot be coerced is an
    error.  ``keep`` names input columns carried along (such as ``seq``).
    """
    fields = RECORD_TYPES[record_type] if isinstance(record_type, str) else record_type
    keep = keep or []
    # Values, their JSON types and their coerced forms are columns of their own, computed once each.
    raw = objs.select(*keep, *[field(F.col(v), f.name).alias(f"_r_{f.name}") for f in fields])
    typed = raw.select("*", *[kind(F.col(f"_r_{f.name}")).alias(f"_k_{f.name}") for f in fields])
    coerced = typed.select(*keep, *[f"_k_{f.name}" for f in fields], *[
        _coerce(F.col(f"_r_{f.name}"), F.col(f"_k_{f.name}"), f.type).alias(f"_c_{f.name}") for f in fields])
    cols, errs = [], []
    for f in fields:
        k, value = F.col(f"_k_{f.name}"), F.col(f"_c_{f.name}")
        default = F.array() if f.default == [] else F.lit(f.default)
        cols.append(F.when(k.isNull(), default.cast(SPARK_TYPES[f.type])).otherwise(value).alias(f.name))
        errs.append(F.when(k.isNull(), F.lit(f"{f.name}: missing") if f.required else None)
                    .when(k == "null", None if f.nullable else F.lit(f"{f.name}: null"))
                    .when(value.isNull(), F.lit(f"{f.name}: wrong type")))
    out = coerced.select(*keep, *cols, F.array_compact(F.array(*errs)).alias("errors"))
    return out.withColumn("valid", F.size("errors") == 0)
