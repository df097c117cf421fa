import json
from collections import Counter

import pytest

from tianguis.plans import export
from tianguis.sources.store import ListingStore
from tests import brute_export as B
from tests.helpers import assert_same, duck, norm


def loose(spark, folder):
    return [(r["seq"], r["json"]) for r in spark.read.parquet(f"{folder}/loose_items.parquet").collect()]


def objects(spark, folder):
    out = []
    for seq, line in loose(spark, folder):
        status, text = B.classify(line)
        if status == "object":
            out.append((seq, json.loads(text)))
    return out


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_read_items(spark, folder):
    got = {r["seq"]: (r["status"], r["item"]) for r in export.read_items(spark, folder).collect()}
    want = {seq: B.classify(line) for seq, line in loose(spark, folder)}
    assert got == want
    assert sum(Counter(s for s, _ in got.values()).values()) == len(want)


def test_recover_permalinks(spark, folder):
    got = {r["seq"]: (r["permalink"], r["field"]) for r in export.recover_permalinks(spark, folder).collect()}
    want = {seq: B.recover(obj) for seq, obj in objects(spark, folder)}
    assert got == want


def test_gate_export(spark, folder):
    got = {r["seq"]: (r["skip_reason"], norm(r["price"]), r["permalink"])
           for r in export.gate_export(spark, folder).collect()}
    want = {}
    for seq, obj in objects(spark, folder):
        reason, price, permalink = B.gate(obj)
        want[seq] = (reason, norm(price), permalink)
    assert got == want


def test_recheck_enrichment(spark, folder):
    got = {r["seq"]: r["needs_enrichment"] for r in export.recheck_enrichment(spark, folder).collect()}
    want = {seq: B.recheck(obj) for seq, obj in objects(spark, folder)}
    assert got == want


def _stored(spark, folder):
    rows = spark.read.parquet(f"{folder}/stored_listings.parquet").collect()
    return {(r["channel"], r["market"], r["channelItemId"]) for r in rows}


def test_new_listings_and_summary(spark, folder):
    stored = _stored(spark, folder)
    want, skips, n_items = {}, Counter(), 0
    for seq, obj in objects(spark, folder):
        n_items += 1
        reason, _, permalink = B.gate(obj)
        if reason:
            skips[reason] += 1
            continue
        key = B.key_of(obj, permalink)
        if ("mercadolibre", "MLM", key) not in stored:
            want[seq] = key
    got = {r["seq"]: r["channelItemId"] for r in export.new_listings(spark, folder).collect()}
    assert got == want
    s = export.export_summary(spark, folder).collect()
    assert len(s) == 1
    s = s[0]
    existing = {k for c, m, k in stored if c == "mercadolibre" and m == "MLM" and k}
    assert (s["items"], s["existing_count"], s["new_count"], s["skipped"]) == \
        (n_items, len(existing), len(want), sum(skips.values()))
    assert dict(s["skips"]) == dict(skips)


def test_new_listings_rerun_adds_nothing(spark, folder):
    from tianguis.operators import export as ex
    from tianguis.sources import ndjson
    from tianguis.sources.tables import read_table
    gated = ex.gate_export(ndjson.object_items(read_table(spark, folder, "loose_items")), ex.KEY_FIELDS)
    cands = ex.export_candidates(gated)
    store = read_table(spark, folder, "stored_listings")
    new = ex.new_listings(cands, store)
    grown = store.select("channel", "market", "channelItemId").unionByName(
        new.select("channel", "market", "channelItemId"))
    assert ex.new_listings(cands, grown).count() == 0


def test_to_sell_listings_fields(spark, sf001):
    df = export.to_sell_listings(spark, sf001)
    assert df.columns[:24] == __import__("tianguis.schemas", fromlist=["x"]).SELL_LISTING_FIELDS
    rows = df.collect()
    kept = [seq for seq, obj in objects(spark, sf001) if B.gate(obj)[0] is None]
    assert sorted(r["seq"] for r in rows) == sorted(kept)
    for r in rows:
        assert r["action"] == 1 and r["channel"] == "mercadolibre" and r["market"] == "MLM"
        assert r["fxAsOfDate"] == export.DEFAULT_RUN_TS[:10]
        assert abs(r["sellPriceUsd"] - round(r["sellPriceOriginal"] * r["fxRateToUsd"], 6)) < 1e-6


def test_convert_prices_example(spark):
    from tianguis.operators import fx as fx_ops
    from tianguis.operators import export as ex
    from tianguis.sources import ndjson
    # Made-up rows for the test: one listing priced 1000 MXN and one rate.
    lines = spark.createDataFrame([(1, '{"permalink": "https://www.mercadolibre.com.mx/MLM-123456-x", '
                                       '"title": "Phone", "price_mxn": 1000}')], "seq long, json string")
    rates = spark.createDataFrame([("2026-01-25", 0.05842)], "d string, rate double") \
        .selectExpr("to_date(d) AS asOfDate", "rate")
    gated = ex.gate_export(ndjson.object_items(lines), ex.LISTING_FIELDS)
    out = ex.to_sell_listings(gated, fx_ops.rate_on(rates, "2026-02-01"), "2026-02-01T00:00:00Z").collect()[0]
    assert out["sellPriceUsd"] == 58.42 and out["channelItemId"] == "MLM123456" and out["itemId"] == "MLM123456"
    with pytest.raises(Exception):
        ex.to_sell_listings(gated, fx_ops.rate_on(rates, "2026-02-03"), "2026-02-03T00:00:00Z").collect()


def test_payload_batches(spark, sf001):
    bodies = export.write_payload_batches(spark, sf001, max_rows=7).collect()
    n_objects = len(objects(spark, sf001))
    assert sum(b["n_rows"] for b in bodies) == n_objects
    assert all(0 < b["n_rows"] <= 7 for b in bodies)
    assert len({b["batch_id"] for b in bodies}) == len(bodies)
    total = 0
    for b in bodies:
        parsed = json.loads(b["body"])
        assert list(parsed) == ["sellListings"] and len(parsed["sellListings"]) == b["n_rows"]
        total += b["n_rows"]
    assert total == n_objects


SQL_CASES = [
    ("asof_fx", export.asof_fx, export.ASOF_FX_SQL),
    ("scan_listings", export.scan_listings, export.SCAN_LISTINGS_SQL),
    ("page_listings", export.page_listings, export.PAGE_LISTINGS_SQL),
    ("upsert_listings", export.upsert_listings, export.UPSERT_LISTINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    df = job(spark, folder)
    cols = [c for c in df.columns if c != "sellListingId"] if name == "upsert_listings" else None
    assert_same(df, duck(folder), sql, cols)


def test_export_listings_rerun_adds_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = export.export_listings(spark, sf001, store_root=root).first()
    assert first["new_count"] > 0
    second = export.export_listings(spark, sf001, store_root=root).first()
    assert second["new_count"] == 0
    # Lines with the same key become one stored listing.
    new = export.new_listings(spark, sf001).select("channel", "market", "channelItemId").distinct().count()
    assert first["new_count"] == new
    before = spark.read.parquet(f"{sf001}/stored_listings.parquet").count()
    assert ListingStore(spark, root).read().count() == before + new
