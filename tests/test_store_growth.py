"""Exports and upserts into one growing store, and jobs over folders that a test builds."""

import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tianguis import schemas
from tianguis.operators import export as ex
from tianguis.operators import store_ops
from tianguis.operators.sequence import previous_value, running_max_before
from tianguis.plans import crawl, export
from tianguis.session import configure, stored
from tianguis.sources import envelopes, ndjson, store
from tianguis.sources.store import ListingStore


def folder_with(spark, scratch, base, table, rows, schema):
    """A folder with the tables of ``base``, but with ``rows`` for ``table``."""
    folder = tempfile.mkdtemp(dir=scratch)
    for name in os.listdir(base):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(base, name), os.path.join(folder, name))
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def lines(first):
    """Three made-up items and a second write of the last one."""
    item = lambda n, title: {"permalink": f"https://www.mercadolibre.com.mx/MLM-{n}", "title": title, "price_mxn": 100}
    items = [item(first, "Taza"), item(first + 1, "Plato"), item(first + 2, "Vaso"), item(first + 2, "Vaso nuevo")]
    return [(seq, json.dumps(i)) for seq, i in enumerate(items)]


def test_store_grows_by_every_export_once(spark, scratch_dir, sf0001):
    root = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "store")
    schema = schemas.TABLES["loose_items"]
    one, two = (folder_with(spark, scratch_dir, sf0001, "loose_items", lines(n), schema) for n in (980000001, 980000101))
    sizes, counts = [], []
    for folder in (one, two, one, two):
        counts.append(export.export_listings(spark, folder, store_root=root).first()["new_count"])
        sizes.append(ListingStore(spark, root).read().count())
    assert counts == [3, 3, 0, 0]
    assert sizes == [sizes[0], sizes[0] + 3, sizes[0] + 3, sizes[0] + 3]
    grown = ListingStore(spark, root).read()
    assert {r.title for r in grown.filter("channelItemId like '%9800001%'").collect()} == {"Taza", "Plato", "Vaso nuevo"}
    assert grown.filter("channelItemId like '%9800%'").count() == 6

    written = export.upsert_listings(spark, one, store_root=root)
    again = ListingStore(spark, root)
    assert again.latest_number() == 2
    assert again.read().count() == written.count()
    assert again.read().filter("channelItemId like '%9800%'").select("sellListingId").distinct().count() == 6


def test_many_deltas_become_a_snapshot(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "MOST_DELTAS", 2)
    root = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "store")
    listing = lambda n: spark.range(n, n + 1).select(*[
        (F.col("id") if f.name == "sellListingId" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.STORED_LISTINGS])
    grown = ListingStore(spark, root)
    assert grown.read().count() == 0
    for n in (1, 2, 3, 3, 1):
        grown.append(listing(n), f"run-{n}")
    assert grown.latest_number() == 1
    assert sorted(r.sellListingId for r in ListingStore(spark, root).read().collect()) == [1, 2, 3]


def test_new_rows_are_compared_without_moving_the_store(spark, scratch_dir, sf0001):
    """Another session's view of the store too: the catalog forgets its table first."""
    root = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "it's a store")
    listings = spark.read.parquet(os.path.join(sf0001, "stored_listings.parquet"))
    ListingStore(spark, root).initialise(listings)
    for table in spark.catalog.listTables():
        if table.name.startswith("snapshot_"):
            spark.sql(f"DROP TABLE {table.name}")
    grown = ListingStore(spark, root)
    assert grown.read().exceptAll(listings.select(*grown.schema.fieldNames())).isEmpty()
    assert grown.read().count() == listings.count()

    new = spark.createDataFrame([("other", "MX", "A"), ("other", "MX", None)], "channel string, market string, channelItemId string")
    rows = stored(listings.select(*new.columns).filter("channelItemId is not null").unionByName(new), "new-rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = grown.missing(rows)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert "Bucketed: true" in plan
        assert sorted(tuple(r) for r in left.fillna("").collect()) == [("other", "MX", ""), ("other", "MX", "A")]
        grown.append(spark.createDataFrame([(1, "other", "MX", "A")], "sellListingId long, channel string, market string, channelItemId string")
                     .select(*[(F.col(f.name) if f.name in ("sellListingId", *new.columns) else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in grown.schema]), "one")
        assert [r.channelItemId for r in grown.missing(rows).collect()] == [None]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pages_of_listings_early_and_late(spark, sf0001, monkeypatch):
    listings = spark.read.parquet(os.path.join(sf0001, "stored_listings.parquet"))
    channel, market = listings.groupBy("channel", "market").count().orderBy(F.desc("count")).first()[:2]
    mine = listings.filter((F.col("channel") == channel) & (F.col("market") == market)).select("channelItemId", "sellListingId").collect()
    want = [r.sellListingId for r in sorted(mine, key=lambda r: (r.channelItemId is not None, r.channelItemId or "", r.sellListingId))]
    for most in (store_ops.SORTED_ROWS, 0):
        monkeypatch.setattr(store_ops, "SORTED_ROWS", most)
        for page in (1, 2, len(want) // 7 + 1, len(want)):
            got = store_ops.page_listings(listings, channel, market, page, 7).collect()
            assert [r.sellListingId for r in got] == want[7 * (page - 1):7 * page]
            assert {r.totalRows for r in got} <= {len(want)}


@pytest.mark.parametrize("fields,reason", [
    ({"price_mxn": False, "price": 5}, "missing_price"),
    ({"price_mxn": [], "price": 5}, "missing_price"),
    ({"price_mxn": "250\n"}, "missing_price"),
    ({"price_mxn": "0", "price": 250}, "missing_price"),
    ({"price_mxn": 0, "price": "250"}, None),
    ({"price_mxn": None, "price": 5}, None),
    ({"price_mxn": 5, "currency": 0}, "invalid_currency"),
    ({"price_mxn": 5, "currency": "MXN "}, "invalid_currency"),
    ({"price_mxn": 5, "currency": ""}, None),
])
def test_gate(spark, fields, reason):
    configure(spark)
    item = json.dumps({"permalink": "https://www.mercadolibre.com.mx/MLM-980000001", "title": "Taza"} | fields)
    lines = spark.createDataFrame([(1, item)], schemas.TABLES["loose_items"])
    assert ex.gate_export(ndjson.object_items(lines)).first()["skip_reason"] == reason


def test_document_with_errors_only(spark):
    docs = spark.createDataFrame([(1, '{"errors": ["no input"]}')], "id int, body string")
    assert [(r.kind, r.error) for r in envelopes.unpack(docs, "id", "body").collect()] == [("error", "no input")]


def test_every_seller_of_a_request_is_walked(spark, scratch_dir, sf0001):
    request = (1, "MX", "mercadolibre", [], list(range(1, 502)), (1, 1, 1, 10), None)
    folder = folder_with(spark, scratch_dir, sf0001, "site_requests", [request], schemas.TABLES["site_requests"])
    assert crawl.seller_inventory(spark, folder).count() == 501
    assert crawl.seller_frontier(spark, folder).count() == 500


def test_look_backs_over_hashed_sequence_numbers(spark):
    rng = random.Random(3)
    rows = sorted((rng.getrandbits(62), rng.choice("ab"), rng.randint(0, 1000)) for _ in range(500))
    df = spark.createDataFrame(rows, "seq long, k string, v int").orderBy(F.rand(1))
    before, last, most = {}, {}, None
    for seq, k, v in rows:
        before[seq] = last.get(k), most
        last[k], most = v, v if most is None else max(most, v)
    assert {r.seq: r.previous for r in previous_value(df, ["k"], "seq", "v").collect()} == {s: b[0] for s, b in before.items()}
    assert {r.seq: r.max_before for r in running_max_before(df, "seq", "v").collect()} == {s: b[1] for s, b in before.items()}
