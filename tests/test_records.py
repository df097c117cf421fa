import json

from pyspark.sql import functions as F

from tianguis.functions import records
from tianguis.plans import records as record_jobs
from tianguis.sources import envelopes


def test_conform_item(spark):
    # Made-up item objects with odd types.
    rows = [
        (1, {"permalink": "https://x/MLM1", "title": "ok", "captured_at_utc": "2025-01-01T00:00:00Z",
             "seller_id": "42", "price_mxn": "12.5", "needs_enrichment": "false", "pictures": ["a"],
             "attributes": {"k": 1}, "extra": 5}),
        (2, {"title": 7, "captured_at_utc": "t", "seller_id": 1.5, "pictures": "a.jpg", "currency": None}),
        (3, {"permalink": "p", "title": "t", "captured_at_utc": "c", "needs_enrichment": 1,
             "seller_id": 3.0, "price_mxn": "nan"}),
    ]
    df = spark.createDataFrame([(s, json.dumps(o)) for s, o in rows], "seq long, item string") \
        .withColumn("v", F.parse_json("item"))
    got = {r["seq"]: r for r in records.conform(df, "item", keep=["seq"]).collect()}
    a = got[1]
    assert a["valid"] and a["seller_id"] == 42 and a["price_mxn"] == 12.5 and a["needs_enrichment"] is False
    assert a["currency"] == "MXN" and a["source"] == "mercadolibre_scrape" and a["attributes"] == '{"k":1}'
    assert "extra" not in a.asDict()
    assert sorted(got[2]["errors"]) == sorted(["permalink: missing", "title: wrong type", "seller_id: wrong type",
                                               "currency: null", "pictures: wrong type"])
    c = got[3]
    assert c["needs_enrichment"] is True and c["seller_id"] == 3 and c["errors"] == ["price_mxn: wrong type"]


def test_large_whole_numbers_keep_every_digit(spark):
    texts = {"9007199254740993": 9007199254740993, "-9223372036854775808": -(2 ** 63), "9223372036854775808": None, "7.0": 7, "7.5": None, "1e3": 1000}
    df = spark.createDataFrame([(t, f'{{"seller_id": {t}, "seller_url": "u"}}') for t in texts], "t string, item string") \
        .withColumn("v", F.parse_json("item"))
    assert {r["t"]: r["seller_id"] for r in records.conform(df, "seller", keep=["t"]).collect()} == texts


def test_unpack_documents(spark):
    # Made-up stage outputs, one code-fenced.
    docs = [
        (1, '```json\n{"items": [{"a": 1}, 2], "errors": ["boom", {"url": "u"}]}\n```'),
        (2, '{"title": "bare"}'),
        (3, "[{\"a\": 1}, null]"),
        (4, "   "),
        (5, None),
        (6, "{broken"),
        (7, "42"),
    ]
    df = spark.createDataFrame(docs, "seq long, json string")
    got = sorted((r["seq"], r["index"], r["kind"], r["item"], r["error"])
                 for r in envelopes.unpack(df, "seq", "json").collect())
    assert got == [
        (1, 0, "item", '{"a":1}', None), (1, 1, "error", None, "not an object: 2"),
        (1, 2, "error", None, "boom"), (1, 3, "error", None, '{"url":"u"}'),
        (2, 0, "item", '{"title":"bare"}', None),
        (3, 0, "item", '{"a":1}', None), (3, 1, "error", None, "not an object: null"),
        (6, 0, "error", None, "malformed JSON"),
        (7, 0, "error", None, "not an object: 42"),
    ]


def test_jobs_cover_every_line(spark, odd):
    lines = spark.read.parquet(f"{odd}/loose_items.parquet")
    objects = lines.filter(F.col("json").isNotNull())
    conformed = record_jobs.conform_records(spark, odd)
    assert conformed.select("seq").distinct().count() == conformed.count()
    unpacked = record_jobs.unpack_envelopes(spark, odd)
    nonblank = objects.filter(F.trim("json") != "").count()
    assert unpacked.select("seq").distinct().count() <= nonblank
