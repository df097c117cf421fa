"""Hand-traced cases for the business rules, listing identity and timestamp text edits."""

import hashlib

from pyspark.sql import functions as F

from tianguis.functions import identity, rules
from tianguis.functions.timestamps import listing_timestamp

URL = "https://www.mercadolibre.com.mx/MLM-1234567890-x-_JM"


def reasons(spark, rows, **flags):
    df = spark.createDataFrame(rows, "title string, price double, url string")
    out = df.select(rules.filter_reason(F.col("title"), F.col("price"), F.col("url"), **flags).alias("r"))
    return [r["r"] for r in out.collect()]


def test_rules_in_order(spark):
    rows = [
        (None, None, ""),                               # title first, even with no price or URL
        ("  ab \t", 10.0, URL),                         # under three characters once stripped
        ("Phone", 0.0, URL),
        ("Phone", -5.0, URL),
        ("Phone", 10.0, "https://shop.example/x"),
        ("Phone", 10.0, ""),
        ("Celular Reacondicionado", 10.0, URL),
        ("Celular + AirPods", 10.0, URL),
        ("Celular Desbloqueado", 10.0, URL),            # 'bloqueado' is a substring
        ("Phone Unlocked", 10.0, URL),                  # 'locked' is a substring
        ("Taza de cerámica", 10.0, URL),                # 'mica' is a substring
        ("Funda reacondicionada", 10.0, URL),           # refurbished comes before accessory
        ("Phone 256 GB", 10.0, URL),
    ]
    assert reasons(spark, rows) == [
        "missing_title", "missing_title", "missing_price", "missing_price", "invalid_url", "invalid_url",
        "refurbished_not_allowed", "bundle_not_allowed", "carrier_locked_not_allowed",
        "carrier_locked_not_allowed", "accessory_only", "refurbished_not_allowed", None]


def test_allow_flags_turn_rules_off(spark):
    rows = [("Celular Reacondicionado", 10.0, URL), ("Celular + AirPods", 10.0, URL),
            ("Solo Telcel", 10.0, URL), ("Funda Telcel", 10.0, URL)]
    got = reasons(spark, rows, allow_refurbished=True, allow_bundles=True, allow_locked=True)
    assert got == [None, None, None, "accessory_only"]


def test_listing_ids_and_keys(spark):
    cases = [
        ("https://www.mercadolibre.com.mx/x/up/MLMU3000000021", (None, None, "MLMU3000000021", False, True),
         ("MLMU3000000021", "up_id")),
        ("https://www.mercadolibre.com.mx/x/p/MLM10000021#pos=1", (None, "MLM10000021", None, True, False),
         ("MLM10000021", "product_id")),
        ("https://www.mercadolibre.com.mx/MLM-1000000221-x-_JM", ("MLM1000000221", None, None, False, False),
         ("MLM1000000221", "item_id")),
        ("https://www.mercadolibre.com.mx/MLM1000000061", ("MLM1000000061", None, None, False, False),
         ("MLM1000000061", "item_id")),
        ("https://www.mercadolibre.com.mx/x?wid=%4DLM1000000561", ("MLM1000000561", None, None, False, False),
         ("MLM1000000561", "item_id")),
        ("https://www.mercadolibre.com.mx/x/mlm1000000061", (None, None, None, False, False),
         (hashlib.sha1(b"https://www.mercadolibre.com.mx/x/mlm1000000061").hexdigest(), "hash")),
        ("", (None, None, None, False, False), ("", "hash")),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in cases], "permalink string")
    got = {r["permalink"]: r for r in identity.add_listing_keys(df, "permalink").collect()}
    for url, ids, key in cases:
        r = got[url]
        assert (r["item_id"], r["product_id"], r["up_id"], r["is_catalog"], r["is_unified"]) == ids, url
        assert (r["channel_item_id"], r["id_source"]) == key, url


def test_listing_timestamp_is_a_text_edit(spark):
    cases = [("2025-01-01T10:00:00Z", "2025-01-01 10:00:00.000000"),
             ("2025-01-01T10:00:00.5Z", "2025-01-01 10:00:00.5"),
             ("2025-01-01T10:00:00-06:00", "2025-01-01 10:00:00-06:00"),
             ("2025-01-01T10:00:00", "2025-01-01 10:00:00")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t string")
    got = [r["s"] for r in df.select(listing_timestamp(F.col("t")).alias("s")).collect()]
    assert got == [b for _, b in cases]
