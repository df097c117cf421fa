"""Invariants that hold whatever the data: counts add up and partitioning does not matter."""

import pytest
from pyspark.sql import functions as F

from tianguis.plans import cards, crawl, export
from tests.helpers import spark_rows


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_card_stats_add_up(spark, folder):
    stats = cards.card_stats(spark, folder)
    bad = stats.filter((F.col("total") != F.col("valid") + F.col("filtered_out"))
                       | (F.col("ready") > F.col("valid")) | (F.col("needs_enrichment") > F.col("total")))
    assert bad.count() == 0


def test_export_input_is_emitted_plus_skipped(spark, folder):
    s = export.export_summary(spark, folder).first()
    kept = export.gate_export(spark, folder).filter(F.col("skip_reason").isNull()).count()
    assert s["items"] == kept + s["skipped"]
    assert s["skipped"] == sum(s["skips"].values())
    assert s["new_count"] <= kept


def test_enrichment_accounting(spark, sf001):
    for r in crawl.enrichment_stats(spark, sf001).collect():
        assert r["attempted"] == r["enriched"] + r["errors"]


@pytest.mark.parametrize("job", [cards.card_stats, cards.dedup_cards, cards.top_cards_per_seller,
                                 export.new_listings])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_crawl_run_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        few = spark_rows(crawl.inventory_run(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(crawl.inventory_run(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
