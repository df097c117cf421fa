import os

import pytest

from tianguis.plans import cards, export
from tianguis.streaming import jobs
from tests.helpers import norm


def split_table(spark, src, name, dest, parts):
    """Copy one table into ``parts`` files ordered by a key, so a stream sees several batches."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    df.repartitionByRange(parts, *df.columns[:1]).write.mode("overwrite").parquet(
        os.path.join(dest, f"{name}.parquet"))


@pytest.fixture(scope="module")
def split_folder(spark, sf001, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("split"))
    for name in ["raw_cards", "loose_items"]:
        split_table(spark, sf001, name, dest, 4)
    for name in ["stored_listings", "fx_rates"]:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(
            os.path.join(dest, f"{name}.parquet"))
    return dest


def rows(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_card_stats_stream_equals_batch(spark, split_folder, sf001, tmp_path):
    cols = ["seed", "total", "valid", "needs_enrichment", "ready", "filtered_out"]
    work = str(tmp_path / "cards")
    got = jobs.streaming_card_stats(spark, split_folder, work_dir=work, max_files_per_trigger=1)
    want = cards.card_stats(spark, sf001)
    assert rows(got, cols) == rows(want, cols)
    again = jobs.streaming_card_stats(spark, split_folder, work_dir=work, max_files_per_trigger=1)
    assert rows(again, cols) == rows(want, cols)


def test_export_keys_stream(spark, split_folder, sf001, tmp_path):
    work = str(tmp_path / "export")
    got = jobs.streaming_export_keys(spark, split_folder, work_dir=work, max_files_per_trigger=1)
    new = export.new_listings(spark, sf001)
    want = new.groupBy("channel", "market", "channelItemId").agg({"seq": "min"}) \
        .withColumnRenamed("min(seq)", "first_seq")
    cols = ["channel", "market", "channelItemId", "first_seq"]
    assert rows(got, cols) == rows(want, cols)
    from tianguis.sources.store import ListingStore
    store = ListingStore(spark, os.path.join(work, "store")).read()
    assert store.groupBy("channel", "market", "channelItemId").count().filter("count > 1 and channelItemId != ''") \
        .count() == spark.read.parquet(os.path.join(sf001, "stored_listings.parquet")) \
        .groupBy("channel", "market", "channelItemId").count().filter("count > 1 and channelItemId != ''").count()
    again = jobs.streaming_export_keys(spark, split_folder, work_dir=work, max_files_per_trigger=1)
    assert rows(again, cols) == rows(got, cols)
    assert ListingStore(spark, os.path.join(work, "store")).read().count() == store.count()


def test_card_stats_resume_after_more_files_arrive(spark, sf001, tmp_path):
    cols = ["seed", "total", "valid", "needs_enrichment", "ready", "filtered_out"]
    folder = str(tmp_path / "arriving")
    table = os.path.join(folder, "raw_cards.parquet")
    cards_df = spark.read.parquet(os.path.join(sf001, "raw_cards.parquet"))
    first, second = cards_df.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(table)
    work = str(tmp_path / "work")
    jobs.streaming_card_stats(spark, folder, work_dir=work, max_files_per_trigger=1).collect()
    second.write.mode("append").parquet(table)
    got = jobs.streaming_card_stats(spark, folder, work_dir=work, max_files_per_trigger=1)
    assert rows(got, cols) == rows(cards.card_stats(spark, sf001), cols)


def test_export_keys_resume_after_more_files_arrive(spark, sf001, tmp_path):
    from tianguis.sources.store import ListingStore
    folder = str(tmp_path / "arriving")
    for name in ["stored_listings", "fx_rates"]:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    table = os.path.join(folder, "loose_items.parquet")
    lines = spark.read.parquet(os.path.join(sf001, "loose_items.parquet"))
    first, second = lines.randomSplit([0.5, 0.5], seed=11)
    second.write.parquet(table)
    work = str(tmp_path / "work")
    jobs.streaming_export_keys(spark, folder, work_dir=work, max_files_per_trigger=1).collect()
    first.write.mode("append").parquet(table)
    got = jobs.streaming_export_keys(spark, folder, work_dir=work, max_files_per_trigger=1)
    want = export.new_listings(spark, sf001).groupBy("channel", "market", "channelItemId") \
        .agg({"seq": "min"}).withColumnRenamed("min(seq)", "first_seq")
    cols = ["channel", "market", "channelItemId", "first_seq"]
    assert rows(got, cols) == rows(want, cols)
    stored = ListingStore(spark, os.path.join(work, "store")).read()
    added = stored.join(spark.read.parquet(os.path.join(sf001, "stored_listings.parquet")).select("sellListingId"),
                        "sellListingId", "left_anti")
    assert added.count() == want.count()
    assert added.groupBy("channel", "market", "channelItemId").count().filter("count > 1").count() == 0
