"""Listing store queries and the upsert merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions.text import strip_ws
from tianguis.session import stored


# Pages that end within so many rows are sorted out directly; later ones are found by ranges.
SORTED_ROWS = 10_000


def scan_listings(store: DataFrame) -> DataFrame:
    """Rows and distinct non-empty keys per (channel, market), plus a grand-total row."""
    key = F.when(F.col("channelItemId") != "", F.col("channelItemId"))
    return store.groupingSets([["channel", "market"], []], "channel", "market").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"))


def listing_id() -> Column:
    """Id of a new listing: 63 bits of a hash of its channel, market and key.

    It does not depend on the ids stored so far, so exports and upserts give a key the same id.
    """
    key = F.concat_ws("\u0001", "channel", "market", "channelItemId")
    return F.xxhash64(key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def page_listings(store: DataFrame, channel: str, market: str, page: int = 1,
                  page_size: int = 50) -> DataFrame:
    """One 1-based page of the listings of a channel and market, with ``totalRows``.

    Rows are ordered by ``channelItemId`` (nulls first) then ``sellListingId``.  For early pages
    every task keeps its first rows only.  For a page far down all rows are placed in ranges of
    that order, and the sizes of the ranges tell which of them hold the page.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    order = [F.col("channelItemId").asc_nulls_first(), F.col("sellListingId").asc()]
    rows = store.filter((F.col("channel") == channel) & (F.col("market") == market)) \
        .select("sellListingId", "channelItemId", "title", "sellPriceOriginal")
    columns = rows.columns
    if page * page_size <= SORTED_ROWS:
        return rows.orderBy(*order).offset((page - 1) * page_size).limit(page_size) \
            .select(*columns, F.lit(rows.count()).cast("bigint").alias("totalRows"))
    ranges = int(store.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "ranges")
    start, before, held, total = (page - 1) * page_size, 0, [], 0
    for r in placed.groupBy("range").count().orderBy("range").collect():
        if total + r["count"] > start and total < start + page_size:
            before = total if not held else before
            held.append(r["range"])
        total += r["count"]
    paged = placed.filter(F.col("range").isin(held)).orderBy(*order).offset(max(start - before, 0)).limit(page_size)
    return paged.select(*columns, F.lit(total).cast("bigint").alias("totalRows"))


def incoming_from_items(items: DataFrame) -> DataFrame:
    """Scraped items as an upsert batch: constant channel and market, stripped key."""
    key = strip_ws(F.col("channel_item_id"))
    return items.select(
        F.lit(profile.CHANNEL).alias("channel"), F.lit(profile.MARKET).alias("market"),
        key.alias("channelItemId"), "title", F.col("price_mxn").alias("sellPriceOriginal"), "seq",
    ).filter(F.col("channelItemId").isNotNull() & (F.col("channelItemId") != ""))


def upsert_listings(store: DataFrame, incoming: DataFrame, run_ts: str) -> DataFrame:
    """Merge ``incoming`` (channel, market, channelItemId, title, sellPriceOriginal, seq)
    into ``store`` and return the complete new snapshot.

    The highest ``seq`` of a key supplies title and price, ``updatedAt`` becomes
    ``run_ts`` and ``createdAt`` stays the stored one (earliest if stored twice).
    Keys only in the store keep the row with the smallest ``sellListingId``.
    Stored rows without a key pass through unchanged.  New keys get the id of
    :func:`listing_id`.
    """
    keys = ["channel", "market", "channelItemId"]
    has_key = F.col("channelItemId").isNotNull() & (F.col("channelItemId") != "")
    keyless = store.filter(~has_key)
    cols = store.columns
    kept = store.filter(has_key).groupBy(*keys).agg(
        F.min_by(F.struct(*[c for c in cols if c not in keys]), "sellListingId").alias("s"),
        F.min("createdAt").alias("first_created"))
    latest = incoming.groupBy(*keys).agg(
        F.max_by(F.struct("title", "sellPriceOriginal"), "seq").alias("b"))
    merged = kept.join(latest, keys, "full_outer")
    in_batch = F.col("b").isNotNull()
    out = merged.select(
        F.coalesce(F.col("s.sellListingId"), listing_id()).alias("sellListingId"),
        *keys,
        F.when(in_batch, F.col("b.title")).otherwise(F.col("s.title")).alias("title"),
        F.when(in_batch, F.col("b.sellPriceOriginal")).otherwise(F.col("s.sellPriceOriginal"))
         .alias("sellPriceOriginal"),
        *[F.col(f"s.{c}").alias(c) for c in cols
          if c not in keys + ["sellListingId", "title", "sellPriceOriginal", "createdAt", "updatedAt"]],
        F.when(in_batch, F.coalesce(F.col("first_created"), F.lit(run_ts)))
         .otherwise(F.col("s.createdAt")).alias("createdAt"),
        F.when(in_batch, F.lit(run_ts)).otherwise(F.col("s.updatedAt")).alias("updatedAt"))
    return out.select(*cols).unionByName(keyless.select(*cols))
