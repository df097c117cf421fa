"""What the listing pages of sellers hold: statistics, a sample and the first cards of every walk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.operators import cards as card_ops
from tianguis.operators import crawl
from tianguis.operators import pages as pg
from tianguis.session import materialize

STAT_COLUMNS = ["total", "valid", "needs_enrichment", "ready", "filtered_out"]


def or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)


def seller_results(walks: DataFrame, keys: list[str], facts: DataFrame, redirects: DataFrame, max_cards: Column) -> DataFrame:
    """Per walk: pages, error, card statistics, trackers resolved, sample and top cards.

    ``keys`` name a walk; one of them is ``seller_key``, the seller's id.  A walk with an error has no cards.
    """
    pages = crawl.pages_read(walks, keys).withColumnRenamed("hop", "page_no")
    raw = pages.join(pg.page_cards(facts), "url").select(
        *keys, "page_no", "pos", "permalink", "title", "price_mxn", F.col("seller_key").alias("seller_id"), "currency")
    resolved = materialize(crawl.resolve_redirects(raw, redirects))
    trackers = resolved.groupBy(*keys).agg(F.count_if("is_tracker").alias("trackers_resolved"))
    judged = materialize(card_ops.judged_cards(resolved.withColumn("permalink", F.col("resolved_url")), keys=tuple(keys)))
    top = card_ops.top_cards(judged, max_cards, keys).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "permalink", "title", "price_mxn"))).alias("top_cards"))
    return (crawl.walk_status(walks, keys).join(card_ops.card_stats(judged, keys), keys, "left")
            .join(trackers, keys, "left").join(top, keys, "left")
            .select(*keys, "pages", "error", *[or_zero(c) for c in [*STAT_COLUMNS, "trackers_resolved"]],
                    F.get("top_cards", 0)["permalink"].alias("sample_permalink"),
                    F.coalesce("top_cards", F.array()).alias("top_cards")))


def seller_starts(watch: DataFrame) -> DataFrame:
    """Where the walk of every row of a watch list starts, its fallback and its limits.

    A row's own listing URL wins over the seller's primary one; its category only matters without it.
    """
    explicit = F.nullif(F.col("seller_listing_url"), F.lit(""))
    category = F.coalesce(F.nullif(F.col("category_id"), F.lit("")), F.lit(profile.DEFAULT_SELLER_CATEGORY))
    primary, store = crawl.seller_urls(F.col("seller_id"), category)
    return watch.select(
        "start_id", F.col("seller_id").alias("seller_key"), F.coalesce(explicit, primary).alias("url"),
        F.when(explicit.isNotNull(), crawl.explicit_seller_fallback(explicit, F.col("seller_id"))).otherwise(store).alias("fallback"),
        F.coalesce("max_pages", F.lit(profile.DEFAULT_LIMITS["max_pages_per_seller"])).alias("max_pages"),
        F.coalesce("max_cards", F.lit(profile.MAX_CARDS_PER_SELLER)).alias("max_cards"))
