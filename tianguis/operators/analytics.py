"""Catalog analytics over cards: price spread, approximate dashboards, seller groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tianguis.functions import identity
from tianguis.operators import cards as card_ops
from tianguis.operators.graph import connected_components
from tianguis.session import stored


def distinct_listing_ids(raw: DataFrame) -> DataFrame:
    """One row per distinct card permalink with its IDs and kind flags."""
    return identity.add_listing_ids(raw.select("permalink").distinct(), "permalink")


def distinct_listing_keys(raw: DataFrame) -> DataFrame:
    """One row per distinct card permalink with its channel item key and source."""
    return identity.add_listing_keys(raw.select("permalink").distinct(), "permalink") \
        .select("permalink", "channel_item_id", "id_source")


def approx_listings_per_seed(raw: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct listing keys per seed, in one pass.

    A theta sketch keeps up to ``2 ** log_size`` hashes: counts below that are exact, and
    larger ones are off by about 1 % (one standard error) at the default size.  The sketch leaves
    out empty texts, so the empty key enters it as a blank, which no other key is.
    """
    keyed = identity.add_listing_keys(raw.select("seed", "permalink"), "permalink")
    key = F.when(F.col("channel_item_id") == "", " ").otherwise(F.col("channel_item_id"))
    return keyed.groupBy("seed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(key, log_size)), F.lit(0))
        .cast("long").alias("approx_keys"))


def valid_cards(raw: DataFrame) -> DataFrame:
    """Deduplicated cards that break no business rule."""
    return card_ops.with_reason(card_ops.dedup_cards(raw)).filter(F.col("reason").isNull())


def approx_price_median(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median valid card price per seed (rank error at most n / accuracy)."""
    return valid_cards(raw).groupBy("seed").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_mxn", 0.5, accuracy).alias("approx_median"))


def exact_median(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Exact ``median`` of ``value`` per ``group``, and its number of values ``n``, without gathering a group in one task.

    Rows are range-partitioned on ``(group, value)``, so a huge group spans
    many partitions.  Each partition numbers its sorted rows; a small table of
    per-partition segment counts turns those numbers into ranks within the
    group, and only the one or two middle rows of each group are picked.  A filter
    on ``n`` applies before they are looked up.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(group).alias("g"), F.col(value).alias("v")).filter("g IS NOT NULL AND v IS NOT NULL")
    # Stored, because range borders are sampled anew whenever a plan runs again.
    placed = stored(vals.repartitionByRange(n_parts, "g", "v").sortWithinPartitions("g", "v")
                    .select("g", "v", F.spark_partition_id().alias("pid"),
                            F.monotonically_increasing_id().alias("mid")), "ranks")
    segs = placed.groupBy("pid", "g").agg(F.count(F.lit(1)).alias("cnt"), F.min("mid").alias("first_mid"))
    w = Window.partitionBy("g").orderBy("pid")
    segs = (segs.withColumn("before", F.coalesce(F.sum("cnt").over(
                w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy("g"))))
    # 1-based ranks of the middle rows: equal for odd n, adjacent for even n.
    targets = (segs.withColumn("k", F.explode(F.array_distinct(F.array(
                   F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))))
               .filter((F.col("k") > F.col("before")) & (F.col("k") <= F.col("before") + F.col("cnt")))
               .select("g", "n", (F.col("first_mid") + F.col("k") - F.col("before") - 1).alias("mid")))
    middle = placed.select("mid", "v").join(targets, "mid")
    return middle.groupBy("g", "n").agg(F.avg("v").alias("median")).withColumnRenamed("g", group)


def product_price_spread(raw: DataFrame) -> DataFrame:
    """Spread of valid seller-card prices for every catalog product.

    Sellers, cards, minimum, exact median and maximum price per product_id.
    """
    cards = valid_cards(raw).join(card_ops.seller_seeds(raw), "seed", "left_semi")
    priced = identity.add_listing_ids(cards.select("permalink", "seller_id", "price_mxn"), "permalink") \
        .select("product_id", "seller_id", "price_mxn").filter(F.col("product_id").isNotNull())
    spread = priced.groupBy("product_id").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count(F.lit(1)).alias("cards"),
        F.min("price_mxn").alias("min_price"),
        F.max("price_mxn").alias("max_price"))
    median = exact_median(priced, "product_id", "price_mxn").withColumnRenamed("median", "median_price")
    return spread.join(median, "product_id", "left").select(
        "product_id", "sellers", "cards", "min_price", "median_price", "max_price")


def seller_product_groups(raw: DataFrame) -> DataFrame:
    """Group sellers linked, directly or through others, by listing the same catalog product."""
    links = identity.add_listing_ids(raw.filter(F.col("seller_id").isNotNull())
                                     .select("seller_id", "permalink").distinct(), "permalink") \
        .select("seller_id", "product_id").distinct()
    sellers = raw.filter(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    edges = links.filter(F.col("product_id").isNotNull())
    labels = connected_components(sellers, edges, "seller_id", "product_id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "group_id").select("seller_id", "group_id", "size")
