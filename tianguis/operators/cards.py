"""Card operators: assembly, rules, dedup, per-seed statistics and top cards.

A card row carries ``seed`` (the listing it came from), ``page_no`` and
``pos`` so that "first" and "last" have a meaning without relying on row
order.  Rows equal in ``(seed, page_no, pos)`` are copies of one card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions import identity, rules

CARD_VALUE_FIELDS = ["title", "price_mxn", "seller_id", "currency"]


def unique_positions(raw: DataFrame, columns: list[str], keys: tuple[str, ...] = ("seed",)) -> DataFrame:
    """One row per card position: copies collapse through a hash distinct."""
    lead = list(keys) + ["page_no", "pos"]
    keep = lead + [c for c in columns if c not in lead]
    return raw.select(*keep).distinct()


def with_reason(cards: DataFrame, allow_refurbished: bool = False, allow_bundles: bool = False,
                allow_locked: bool = False) -> DataFrame:
    """Add ``reason`` (first broken rule or null) and ``filtered_out``."""
    reason = rules.filter_reason(F.col("title"), F.col("price_mxn"), F.col("permalink"),
                                 allow_refurbished, allow_bundles, allow_locked)
    return (cards.withColumn("reason", reason)
            .withColumn("filtered_out", F.col("reason").isNotNull()))


def with_enrichment_flag(cards: DataFrame) -> DataFrame:
    """Add ``needs_enrichment`` from the card URL's identity and its seller."""
    ided = identity.add_listing_ids(cards, "permalink", prefix="_i_")
    return ided.withColumn("needs_enrichment", rules.needs_enrichment(
        F.col("_i_item_id"), F.col("seller_id"), F.col("_i_is_catalog"), F.col("_i_is_unified"))) \
        .drop("_i_item_id", "_i_product_id", "_i_up_id", "_i_is_catalog", "_i_is_unified")


def classify_listings(raw: DataFrame, allow_refurbished: bool = False, allow_bundles: bool = False,
                      allow_locked: bool = False) -> DataFrame:
    """Label every card position with the first business rule it breaks."""
    cards = unique_positions(raw, ["title", "price_mxn", "permalink"])
    return with_reason(cards, allow_refurbished, allow_bundles, allow_locked).select(
        "seed", "page_no", "pos", "reason", "filtered_out")


def flag_enrichment(raw: DataFrame) -> DataFrame:
    """Mark every card position that still needs its detail page."""
    cards = unique_positions(raw, ["permalink", "seller_id"])
    return with_enrichment_flag(cards).select("seed", "page_no", "pos", "needs_enrichment")


def assemble_cards(raw: DataFrame, allow_refurbished: bool = False, allow_bundles: bool = False,
                   allow_locked: bool = False) -> DataFrame:
    """Raw cards to full cards: identity, key, rules and enrichment flag; drops nothing.

    Identity is taken from the URL before its fragment is cut; the card keeps
    the URL without fragment.
    """
    keyed = identity.add_listing_keys(raw, "permalink")
    reason = rules.filter_reason(F.col("title"), F.col("price_mxn"), F.col("permalink"),
                                 allow_refurbished, allow_bundles, allow_locked)
    return keyed.select(
        F.substring_index(F.col("permalink"), "#", 1).alias("permalink"),
        "title", "item_id", "product_id", "up_id", "channel_item_id", "id_source",
        rules.needs_enrichment(F.col("item_id"), F.col("seller_id"), F.col("is_catalog"),
                               F.col("is_unified")).alias("needs_enrichment"),
        "seller_id", "price_mxn",
        F.coalesce(F.col("currency"), F.lit(profile.CURRENCY)).alias("currency"),
        reason.isNotNull().alias("filtered_out"),
        F.when(reason.isNotNull(), F.array(reason)).otherwise(
            F.array().cast("array<string>")).alias("filtered_reasons"),
        "seed", "page_no", "pos",
    )


def dedup_cards(raw: DataFrame, keys: tuple[str, ...] = ("seed",), values: list[str] = CARD_VALUE_FIELDS) -> DataFrame:
    """One card per ``(seed, permalink)``: values of the last occurrence, position of the first.

    Occurrences are ordered by ``(page_no, pos)``; copies count once.  A permalink repeated across
    a whole seed is reduced before it is shuffled.  Only ``values`` are carried along.  Copies do not
    change a minimum or maximum, so Spark leaves out the step that removes them, and its shuffle,
    for jobs that do not read ``occurrences``.
    """
    positions = unique_positions(raw, ["permalink", *values], keys)
    at = ["page_no", "pos"]
    grouped = positions.groupBy(*keys, "permalink").agg(
        F.max(F.struct(*at, *values)).alias("last"),
        F.min(F.struct(*at)).alias("first"),
        F.count(F.lit(1)).cast("int").alias("occurrences"),
    )
    return grouped.select(
        *keys, "permalink",
        *[F.col("last")[c].alias(c) for c in values],
        F.col("first.page_no").alias("page_no"), F.col("first.pos").alias("pos"),
        "occurrences",
    )


def judged_cards(raw: DataFrame, allow_refurbished: bool = False, allow_bundles: bool = False,
                 allow_locked: bool = False, keys: tuple[str, ...] = ("seed",)) -> DataFrame:
    """Deduplicated cards with ``reason``, ``filtered_out`` and ``needs_enrichment``."""
    cards = dedup_cards(raw, keys)
    return with_enrichment_flag(with_reason(cards, allow_refurbished, allow_bundles, allow_locked))


def card_stats(judged: DataFrame, group: str | list[str] = "seed") -> DataFrame:
    """Per seed: total, valid, needs_enrichment, ready and filtered_out card counts."""
    return judged.groupBy(*([group] if isinstance(group, str) else group)).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("filtered_out")).alias("valid"),
        F.count_if(F.col("needs_enrichment")).alias("needs_enrichment"),
        F.count_if(~F.col("filtered_out") & ~F.col("needs_enrichment")).alias("ready"),
        F.count_if(F.col("filtered_out")).alias("filtered_out"),
    )


def seed_profile(raw: DataFrame) -> DataFrame:
    """Per seed: raw row count, distinct pages and whether any row has a seller."""
    return raw.groupBy("seed").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("page_no").alias("pages"),
        (F.count("seller_id") > 0).alias("has_seller"),
    )


def seller_seeds(raw: DataFrame) -> DataFrame:
    """Seeds with at least one row that carries a seller."""
    return raw.groupBy("seed").agg((F.count("seller_id") > 0).alias("has_seller")) \
        .filter(F.col("has_seller")).select("seed")


def category_summary(raw: DataFrame) -> DataFrame:
    """For each category seed: raw rows, pages, distinct listings and how many pass the rules."""
    stats = card_stats(judged_cards(raw))
    seeds = seed_profile(raw).filter(~F.col("has_seller"))
    return seeds.join(stats, "seed").select(
        "seed", "raw_rows", "pages",
        F.col("total").alias("listings"),
        F.col("valid").alias("passing"),
        F.try_divide(F.col("valid").cast("double"), F.col("total").cast("double")).alias("passing_share"),
    )


def top_cards(judged: DataFrame, max_cards: Column | int | None = profile.MAX_CARDS_PER_SELLER,
              group: str | list[str] = "seed") -> DataFrame:
    """Each group's first valid cards in page order, ranked from 1; rank 1 is the sample.

    The rank filter lets Spark cut each group to ``max_cards`` rows on the map
    side before the shuffle, so one huge seller costs no more than a small one.
    """
    valid = judged.filter(~F.col("filtered_out"))
    w = Window.partitionBy(*([group] if isinstance(group, str) else group)).orderBy("page_no", "pos")
    ranked = valid.withColumn("rank", F.row_number().over(w))
    if max_cards is not None:
        ranked = ranked.filter(F.col("rank") <= max_cards)
    return ranked.withColumn("is_sample", F.col("rank") == 1)


def top_cards_per_seller(raw: DataFrame, max_cards: int | None = profile.MAX_CARDS_PER_SELLER) -> DataFrame:
    """Top valid cards of every seller seed, with the sample flag on rank 1."""
    ranked = top_cards(judged_cards(raw), max_cards)
    return ranked.join(seller_seeds(raw), "seed", "left_semi").select(
        "seed", "seller_id", "rank", "permalink", "title", "price_mxn", "is_sample")
