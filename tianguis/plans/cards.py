"""Card jobs over the ``raw_cards`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.operators import analytics
from tianguis.operators import cards as card_ops
from tianguis.plans import sqlparts as q
from tianguis.session import configure
from tianguis.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "raw_cards")


def classify_listings(spark: SparkSession, folder: str, allow_refurbished: bool = False,
                      allow_bundles: bool = False, allow_locked: bool = False) -> DataFrame:
    """First business rule broken by every card position, or null."""
    return card_ops.classify_listings(_raw(spark, folder), allow_refurbished, allow_bundles, allow_locked)


def flag_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every card position still needs its detail page."""
    return card_ops.flag_enrichment(_raw(spark, folder))


def assemble_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw card as a full card with identity, key, rules and flag."""
    return card_ops.assemble_cards(_raw(spark, folder))


def dedup_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One card per seed and permalink: last values at the first position."""
    return card_ops.dedup_cards(_raw(spark, folder))


def card_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-seed counts of deduplicated cards: total, valid, flagged, ready, filtered."""
    return card_ops.card_stats(card_ops.judged_cards(_raw(spark, folder)))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each category seed: distinct listings and how many pass the rules."""
    return card_ops.category_summary(_raw(spark, folder))


def top_cards_per_seller(spark: SparkSession, folder: str,
                         max_cards: int | None = profile.MAX_CARDS_PER_SELLER) -> DataFrame:
    """Each seller seed's first valid cards; rank 1 is the sample permalink."""
    return card_ops.top_cards_per_seller(_raw(spark, folder), max_cards)


def listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Item, catalog or unified ID of every distinct card permalink."""
    return analytics.distinct_listing_ids(_raw(spark, folder))


def listing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Channel item key and its source field for every distinct card permalink."""
    return analytics.distinct_listing_keys(_raw(spark, folder))


def approx_listings_per_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listing keys per seed (exact for small seeds)."""
    return analytics.approx_listings_per_seed(_raw(spark, folder))


def approx_price_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median valid card price per seed."""
    return analytics.approx_price_median(_raw(spark, folder))


def product_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers, cards and min, median, max valid price of every catalog product."""
    return analytics.product_price_spread(_raw(spark, folder))


def seller_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers grouped into components linked by shared catalog products."""
    return analytics.seller_product_groups(_raw(spark, folder))


_REASON = q.reason_case("title", "price_mxn", "permalink", profile.REFURBISHED_KEYWORDS,
                        profile.BUNDLE_KEYWORDS, profile.LOCKED_KEYWORDS, profile.ACCESSORY_KEYWORDS)

_IDS_CTE = f"""
ids AS (
  SELECT permalink, {q.ITEM_ID} AS item_id, {q.PRODUCT_ID} AS product_id, up AS up_id,
         (up IS NULL AND cat IS NOT NULL) AS is_catalog, (up IS NOT NULL) AS is_unified
  FROM (SELECT permalink, {q.listing_ids_select('permalink')} FROM (SELECT DISTINCT permalink FROM raw_cards))
)"""

LISTING_IDS_SQL = f"WITH {_IDS_CTE} SELECT * FROM ids"

LISTING_KEYS_SQL = f"""WITH {_IDS_CTE}
SELECT permalink,
  coalesce(product_id, up_id, item_id, CASE WHEN permalink <> '' THEN sha1(permalink) END, '') AS channel_item_id,
  CASE WHEN product_id IS NOT NULL THEN 'product_id' WHEN up_id IS NOT NULL THEN 'up_id'
       WHEN item_id IS NOT NULL THEN 'item_id' ELSE 'hash' END AS id_source
FROM ids"""

CLASSIFY_LISTINGS_SQL = f"""
SELECT seed, page_no, pos, reason, reason IS NOT NULL AS filtered_out
FROM (SELECT DISTINCT seed, page_no, pos, title, price_mxn, permalink FROM raw_cards) c,
     LATERAL (SELECT {_REASON} AS reason)"""

FLAG_ENRICHMENT_SQL = f"""WITH {_IDS_CTE}
SELECT c.seed, c.page_no, c.pos,
  (ids.item_id IS NULL OR c.seller_id IS NULL OR ids.is_catalog OR ids.is_unified) AS needs_enrichment
FROM (SELECT DISTINCT seed, page_no, pos, permalink, seller_id FROM raw_cards) c JOIN ids USING (permalink)"""

DEDUP_CARDS_SQL = """
SELECT seed, permalink,
  arg_max_null(title, page_no * 100000000::BIGINT + pos) AS title,
  arg_max_null(price_mxn, page_no * 100000000::BIGINT + pos) AS price_mxn,
  arg_max_null(seller_id, page_no * 100000000::BIGINT + pos) AS seller_id,
  arg_max_null(currency, page_no * 100000000::BIGINT + pos) AS currency,
  arg_min_null(page_no, page_no * 100000000::BIGINT + pos) AS page_no,
  arg_min_null(pos, page_no * 100000000::BIGINT + pos) AS pos,
  count(*)::INTEGER AS occurrences
FROM (SELECT DISTINCT * FROM raw_cards)
GROUP BY seed, permalink"""

JUDGED_CTE = f"""
dedup AS ({DEDUP_CARDS_SQL}),
{_IDS_CTE.strip()},
judged AS (
  SELECT d.*, r.reason, r.reason IS NOT NULL AS filtered_out,
    (ids.item_id IS NULL OR d.seller_id IS NULL OR ids.is_catalog OR ids.is_unified) AS needs_enrichment
  FROM dedup d JOIN ids USING (permalink), LATERAL (SELECT {_REASON} AS reason) r
)"""

CARD_STATS_SQL = f"""WITH {JUDGED_CTE}
SELECT seed, count(*) AS total, count(*) FILTER (WHERE NOT filtered_out) AS valid,
  count(*) FILTER (WHERE needs_enrichment) AS needs_enrichment,
  count(*) FILTER (WHERE NOT filtered_out AND NOT needs_enrichment) AS ready,
  count(*) FILTER (WHERE filtered_out) AS filtered_out
FROM judged GROUP BY seed"""

CATEGORY_SUMMARY_SQL = f"""WITH {JUDGED_CTE},
stats AS (SELECT seed, count(*) AS listings, count(*) FILTER (WHERE NOT filtered_out) AS passing
          FROM judged GROUP BY seed),
seeds AS (SELECT seed, count(*) AS raw_rows, count(DISTINCT page_no) AS pages
          FROM raw_cards GROUP BY seed HAVING count(seller_id) = 0)
SELECT seed, raw_rows, pages, listings, passing,
  CASE WHEN listings > 0 THEN passing::DOUBLE / listings END AS passing_share
FROM seeds JOIN stats USING (seed)"""

TOP_CARDS_PER_SELLER_SQL = f"""WITH {JUDGED_CTE},
ranked AS (
  SELECT seed, seller_id, row_number() OVER (PARTITION BY seed ORDER BY page_no, pos)::INTEGER AS rank,
         permalink, title, price_mxn
  FROM judged WHERE NOT filtered_out
    AND seed IN (SELECT seed FROM raw_cards GROUP BY seed HAVING count(seller_id) > 0))
SELECT *, rank = 1 AS is_sample FROM ranked WHERE rank <= {profile.MAX_CARDS_PER_SELLER}"""

PRODUCT_PRICE_SPREAD_SQL = f"""WITH {JUDGED_CTE}
SELECT ids.product_id, count(DISTINCT j.seller_id) AS sellers, count(*) AS cards,
  min(j.price_mxn) AS min_price, median(j.price_mxn) AS median_price, max(j.price_mxn) AS max_price
FROM judged j JOIN ids USING (permalink)
WHERE j.reason IS NULL AND ids.product_id IS NOT NULL
  AND j.seed IN (SELECT seed FROM raw_cards GROUP BY seed HAVING count(seller_id) > 0)
GROUP BY ids.product_id"""

SELLER_PRODUCT_GROUPS_SQL = f"""WITH RECURSIVE {_IDS_CTE},
links AS (SELECT DISTINCT r.seller_id, ids.product_id FROM raw_cards r JOIN ids USING (permalink)
          WHERE r.seller_id IS NOT NULL AND ids.product_id IS NOT NULL),
adj AS (SELECT DISTINCT a.seller_id AS s, b.seller_id AS t FROM links a JOIN links b USING (product_id)),
sellers AS (SELECT DISTINCT seller_id FROM raw_cards WHERE seller_id IS NOT NULL),
reach(s, t) AS (
  SELECT seller_id, seller_id FROM sellers
  UNION
  SELECT reach.s, adj.t FROM reach JOIN adj ON reach.t = adj.s),
grp AS (SELECT s AS seller_id, min(t) AS group_id FROM reach GROUP BY s)
SELECT seller_id, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM grp"""
