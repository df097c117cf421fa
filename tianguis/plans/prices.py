"""Price and product jobs over ``raw_cards``, ``stored_listings`` and ``captures``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tianguis.operators import availability, matching, offers, prices
from tianguis.plans.cards import DEDUP_CARDS_SQL, JUDGED_CTE, LISTING_IDS_SQL, LISTING_KEYS_SQL
from tianguis.session import configure, new_work_dir
from tianguis.sources.tables import read_table


def price_anomalies(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Cards priced far from the usual price of the same listing, to look at before they are stored."""
    configure(spark)
    return prices.price_anomalies(read_table(spark, folder, "raw_cards"), factor)


def seller_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """How each seller's prices compare with those of other sellers of the same catalog products."""
    configure(spark)
    return prices.seller_price_position(read_table(spark, folder, "raw_cards"))


def channel_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Where a product that several channels or markets list is cheapest and dearest."""
    configure(spark)
    return prices.channel_price_gaps(read_table(spark, folder, "stored_listings"))


def match_catalog_products(spark: SparkSession, folder: str, min_similarity: float = 0.8) -> DataFrame:
    """Cards that name no catalog product, linked to the product with the most similar title."""
    configure(spark)
    return matching.match_catalog_products(read_table(spark, folder, "raw_cards"), min_similarity)


def listing_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the page of every stored listing is still up, and when it was last seen."""
    configure(spark)
    return availability.listing_availability(read_table(spark, folder, "stored_listings"),
                                             read_table(spark, folder, "captures"))


def expected_prices(spark: SparkSession, folder: str, factor: float = 3.0, model_root: str | None = None) -> DataFrame:
    """What every offer should cost by its title, and whether its price is far from that.

    The models are kept at ``model_root``, a new folder beside the session's checkpoints by default.
    """
    configure(spark)
    return offers.expected_prices(read_table(spark, folder, "offers"), model_root or new_work_dir(spark, "price-models"), factor)


def price_new_offers(spark: SparkSession, folder: str, model_root: str, factor: float = 3.0) -> DataFrame:
    """Score offers by the models that ``expected_prices`` has kept, without learning again."""
    configure(spark)
    return offers.score_offers(offers.usable_offers(read_table(spark, folder, "offers")), model_root, factor=factor)


PRICE_ANOMALIES_SQL = f"""
WITH d AS ({DEDUP_CARDS_SQL}), k AS ({LISTING_KEYS_SQL}),
c AS (SELECT d.seed, d.permalink, k.channel_item_id, d.price_mxn FROM d JOIN k USING (permalink)
      WHERE isfinite(d.price_mxn) AND d.price_mxn > 0 AND d.permalink <> ''),
g AS (SELECT channel_item_id, median(price_mxn) AS median_price, count(*) AS group_size
      FROM c GROUP BY channel_item_id HAVING count(*) >= 3)
SELECT seed, permalink, channel_item_id, price_mxn, median_price, price_mxn / median_price AS ratio, group_size
FROM c JOIN g USING (channel_item_id)
WHERE price_mxn / median_price > 3 OR price_mxn / median_price < 1 / 3.0::DOUBLE"""

SELLER_PRICE_POSITION_SQL = f"""
WITH {JUDGED_CTE},
o AS (SELECT ids.product_id, j.seller_id, min(j.price_mxn) AS offer FROM judged j JOIN ids USING (permalink)
      WHERE j.reason IS NULL AND j.seller_id IS NOT NULL AND ids.product_id IS NOT NULL GROUP BY ALL),
p AS (SELECT a.product_id, a.seller_id, a.offer, min(b.offer) AS others
      FROM o a LEFT JOIN o b ON a.product_id = b.product_id AND a.seller_id <> b.seller_id GROUP BY ALL)
SELECT seller_id, count(*) AS products, count(others) AS contested,
       count(*) FILTER (WHERE offer <= others) AS cheapest, avg(offer / others - 1) AS mean_gap
FROM p GROUP BY seller_id"""

CHANNEL_PRICE_GAPS_SQL = r"""
WITH l AS (SELECT array_to_string(list_sort(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))), ' ')
                  AS product, channel, market, sellPriceUsd AS usd, sellListingId AS id
           FROM stored_listings WHERE isfinite(sellPriceUsd) AND sellPriceUsd > 0 AND title IS NOT NULL),
o AS (SELECT product, channel, market, min(usd) AS usd, arg_min(id, (usd, id)) AS id FROM l WHERE product <> '' GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY product) AS places,
             row_number() OVER (PARTITION BY product ORDER BY usd, channel, market) AS low,
             row_number() OVER (PARTITION BY product ORDER BY usd DESC, channel, market) AS high FROM o)
SELECT b.product, b.places, b.channel AS buy_channel, b.market AS buy_market, b.id AS buy_id, b.usd AS buy_usd,
       s.channel AS sell_channel, s.market AS sell_market, s.id AS sell_id, s.usd AS sell_usd,
       s.usd - b.usd AS gap_usd, (s.usd - b.usd) / b.usd AS gap_share
FROM r b JOIN r s ON b.product = s.product AND b.low = 1 AND s.high = 1 WHERE b.places > 1"""


MATCH_CATALOG_PRODUCTS_SQL = rf"""
WITH d AS ({DEDUP_CARDS_SQL}), ids AS ({LISTING_IDS_SQL}),
c AS (SELECT d.seed, d.permalink, ids.product_id,
             list_sort(list_distinct(regexp_extract_all(lower(d.title), '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS words
      FROM d JOIN ids USING (permalink) WHERE d.title IS NOT NULL),
a AS (SELECT DISTINCT words FROM c WHERE product_id IS NULL AND permalink <> '' AND len(words) > 0),
b AS (SELECT words, min(product_id) AS product_id FROM c WHERE product_id IS NOT NULL AND len(words) > 0 GROUP BY words),
s AS (SELECT a.words, b.product_id, len(list_intersect(a.words, b.words)) AS shared,
             len(a.words) + len(b.words) - shared AS either FROM a, b),
m AS (SELECT words, product_id, shared / either AS similarity FROM s WHERE shared / either >= 0.8
      QUALIFY row_number() OVER (PARTITION BY words ORDER BY shared / either DESC, product_id) = 1)
SELECT c.seed, c.permalink, m.product_id, m.similarity FROM c JOIN m USING (words)
WHERE c.product_id IS NULL AND c.permalink <> ''"""
