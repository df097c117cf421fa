"""Price comparisons between cards, sellers and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import identity
from tianguis.functions.text import is_finite
from tianguis.operators import cards as card_ops
from tianguis.operators.analytics import exact_median, valid_cards
from tianguis.session import stored


def price_anomalies(raw: DataFrame, factor: float = 3.0, least: int = 3) -> DataFrame:
    """Cards whose price is more than ``factor`` times above or below the median of their listing.

    Cards with the same listing key form a group, over all seeds and sellers; groups of fewer
    than ``least`` cards have no usual price.
    """
    priced = card_ops.dedup_cards(raw, values=["price_mxn"]).select("seed", "permalink", "price_mxn") \
        .filter(is_finite(F.col("price_mxn")) & (F.col("price_mxn") > 0) & (F.col("permalink") != ""))
    # Stored, because the medians and the comparison with them both read the cards.
    keyed = stored(identity.add_listing_keys(priced, "permalink").filter(F.col("channel_item_id").isNotNull())
                   .select("seed", "permalink", "channel_item_id", "price_mxn"), "priced-cards")
    groups = exact_median(keyed, "channel_item_id", "price_mxn").filter(F.col("n") >= least) \
        .withColumnsRenamed({"median": "median_price", "n": "group_size"})
    ratio = F.col("price_mxn") / F.col("median_price")
    return keyed.join(groups, "channel_item_id").withColumn("ratio", ratio) \
        .filter((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)) \
        .select("seed", "permalink", "channel_item_id", "price_mxn", "median_price", "ratio", "group_size")


def seller_price_position(raw: DataFrame) -> DataFrame:
    """Per seller: its products, how many others offer too, and how its prices compare with theirs.

    An offer is a seller's lowest valid price for a catalog product.  Each offer is compared with
    the lowest of the other sellers: the product's lowest, or the next one for the only seller
    that asks the lowest.
    """
    cards = valid_cards(raw).filter(F.col("seller_id").isNotNull()).select("permalink", "seller_id", "price_mxn")
    offers = identity.add_listing_ids(cards, "permalink").filter(F.col("product_id").isNotNull()) \
        .groupBy("product_id", "seller_id").agg(F.min("price_mxn").alias("offer"))
    marked = offers.join(offers.groupBy("product_id").agg(F.min("offer").alias("low"), F.count("*").alias("sellers")), "product_id")
    rest = marked.groupBy("product_id").agg(F.count_if(F.col("offer") == F.col("low")).alias("at_low"),
                                            F.min(F.when(F.col("offer") > F.col("low"), F.col("offer"))).alias("next"))
    others = F.when((F.col("offer") > F.col("low")) | (F.col("at_low") > 1), F.col("low")).otherwise(F.col("next"))
    compared = marked.join(rest, "product_id").withColumn("others", others)
    return compared.groupBy("seller_id").agg(
        F.count("*").alias("products"), F.count_if(F.col("sellers") > 1).alias("contested"),
        F.count_if(F.col("offer") <= F.col("others")).alias("cheapest"),
        F.avg(F.col("offer") / F.col("others") - 1).alias("mean_gap"))


def channel_price_gaps(store: DataFrame) -> DataFrame:
    """Products stored for several channels or markets, with their cheapest and dearest place.

    Titles with the same set of words are one product.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"))))
    offers = store.filter(is_finite(F.col("sellPriceUsd")) & (F.col("sellPriceUsd") > 0)) \
        .select(F.array_join(words, " ").alias("product"), "channel", "market", "sellPriceUsd", "sellListingId") \
        .filter("product <> ''").groupBy("product", "channel", "market") \
        .agg(F.min(F.struct(F.col("sellPriceUsd").alias("usd"), F.col("sellListingId").alias("id"))).alias("o"))
    lowest = F.min(F.struct("o.usd", "channel", "market", "o.id"))
    highest = F.min(F.struct((-F.col("o.usd")).alias("minus"), F.col("channel"), F.col("market"), F.col("o.id"), F.col("o.usd")))
    found = offers.groupBy("product").agg(F.count("*").cast("int").alias("places"), lowest.alias("b"), highest.alias("s")) \
        .filter("places > 1")
    gap = F.col("s.usd") - F.col("b.usd")
    return found.select("product", "places", *[F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("b", "buy"), ("s", "sell"))
                                               for c in ("channel", "market", "id", "usd")],
                        gap.alias("gap_usd"), (gap / F.col("b.usd")).alias("gap_share"))
