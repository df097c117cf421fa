"""Schemas of the input tables and of the records the jobs produce.

Inputs are read with these schemas instead of inferring them, so a job fails
on a drifted table instead of computing with a wrong type.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REDIRECTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
])

RAW_CARDS = T.StructType([
    T.StructField("permalink", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_mxn", T.DoubleType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("seed", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
])

ITEMS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("up_id", T.StringType()),
    T.StructField("channel_item_id", T.StringType()),
    T.StructField("id_source", T.StringType()),
    T.StructField("needs_enrichment", T.BooleanType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("price_mxn", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("pictures", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.StringType()),
    T.StructField("raw_snippet", T.StringType()),
    T.StructField("captured_at_utc", T.StringType()),
])

LOOSE_ITEMS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("json", T.StringType()),
])

STORED_LISTINGS = T.StructType([
    T.StructField("sellListingId", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("channelItemId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("sellPriceOriginal", T.DoubleType()),
    T.StructField("currencyOriginal", T.StringType()),
    T.StructField("sellPriceUsd", T.DoubleType()),
    T.StructField("fxRateToUsd", T.DoubleType()),
    T.StructField("fxAsOfDate", T.StringType()),
    T.StructField("fulfillmentType", T.StringType()),
    T.StructField("listingTimestamp", T.StringType()),
    T.StructField("unifiedProductId", T.LongType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])

LIMITS = T.StructType([
    T.StructField("max_pages_per_category", T.IntegerType()),
    T.StructField("max_sellers_per_category", T.IntegerType()),
    T.StructField("max_pages_per_seller", T.IntegerType()),
    T.StructField("max_items_total", T.IntegerType()),
])

SCRAPE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("category_urls", T.ArrayType(T.StringType())),
    T.StructField("seed_seller_ids", T.ArrayType(T.LongType())),
    T.StructField("limits", LIMITS),
    T.StructField("persist", T.StructType([T.StructField("mode", T.StringType())])),
])

FX_RATES = T.StructType([
    T.StructField("asOfDate", T.DateType()),
    T.StructField("rate", T.DoubleType()),
])

SELLER_STARTS = T.StructType([
    T.StructField("start_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_listing_url", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("max_cards", T.IntegerType()),
])

SITE_RULES = T.StructType([
    T.StructField("site_order", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("domain_pattern", T.StringType()),
    T.StructField("url_patterns", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("regex", T.StringType())]))),
    T.StructField("category_pattern", T.StringType()),
    T.StructField("search_pattern", T.StringType()),
    T.StructField("market", T.StringType()),
])

TABLES = {
    "captures": CAPTURES,
    "redirects": REDIRECTS,
    "raw_cards": RAW_CARDS,
    "scraped_items": ITEMS,
    "loose_items": LOOSE_ITEMS,
    "stored_listings": STORED_LISTINGS,
    "scrape_requests": SCRAPE_REQUESTS,
    "fx_rates": FX_RATES,
    "site_captures": CAPTURES,
    "site_requests": SCRAPE_REQUESTS,
    "seller_starts": SELLER_STARTS,
    "start_captures": CAPTURES,
    "site_rules": SITE_RULES,
}

# The 24 fields of a sell listing, in the order the listing store expects.
SELL_LISTING_FIELDS = [
    "action", "channel", "market", "channelItemId", "title", "sellPriceOriginal",
    "currencyOriginal", "sellPriceUsd", "fxRateToUsd", "fxAsOfDate", "listingTimestamp",
    "fulfillmentType", "shippingTimeDays", "rating", "reviewsCount", "unifiedProductId",
    "itemId", "upId", "permalink", "image", "condition", "brand", "capturedAtUtc", "attributes",
]
