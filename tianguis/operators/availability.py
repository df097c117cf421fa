"""Whether stored listings are still up, as their captured pages tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.functions import identity
from tianguis.operators import pages as pg
from tianguis.session import stored


def listing_availability(store: DataFrame, captures: DataFrame) -> DataFrame:
    """State, last check, last sighting and condition of every stored listing of the site.

    A page that answers with a document shows its listing as available, one that answers 404 or
    410 as gone; other answers say nothing.  A URL names its listing, so the captures are joined to
    the store without their documents first.  Only the pages last seen are parsed.
    """
    has_page = (F.col("status") == 200) & (F.length("html") > 0)
    listings = store.filter((F.col("channel") == profile.CHANNEL) & (F.col("market") == profile.MARKET)
                            & (F.col("channelItemId") != "")).select("sellListingId", "channelItemId")
    telling = identity.add_listing_keys(captures.filter(has_page | F.col("status").isin(404, 410)).select(
        "url", "fetched_at", has_page.alias("is_up")), "url")
    seen = stored(telling.withColumnRenamed("channel_item_id", "channelItemId").join(listings, "channelItemId", "left_semi")
                  .groupBy("channelItemId").agg(F.max("fetched_at").alias("checked_at"), F.max(F.when(F.col("is_up"), F.col("fetched_at"))).alias("last_seen")),
                  "sightings")
    last = stored(telling.filter("is_up").select(F.col("channel_item_id").alias("channelItemId"), "url", "fetched_at").distinct()
                  .join(seen.select("channelItemId", F.col("last_seen").alias("fetched_at")), ["channelItemId", "fetched_at"]), "last-pages")
    pages = captures.filter(has_page).join(last, ["url", "fetched_at"]).select("channelItemId", "html")
    conditions = pg.with_page_facts(pages).groupBy("channelItemId").agg(F.max("facts.condition").alias("condition"))
    state = F.when(F.col("checked_at").isNull(), "unknown") \
        .when(F.col("last_seen") == F.col("checked_at"), "available").otherwise("gone")
    return listings.join(seen, "channelItemId", "left").join(conditions, "channelItemId", "left").select(
        "sellListingId", "channelItemId", state.alias("state"), "checked_at", "last_seen", "condition")
