"""Export jobs over ``loose_items``, ``fx_rates`` and ``stored_listings``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis import profile
from tianguis.operators import export as ex
from tianguis.operators import fx as fx_ops
from tianguis.operators import store_ops
from tianguis.session import configure, new_work_dir, stored
from tianguis.sources import ndjson
from tianguis.sources.tables import read_table

# Run time used when a job is not given one: exports are reproducible only
# when the clock is a parameter.
DEFAULT_RUN_TS = "2026-02-01T00:00:00Z"


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return ndjson.object_items(read_table(spark, folder, "loose_items"))


def _gated(spark: SparkSession, folder: str, fields: list[str] = ex.GATE_FIELDS) -> DataFrame:
    return ex.gate_export(_objects(spark, folder), fields)


def read_items(spark: SparkSession, folder: str, out_root: str | None = None,
               ndjson_path: str | None = None) -> DataFrame:
    """Status of every NDJSON line (blank, malformed, object, other) and the object text.

    Object lines are also written as ``items`` and the others as ``rejects`` under ``out_root``,
    a new folder beside the session's checkpoints by default.  The lines come from
    ``loose_items``, or from NDJSON files where ``ndjson_path`` names them.
    """
    configure(spark)
    lines = ndjson.read_text_lines(spark, ndjson_path) if ndjson_path else read_table(spark, folder, "loose_items")
    parsed = stored(ndjson.read_items(lines), "lines")
    root = out_root or new_work_dir(spark, "items")
    ndjson.split_items(parsed, f"{root}/items", f"{root}/rejects")
    return parsed


def recover_permalinks(spark: SparkSession, folder: str) -> DataFrame:
    """The URL of every object line and the field it was found in."""
    return ex.recover_permalinks(_objects(spark, folder)).select("seq", "permalink", "field")


def gate_export(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """First failed export check of every object line, and the price of kept ones.

    The rejects (seq, reason, permalink) are also written to ``rejects_path``, a new folder
    beside the session's checkpoints by default.
    """
    gated = stored(_gated(spark, folder).select("seq", "skip_reason", "price", "permalink"), "gated")
    gated.filter(F.col("skip_reason").isNotNull()).select("seq", F.col("skip_reason").alias("reason"), "permalink") \
        .write.parquet(rejects_path or new_work_dir(spark, "rejects"))
    return gated


def recheck_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The export's needs-enrichment flag of every object line."""
    return ex.recheck_enrichment(_objects(spark, folder)).select("seq", "needs_enrichment")


def asof_fx(spark: SparkSession, folder: str, default_rate: float | None = None) -> DataFrame:
    """The rate serving every calendar day, its date and whether it was published."""
    configure(spark)
    return fx_ops.asof_fx(read_table(spark, folder, "fx_rates"), default_rate)


def _rate(spark: SparkSession, folder: str, run_ts: str, default_rate: float | None) -> DataFrame:
    return fx_ops.rate_on(read_table(spark, folder, "fx_rates"), run_ts[:10], default_rate)


def convert_prices(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                   default_rate: float | None = None) -> DataFrame:
    """USD price, rate and rate date of every exportable object line."""
    kept = _gated(spark, folder).filter(F.col("skip_reason").isNull())
    out = ex.convert_prices(kept, _rate(spark, folder, run_ts, default_rate), run_ts[:10])
    return out.select("seq", "sellPriceOriginal", "sellPriceUsd", "fxRateToUsd", "fxAsOfDate", "rate_date")


def to_sell_listings(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                     default_rate: float | None = None) -> DataFrame:
    """The 24-field sell listing of every exportable object line."""
    kept = _gated(spark, folder, ex.LISTING_FIELDS).filter(F.col("skip_reason").isNull())
    return ex.to_sell_listings(kept, _rate(spark, folder, run_ts, default_rate), run_ts)


def new_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Exportable lines whose key is not stored under the same channel and market."""
    cands = ex.export_candidates(_gated(spark, folder, ex.KEY_FIELDS))
    store = read_table(spark, folder, "stored_listings")
    return ex.new_listings(cands, store).select("seq", "channel", "market", "channelItemId")


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Items, stored keys, new rows, skipped rows and skips per reason of an export."""
    objs = _objects(spark, folder)
    gated = ex.gate_export(objs, ex.KEY_FIELDS)
    store = read_table(spark, folder, "stored_listings")
    new = ex.new_listings(ex.export_candidates(gated), store)
    return ex.export_summary(objs, gated, new, store)


def preview_export(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                   default_rate: float | None = None) -> DataFrame:
    """Dry run: totals, the first two listings and every skip; writes nothing."""
    return ex.preview_export(_gated(spark, folder, ex.LISTING_FIELDS), _rate(spark, folder, run_ts, default_rate), run_ts)


def write_payload_batches(spark: SparkSession, folder: str, max_rows: int = 500,
                          out_path: str | None = None) -> DataFrame:
    """Request bodies ``{"sellListings": [...]}`` of at most ``max_rows`` objects each.

    With ``out_path`` every body is also written as one line of text.
    """
    from tianguis.sources.sinks import payload_batches
    bodies = payload_batches(_objects(spark, folder), max_rows)
    if out_path:
        bodies.select("body").write.text(out_path)
    return bodies


def scan_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and distinct keys per channel and market, with a total row."""
    configure(spark)
    return store_ops.scan_listings(read_table(spark, folder, "stored_listings"))


def page_listings(spark: SparkSession, folder: str, channel: str = profile.CHANNEL,
                  market: str = profile.MARKET, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of stored listings for a channel and market, with the total count."""
    configure(spark)
    return store_ops.page_listings(read_table(spark, folder, "stored_listings"), channel, market,
                                   page, page_size)


def upsert_listings(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                    store_root: str | None = None) -> DataFrame:
    """Merge the scraped items into the listing store by channel, market and key.

    The merged store is written as a new complete snapshot under ``store_root`` and returned
    from there.  Without it a new store is started from ``stored_listings``.
    """
    configure(spark)
    store = open_store(spark, folder, store_root)
    incoming = store_ops.incoming_from_items(read_table(spark, folder, "scraped_items"))
    store.commit(store_ops.upsert_listings(store.read(), incoming, run_ts))
    return store.read().select("channel", "market", "channelItemId", "title", "sellPriceOriginal",
                               "createdAt", "updatedAt", "sellListingId")


def append_new_listings(store, listings: DataFrame, run_ts: str, name: str) -> tuple[DataFrame, int]:
    """Append one listing for each key that the store does not hold yet, as one delta.

    Of listings with equal keys the one with the highest ``seq`` is stored; listings
    without a key are not.  Returns the appended listings, read back from storage, and how many
    the store took.  A repeated call finds its keys stored and adds nothing.
    """
    keys = ["channel", "market", "channelItemId"]
    rest = [c for c in listings.columns if c not in keys]
    missing = store.missing(listings.filter("channelItemId <> ''"))
    new = stored(missing.groupBy(*keys).agg(F.max_by(F.struct(*rest), "seq").alias("l")).select(*keys, "l.*"), "new-listings")
    rows = new.select(
        store_ops.listing_id().alias("sellListingId"), "channel", "market",
        "channelItemId", "title", "sellPriceOriginal", "currencyOriginal", "sellPriceUsd", "fxRateToUsd",
        "fxAsOfDate", "fulfillmentType", "listingTimestamp", "unifiedProductId",
        F.lit(run_ts).alias("createdAt"), F.lit(run_ts).alias("updatedAt"))
    return new, 0 if new.isEmpty() else store.append(rows, f"{name}-{uuid.uuid4().hex}")


def open_store(spark: SparkSession, folder: str, store_root: str | None):
    """The listing store at ``store_root`` (a new one in the checkpoint folder when None),
    seeded from ``stored_listings`` when it has no snapshot yet."""
    from tianguis.sources.store import ListingStore
    if store_root is None:
        store_root = new_work_dir(spark, "listing-store")
    store = ListingStore(spark, store_root)
    if store.latest_number() is None:
        store.initialise(read_table(spark, folder, "stored_listings"))
    return store


def export_listings(spark: SparkSession, folder: str, store_root: str | None = None,
                    run_ts: str = DEFAULT_RUN_TS, default_rate: float | None = None) -> DataFrame:
    """Incremental export of the loose items into a listing store; returns its summary.

    Exportable items become USD-priced sell listings; those whose key
    (channel, market, channelItemId) the store does not hold yet are appended
    to it as one delta named after the run.  ``store_root`` names the store;
    without it a new store is started in the session's checkpoint folder from
    the ``stored_listings`` snapshot.  Running the same export again adds
    nothing, because its listings are then stored.  ``new_count`` is by how many rows the store grew.
    """
    configure(spark)
    store = open_store(spark, folder, store_root)
    objs = _objects(spark, folder)
    gated = ex.gate_export(objs, ex.LISTING_FIELDS)
    listings = ex.to_sell_listings(gated.filter(F.col("skip_reason").isNull()),
                                   _rate(spark, folder, run_ts, default_rate), run_ts)
    current = store.read()
    new, appended = append_new_listings(store, listings, run_ts, "export")
    summary = ex.export_summary(objs, gated, new, current)
    return summary.withColumns({"new_count": F.lit(appended).cast("long"), "store_root": F.lit(store.root)})


ASOF_FX_SQL = """
WITH rates AS (SELECT asOfDate, max(rate) AS rate FROM fx_rates WHERE rate IS NOT NULL GROUP BY asOfDate),
days AS (SELECT unnest(generate_series((SELECT min(asOfDate) FROM fx_rates),
                                       (SELECT max(asOfDate) FROM fx_rates) + INTERVAL 8 DAY,
                                       INTERVAL 1 DAY))::DATE AS day),
best AS (SELECT d.day, arg_max(r.asOfDate, r.asOfDate) AS rate_date, arg_max(r.rate, r.asOfDate) AS rate
         FROM days d JOIN rates r ON r.asOfDate BETWEEN d.day - INTERVAL 7 DAY AND d.day GROUP BY d.day)
SELECT d.day, b.rate, b.rate_date, CASE WHEN b.rate_date IS NOT NULL THEN 'published' ELSE 'error' END AS source
FROM days d LEFT JOIN best b USING (day)"""

SCAN_LISTINGS_SQL = """
SELECT channel, market, count(*) AS rows, count(DISTINCT nullif(channelItemId, '')) AS keys
FROM stored_listings GROUP BY GROUPING SETS ((channel, market), ())"""

PAGE_LISTINGS_SQL = f"""
WITH m AS (SELECT * FROM stored_listings WHERE channel = '{profile.CHANNEL}' AND market = '{profile.MARKET}')
SELECT sellListingId, channelItemId, title, sellPriceOriginal, (SELECT count(*) FROM m) AS totalRows
FROM m ORDER BY channelItemId ASC NULLS FIRST, sellListingId LIMIT 50"""

UPSERT_LISTINGS_SQL = f"""
WITH batch AS (
  SELECT regexp_replace(channel_item_id, '^\\s+|\\s+$', '', 'g') AS k, title, price_mxn, seq FROM scraped_items),
latest AS (SELECT k, arg_max_null(title, seq) AS title, arg_max_null(price_mxn, seq) AS price FROM batch
           WHERE k IS NOT NULL AND k <> '' GROUP BY k),
keyed AS (SELECT * FROM stored_listings WHERE channelItemId IS NOT NULL AND channelItemId <> ''),
kept AS (SELECT channel, market, channelItemId, arg_min(sellListingId, sellListingId) AS id,
                arg_min_null(title, sellListingId) AS title, arg_min_null(sellPriceOriginal, sellListingId) AS price,
                arg_min_null(createdAt, sellListingId) AS created, min(createdAt) AS first_created,
                arg_min_null(updatedAt, sellListingId) AS updated
         FROM keyed GROUP BY ALL),
mine AS (SELECT '{profile.CHANNEL}' AS channel, '{profile.MARKET}' AS market, k AS channelItemId, title, price FROM latest)
SELECT coalesce(s.channel, b.channel) AS channel, coalesce(s.market, b.market) AS market,
  coalesce(s.channelItemId, b.channelItemId) AS channelItemId,
  CASE WHEN b.channelItemId IS NOT NULL THEN b.title ELSE s.title END AS title,
  CASE WHEN b.channelItemId IS NOT NULL THEN b.price ELSE s.price END AS sellPriceOriginal,
  CASE WHEN b.channelItemId IS NOT NULL THEN coalesce(s.first_created, '{DEFAULT_RUN_TS}') ELSE s.created END AS createdAt,
  CASE WHEN b.channelItemId IS NOT NULL THEN '{DEFAULT_RUN_TS}' ELSE s.updated END AS updatedAt
FROM kept s FULL JOIN mine b ON s.channel = b.channel AND s.market = b.market AND s.channelItemId = b.channelItemId
UNION ALL
SELECT channel, market, channelItemId, title, sellPriceOriginal, createdAt, updatedAt
FROM stored_listings WHERE channelItemId IS NULL OR channelItemId = ''"""
