"""Structured Streaming versions of the card statistics and the export.

Both jobs read a table as a file stream and keep their progress in a
checkpoint folder under the session's shared checkpoint root (or a folder the
caller names).  Every micro-batch writes its output under its batch id.  A batch
that is replayed after a stop or a lost executor adds equal rows, which the final
minimum or maximum per key ignores, so nothing is counted or added twice.  Batch boundaries never change the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.operators import cards as card_ops
from tianguis.operators import export as ex
from tianguis.operators import fx as fx_ops
from tianguis.operators.store_ops import listing_id
from tianguis.session import configure, new_work_dir
from tianguis.sources import ndjson
from tianguis.sources.store import ListingStore
from tianguis.sources.tables import read_table, stream_table

KEY = ["channel", "market", "channelItemId"]


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + list(parts))


def _stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, folder, name, max_files_per_trigger)


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_writer(root: str):
    """A ``foreachBatch`` sink that adds each batch to ``root/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(_join(root, f"batch={batch_id}"))
    return write


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.createDataFrame([], schema + ", batch int")
        raise


def streaming_card_stats(spark: SparkSession, folder: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-seed card statistics kept current while ``raw_cards`` arrives as a stream.

    A streaming aggregate keeps, per (seed, permalink), the values of the
    latest position and the first position (the same dedup as the batch job);
    update mode emits only the keys a batch changed.  The statistics are then
    computed from the newest row of every key.
    """
    configure(spark)
    work_dir = work_dir or new_work_dir(spark, "card-stats")
    at = F.struct("page_no", "pos")
    deduped = (_stream(spark, folder, "raw_cards", max_files_per_trigger)
               .groupBy("seed", "permalink")
               .agg(F.max_by(F.struct(*card_ops.CARD_VALUE_FIELDS), at).alias("last"),
                    F.min(at).alias("first")))
    positions = _join(work_dir, "positions")
    _run(deduped.writeStream.outputMode("update").foreachBatch(_batch_writer(positions)),
         _join(work_dir, "checkpoint"))
    state = _read_batches(spark, positions,
                          "seed string, permalink string, last struct<title: string, price_mxn: double, "
                          "seller_id: bigint, currency: string>, first struct<page_no: int, pos: int>")
    latest = state.groupBy("seed", "permalink").agg(F.max_by(F.struct("last", "first"), "batch").alias("s"))
    cards = latest.select("seed", "permalink", *[F.col("s.last")[c].alias(c) for c in card_ops.CARD_VALUE_FIELDS],
                          F.col("s.first.page_no").alias("page_no"), F.col("s.first.pos").alias("pos"))
    judged = card_ops.with_enrichment_flag(card_ops.with_reason(cards))
    return card_ops.card_stats(judged)


def streaming_export_keys(spark: SparkSession, folder: str, work_dir: str | None = None,
                          run_ts: str = "2026-02-01T00:00:00Z", default_rate: float | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Export ``loose_items`` arriving as a stream; each listing key enters the store once.

    Each batch is exported against the store as it stands: listings whose key
    is not stored are appended as one delta named after the batch.  Every key
    not stored at the start is also logged with the batch's smallest ``seq``,
    so the result is one row per exported key with its first ``seq``.
    """
    configure(spark)
    work_dir = work_dir or new_work_dir(spark, "export-stream")
    store = ListingStore(spark, _join(work_dir, "store"))
    base = read_table(spark, folder, "stored_listings")
    if store.latest_number() is None:
        store.initialise(base)
    base_keys = ex.stored_keys(base)
    rate_row = fx_ops.rate_on(read_table(spark, folder, "fx_rates"), run_ts[:10], default_rate)
    keys_root = _join(work_dir, "keys")

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        gated = ex.gate_export(ndjson.object_items(batch), ex.LISTING_FIELDS)
        cands = ex.export_candidates(gated).select(*KEY, "seq")
        ours = cands.join(base_keys, KEY, "left_anti")
        ours.groupBy(*KEY).agg(F.min("seq").alias("first_seq")) \
            .write.mode("append").parquet(_join(keys_root, f"batch={batch_id}"))
        listings = ex.to_sell_listings(gated.filter(F.col("skip_reason").isNull()), rate_row, run_ts)
        fresh = (store.missing(listings)
                 .groupBy(*KEY).agg(F.max_by(F.struct(*[c for c in listings.columns if c not in KEY]), "seq")
                                    .alias("l"))
                 .select(*KEY, "l.*"))
        rows = fresh.select(
            listing_id().alias("sellListingId"), *KEY, "title",
            "sellPriceOriginal", "currencyOriginal", "sellPriceUsd", "fxRateToUsd", "fxAsOfDate",
            "fulfillmentType", "listingTimestamp", "unifiedProductId", F.lit(run_ts).alias("createdAt"),
            F.lit(run_ts).alias("updatedAt"))
        store.append(rows, f"stream-batch-{batch_id:08d}")
        batch.unpersist()

    stream = _stream(spark, folder, "loose_items", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(export_batch), _join(work_dir, "checkpoint"))
    logged = _read_batches(spark, keys_root, "channel string, market string, channelItemId string, first_seq bigint")
    return logged.groupBy(*KEY).agg(F.min("first_seq").alias("first_seq"))
