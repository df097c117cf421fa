"""Writers: request bodies for the listing API and the append-only item log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

_ROW_BITS = 33


def payload_batches(objs: DataFrame, max_rows: int = 500, text_col: str = "item") -> DataFrame:
    """Pack JSON object texts into bodies ``{"sellListings": [...]}`` of at most ``max_rows``.

    Rows are numbered inside their partition (the low bits of
    ``monotonically_increasing_id``) and cut into consecutive runs of
    ``max_rows``, so no body can exceed the limit and no partition or body is
    ever gathered whole anywhere.  Object texts are copied unchanged.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    mid = F.monotonically_increasing_id()
    chunk = F.shiftright(mid, _ROW_BITS) * F.lit(1 << 30) + F.floor(
        (mid % F.lit(1 << _ROW_BITS)) / max_rows)
    tagged = objs.select(chunk.cast("long").alias("batch_id"), F.col(text_col).alias("t"))
    return tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.concat(F.lit('{"sellListings":['), F.array_join(F.collect_list("t"), ","), F.lit("]}")).alias("body"))


def written_rows(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows passed, counted on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get.get("rows", 0)


def append_ndjson(df: DataFrame, path: str) -> int:
    """Append ``df`` as NDJSON (nulls kept as JSON null) and return the appended row count."""
    return written_rows(df, lambda rows: rows.write.mode("append").option("ignoreNullFields", "false").json(path))
