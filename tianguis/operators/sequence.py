"""Ordered look-backs over a unique sequence column without one-task windows.

A plain ``lag`` over a key, or a running maximum over the whole table, puts a
whole key (or the whole table) in one task.  Here the rows are placed in ranges
of the sequence that hold similar numbers of rows, however the values are
spread.  Windows run within a range, and a table with one row per range
(and key) carries values across their edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.session import stored


def _in_ranges(df: DataFrame, order: str, ranges: int | None) -> DataFrame:
    """``df`` with ``_range``, the number of the range of ``order`` that a row is in.

    The rows are stored, because range borders are sampled anew whenever a plan runs again.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, order).withColumn("_range", F.spark_partition_id()), "ranges")


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, out: str = "previous",
                   ranges: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``keys`` in ``order``.

    ``order`` must be unique within each key.
    """
    rows = _in_ranges(df, order, ranges)
    w = Window.partitionBy(*keys, "_range").orderBy(order)
    seg = rows.groupBy(*keys, "_range").agg(F.max_by(value, order).alias("_last"))
    seg = seg.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_range")))
    rows = rows.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(value).over(w))
    joined = rows.join(seg.select(*keys, "_range", "_carry"), keys + ["_range"])
    return (joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_range", "_rn", "_lag", "_carry"))


def running_max_before(df: DataFrame, order: str, value: str, out: str = "max_before",
                       ranges: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows with a smaller ``order``.

    The table that carries maxima has one row per range, so it is small enough to broadcast.
    """
    rows = _in_ranges(df, order, ranges)
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seg = rows.groupBy("_range").agg(F.max(value).alias("_most"))
    earlier = seg.select(F.col("_range").alias("_earlier"), F.col("_most"))
    ends = seg.select("_range", F.explode_outer(F.when(F.col("_range") > 0, F.sequence(F.lit(0), F.col("_range") - 1)))
                      .alias("_earlier"))
    carry = ends.join(F.broadcast(earlier), "_earlier", "left").groupBy("_range").agg(F.max("_most").alias("_carry"))
    joined = rows.withColumn("_local", F.max(value).over(w)).join(F.broadcast(carry), "_range")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_range", "_local", "_carry")
