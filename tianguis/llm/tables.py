"""Helpers shared by the corpus operators: joins that leave wide rows in place, and rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.session import stored

# Most keys that are sent to every executor: 16 bytes each, so about 16 MB plus the hash table.
BROADCAST_KEYS = 1_000_000


def matching(rows: DataFrame, keys: DataFrame, on: str, keep: bool = True) -> DataFrame:
    """Rows whose ``on`` is among ``keys`` (with ``keep=False``: is not among them).

    ``keys`` is a stored table.  Up to ``BROADCAST_KEYS`` of them are broadcast, so that the
    wide rows stay where they are read; more are joined by shuffling both sides.  The result is the same.
    """
    keys = keys.select(on)
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return rows.join(keys, on, "left_semi" if keep else "left_anti")


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else Spark joins it by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` stored in the order of columns ``order``, nulls first, with ``at``, which grows in that order.

    Within a partition (``partition_of``) ``at`` grows by one from row to row.  Equal rows stay in the order in
    which they are read, so a value that many rows share is spread over partitions like any other.
    """
    read = rows.withColumn("at", F.monotonically_increasing_id())
    ranged = read.repartitionByRange(*order, "at").sortWithinPartitions(*order, "at")
    return stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")


def partition_of(at: str) -> Column:
    """The partition of a row of ``in_order``."""
    return F.shiftright(at, 33)
