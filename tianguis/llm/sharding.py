"""Cut a corpus into contiguous shards of nearly equal size.

Documents are ordered by id.  The bytes of every partition of that order are totalled, and a prefix
sum over these totals gives each partition its place among all bytes.  Equal targets cut the whole
at the document whose middle reaches them, so a shard misses its target by half a document at each
end at most.  A partition is described by the few pieces that the cuts make of it.  Only this small
table is sent to the documents, so their texts are shuffled once, to be ordered.

Null texts have no bytes.  Documents without an id come first, and rows that repeat an id stay in
the order in which they are read.  A document larger than a shard leaves the next shards empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.llm.tables import in_order, partition_of, small
from tianguis.session import stored

SHARDS = 40
RECORD_BYTES = 16  # what a document takes up in a shard besides its text


def shard_documents(docs: DataFrame, shards: int = SHARDS, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """``docs`` with ``size`` in bytes, ``shard`` from 0 and ``slot``, the document's place in its shard from 0.

    Columns of ``docs`` with these names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    docs = docs.drop("size", "shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + record_bytes
    rows = in_order(docs.select(F.col("doc_id").alias("id"), size.alias("size"), F.struct("*").alias("row")), "id")

    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, w: F.coalesce(F.sum(column).over(earlier(w)), F.lit(0))
    places = rows.select(partition_of("at").alias("part"), "at", "size")
    totals = stored(places.groupBy("part").agg(F.sum("size").alias("bytes")).select(
        "part", before("bytes", Window.orderBy("part")).alias("before"), F.sum("bytes").over(Window.partitionBy()).alias("total")),
        "totals")
    middle = F.col("before") + before("size", Window.partitionBy("part").orderBy("at")) + F.col("size") / 2
    cut = places.join(small(totals, 1_000_000), "part").withColumn(
        "shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    pieces = cut.groupBy("part", "shard").agg(F.min("at").alias("first"), F.count("*").alias("n")) \
        .withColumn("slot", before("n", Window.partitionBy("shard").orderBy("part")))
    pieces = stored(pieces.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "slot"))).alias("pieces")),
                    "pieces")

    placed = rows.join(small(pieces, 1_000_000), partition_of("at") == F.col("part")) \
        .withColumn("piece", F.element_at(F.filter("pieces", lambda p: p["first"] <= F.col("at")), -1))
    return placed.select("row.*", "size", "piece.shard", (F.col("at") - F.col("piece.first") + F.col("piece.slot")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the shards of ``docs`` as Parquet folders ``shard=0``, ``shard=1`` and so on below ``path``."""
    shard_documents(docs, shards).write.partitionBy("shard").parquet(path)
