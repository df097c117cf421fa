"""Mix sources to target shares of the words.

Sources take turns in weighing 5, 2 and 1, in the order of their names with null last, and share
as many words as the corpus has.  No source is repeated more than three times: what its share
would exceed goes to the others by weight.  A source first gives whole epochs, each with every
document.  What is left of its target is filled by weighted sampling without replacement
(Efraimidis and Spirakis): every document draws an exponential key, divided by its quality, and
the documents with the smallest keys are taken until the words suffice.

A source may hold most of the corpus, so its keys are never sorted in one task: documents are
counted in key ranges, and only the range in which the target is reached is put in order.

The draw depends on the document's id and a seed, so reruns agree.  Null and empty texts have no
size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.llm.tables import small
from tianguis.session import stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
MARKS = (string.digits + string.punctuation).encode()
PER_RANGE = 5_000  # documents per key range, on average


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``quality``, the weight of each document.

    The quality is 1 less nine tenths of the share of ASCII digits and symbols in the text.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            quality = [1 - 0.9 * (1 - len(t.translate(None, MARKS)) / max(len(t), 1)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array(quality, pa.float64())], ["doc_id", "source", "size", "quality"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text") \
        .mapInArrow(measure, "doc_id long, source string, size long, quality double")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """``source``, ``source_size``, ``target``: shares of all words by weight, none above ``most`` times its source.

    Sources reach their limit in the order of size per weight.  A running sum over that order gives
    what is left for the others after each, and so where sharing by weight fits them all.
    ``sizes`` has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.select("source", F.col("source_size"), F.get(F.array(*map(F.lit, weights)), turn).alias("weight"))
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = weighed.withColumn("words", F.sum("source_size").over(everything)) \
        .withColumn("level", (F.col("words") - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))) \
        .withColumn("limited", most * F.col("source_size") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("limited"), F.col("level"))).over(everything)
    return left.withColumn("level", level).select(
        "source", "source_size",
        F.when(F.col("limited"), F.lit(float(most)) * F.col("source_size")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words, ``source`` and ``copies``."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = stored(measured(docs).select("doc_id", "source", "size", (-F.log(draw) / F.col("quality")).alias("key")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = sizes.join(source_targets(sizes.select("source", "source_size"))
                         .select(F.col("source").alias("name"), "target"), F.col("source").eqNullSafe(F.col("name")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = stored(targets.select("name", "source_size", "target", epochs.alias("epochs"), "n")
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    # 1 - exp(-key) is between 0 and 1 and close to even, so its ranges hold similar numbers of documents.
    ranged = rows.join(small(targets, 100_000), F.col("source").eqNullSafe(F.col("name"))) \
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n") / PER_RANGE)))
    ordered = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("name", "range", "rest").agg(F.sum("size").alias("words")) \
        .withColumn("before", F.coalesce(F.sum("words").over(ordered), F.lit(0)))
    ends = stored(sums.filter("before < rest and before + words >= rest")
                  .select(F.col("name").alias("of"), F.col("range").alias("end"), "before"), "ends")
    placed = ranged.join(small(ends, 100_000), F.col("name").eqNullSafe(F.col("of")), "left") \
        .drop("of", "name", "n")

    inside = placed.filter(F.col("range") == F.col("end"))
    sorted_keys = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    # The document on which the target falls is taken if that comes nearer to it.
    reached = F.col("before") + F.coalesce(F.sum("size").over(sorted_keys), F.lit(0)) + F.col("size") / 2
    inside = inside.withColumn("more", (reached <= F.col("rest")).cast("long"))
    others = placed.filter("end is null or range <> end").withColumn(
        "more", F.when(F.col("rest") > 0, F.coalesce(F.col("range") < F.col("end"), F.lit(True)).cast("long")).otherwise(0))
    return inside.unionByName(others).withColumn("copies", F.col("epochs") + F.col("more")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
