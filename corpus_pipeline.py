"""Prepare a text corpus: drop toxic documents, repeated lines, near-duplicates and leaked test items, then mix.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes each result as
Parquet and gives it to the next stage.  ``folder`` holds the tables ``documents``, ``labels`` and
``benchmark``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.llm import benchmarks, jobs, lines, mixing, near_duplicates, toxicity
from tianguis.llm.tables import matching
from tianguis.session import stored
from tianguis.sources.tables import read_table


SIMILAR = 80  # percent of their shingles that near-duplicates share at least


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(spark, folder)
    return toxicity.score_toxicity(docs, model).filter("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that came earlier; those that had nothing else are gone."""
    cut = lines.remove_repeated_lines(docs)
    left = cut.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    others = stored(near_duplicates.near_duplicates(docs, SIMILAR).filter("not kept").select("doc_id"), "duplicates")
    return matching(docs, others, "doc_id", keep=False)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    return benchmarks.without_items(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix of sources takes, with ``copies``, how often it takes them."""
    taken = mixing.mix_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("taken_id")) \
        .agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).drop("taken_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
