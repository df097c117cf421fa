"""Corpus jobs over the tables of a folder: documents, pages, labels and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.llm import (
    benchmarks,
    licenses,
    lines,
    merkle,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substrings,
    toxicity,
    urls,
    whitening,
)
from tianguis.sources.tables import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model | None:
    """A model trained on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out()).select("doc_id", "toxic")
    return toxicity.train(read_table(spark, folder, "documents"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "spans")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages of 20 words that occur earlier are gone."""
    return substrings.remove_repeats(read_table(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines of three-line windows that occur earlier."""
    return lines.remove_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, and which document stays for it."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule, verdict and host reputation for every page.

    The number that ends a page's path names the document taken from it; a page is known to be bad
    if that document is labelled toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    _, path = urls.url_parts(F.col("url"))
    numbered = pages.select("page_id", F.try_to_number(F.nullif(F.regexp_extract(path, r"/(\d{1,18})[^/]*/?$", 1), F.lit("")),
                                                       F.lit("9" * 18)).cast("long").alias("doc_id"))
    labels = read_table(spark, folder, "labels").select("doc_id", (F.expr("toxic = 1 or quality = 0")).alias("bad"))
    return urls.judge_urls(pages, numbered.join(labels, "doc_id").select("page_id", "bad"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current quality policy for every document."""
    rows = quality.ledger(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
                       quality.passes(quality.POLICIES["2"]).alias("kept"), "n_lines", "failures")


def ablate_quality(spark: SparkSession, folder: str, policy: str = "2") -> DataFrame:
    """Per rule of a quality policy: how many documents fail it, and how many it alone rejects."""
    return quality.ablation(quality.ledger(read_table(spark, folder, "documents")), quality.POLICIES[policy])


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Test items that documents hold."""
    return benchmarks.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf digest, proof and root digests of every document."""
    rows = read_table(spark, folder, "documents").select("doc_id", "source", merkle.leaf(*merkle.FIELDS).alias("leaf"))
    return merkle.manifest(rows)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whitened_embeddings(read_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with the size and checksum of its text."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
