"""Near-duplicate documents from MinHash bands, odd sketches and exact checks.

A document is its set of 5-word shingles.  Equal sets form one class, of which the document with
the smallest id stands for all.  Each class gets bands of ``ROWS`` MinHash samples.  Classes that
agree on a whole band meet in a bucket; there are so many bands that a pair just at the threshold
misses every bucket with a probability below one in a million.  The samples are also folded into an odd sketch: each flips
one of 512 bits, and the number of bits that differ between two sketches estimates the similarity.
Pairs that are clearly below the threshold stop there; the others are compared on their full sets.

A bucket is not expanded into all its pairs.  First everyone in it meets its smallest member, which
links most copies of one text.  Buckets whose members are then still apart form families.  In a
family, those outside its largest linked group are compared with all others: both sides are cut into
blocks of bounded size, and a task counts the shared shingles of two blocks at once and returns
links only.

Documents without words, and rows without an id, are linked with nothing.  Rows that repeat an id
and its text are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.llm.tables import matching, small
from tianguis.llm.words import WordHashes, mix, shingle_hashes
from tianguis.operators.graph import components
from tianguis.session import stored

SHINGLE = 5
PERCENT = 85
ROWS = 5  # samples in a band
MISSED = 8e-7  # how likely a pair at the threshold may share no band
SKETCH_WORDS = 8  # of 64 bits
# Pairs whose estimate is this far below the threshold are dropped: six standard errors.
MARGIN = 0.2
# Shingles and documents in one side of a block comparison, about.
BLOCK = 300_000
BLOCK_DOCUMENTS = 500


def band_count(percent: int) -> int:
    """Bands that pairs of this similarity need: 24 at 85 %, 36 at 80 %."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** ROWS))


def shingle_set(hashes: WordHashes, text: bytes, n: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than ``n`` words is one shingle."""
    h = hashes.of(text.lower().split())
    return np.unique(shingle_hashes(h, min(n, len(h)))) if len(h) else h


def minhashes(shingles: np.ndarray, k: int) -> np.ndarray:
    """Minimum of each of ``k`` hash functions over the set, in blocks that bound the memory."""
    seeds = mix(np.arange(1, 2 * k + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    a, b = seeds[:k, None] | np.uint64(1), seeds[k:, None]
    low = np.full(k, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        x = shingles[None, at:at + 4096]
        low = np.minimum(low, ((x ^ b) * a).min(axis=1))
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap: every sample, with its position, flips one bit."""
    bits = SKETCH_WORDS * 64
    where = mix(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(bits)
    odd = np.bincount(where.astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similarity_estimate(a: Column, b: Column, k: int) -> Column:
    """Similarity of two documents from the bits that differ between the odd sketches of their ``k`` samples."""
    bits = SKETCH_WORDS * 64
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return 1 + F.log(F.greatest(1 - 2 * differ / bits, F.lit(1e-9))) * bits / (4 * k)


def _signatures(docs: DataFrame, bands: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = shingle_set(hashes, (text.as_py() or "").encode())
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                samples = minhashes(shingles, bands * ROWS)
                band = np.arange(bands, dtype=np.uint64)
                for part in samples.reshape(bands, ROWS).T:
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + part)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             band.view(np.int64), odd_sketch(samples)))
            if rows:
                n, sets, buckets, sketches = zip(*rows, strict=True)
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(sets, pa.binary()),
                     pa.array(buckets, longs), pa.array(sketches, longs)],
                    ["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes, t.as_py().encode()).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""
    one = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    other = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    both = pairs.join(one, "b").join(other, "a").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("total"))
    return both.filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id`` and ``label``, the smallest document it is linked with."""
    return stored(nodes.join(components(links, "a", "b").withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("doc_id", F.coalesce("component", "doc_id").alias("label")), "labels")


def _families(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and ``family`` of the members of buckets that hold more than one label."""
    labelled = members.join(labels, "doc_id")
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                           F.min("doc_id").alias("first")).filter("low < high")
    meet = stored(labelled.join(mixed.select("bucket", "first"), "bucket").select("doc_id", "label", "first").distinct(), "mixed")
    family = components(meet, "doc_id", "first").toDF("doc_id", "family")
    return meet.select("doc_id", "label").distinct().join(family, "doc_id")


def _links_in_families(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one family that have different labels."""
    rows = stored(families.join(sets, "doc_id").withColumn("size", F.size("shingles").cast("long")), "families")
    largest = rows.groupBy("family", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    cut = lambda size, n: F.greatest(F.ceil(size / BLOCK), F.ceil(n / BLOCK_DOCUMENTS)).cast("int")
    total, main = F.struct(F.sum("size").alias("size"), F.sum("n").alias("n")), F.max_by(F.struct("size", "n"), F.struct("n", "label"))
    plan = largest.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main"), total.alias("all"), main.alias("of")) \
        .select("family", "main", cut(F.col("all.size"), F.col("all.n")).alias("blocks"),
                F.greatest(cut(F.col("all.size") - F.col("of.size"), F.col("all.n") - F.col("of.n")), F.lit(1)).alias("other_blocks"))
    # A large family keeps its rows where they are: the plan has one row for each family.
    planned = rows.join(small(stored(plan, "family-plan"), 1_000_000), "family")
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = planned.filter("label <> main").select("family", block("other_blocks").alias("i"), every("blocks").alias("j"),
                                                 "doc_id", "label", "shingles")
    other = planned.select("family", every("other_blocks").alias("i"), block("blocks").alias("j"), "doc_id", "label", "shingles") \
        .toDF("family", "i", "j", "doc_id", "label", "shingles")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return linked(left, right, percent)

    return one.groupBy("family", "i", "j").cogroup(other.groupBy("family", "i", "j")).applyInArrow(compare, "a long, b long")


def linked(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) from each document on the left to one document of each other label on the right."""
    ids, labels = right["doc_id"].to_numpy(), right["label"].to_numpy()
    sizes = np.array([len(s) for s in right["shingles"]], np.int64)
    shingles = np.concatenate([s.values.to_numpy() for s in right["shingles"]] or [np.empty(0, np.int64)])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(ids)), sizes)[order]
    a, b = [], []
    for doc_id, label, own in zip(left["doc_id"].to_pylist(), left["label"].to_pylist(), left["shingles"], strict=True):
        x = own.values.to_numpy()
        low = np.searchsorted(shingles, x)
        count = np.searchsorted(shingles, x, "right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(ids))
        close = np.flatnonzero((100 * shared >= percent * (len(x) + sizes - shared)) & (labels != label))
        for k in close[np.unique(labels[close], return_index=True)[1]]:
            a.append(doc_id)
            b.append(int(ids[k]))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets share at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest id that links lead to; that document is ``kept``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = band_count(percent)
    signed = stored(_signatures(docs, bands), "signatures")
    classes = stored(signed.filter("doc_id is not null and set_id is not null").groupBy("set_id")
                     .agg(F.min("doc_id").alias("doc_id")), "classes")
    heads = signed.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    buckets = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").count().filter("count > 1").select("bucket"), "shared")
    members = stored(matching(buckets, shared, "bucket"), "members")
    compared = stored(members.select("doc_id").distinct(), "compared")
    sketches = stored(matching(heads, compared, "doc_id").select("doc_id", "sketch"), "sketches")
    sets = stored(_sets(matching(docs, compared, "doc_id")).dropDuplicates(["doc_id"]), "sets")

    pivots = members.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    pairs = members.join(pivots, "bucket").filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    similar = pairs.join(sketches.toDF("b", "y"), "b").join(sketches.toDF("a", "x"), "a") \
        .filter(similarity_estimate(F.col("x"), F.col("y"), bands * ROWS) >= percent / 100 - MARGIN).select("a", "b")
    links = stored(_verified(similar, sets, percent), "links")
    labels = _labels(compared, links)
    more = stored(_links_in_families(_families(members, labels), sets, percent), "links")
    labels = _labels(compared, links.unionByName(more))

    named = classes.join(labels, "doc_id", "left").select("set_id", F.coalesce("label", "doc_id").alias("component"))
    return signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id")) \
        .join(named, "set_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
