"""Find test items inside documents, however long these are.

An item counts as leaked when a document holds at least 80 % of its 5-word shingles.  A MinHash
of the whole document would drown a short item, so the sketch is taken of the item alone: its
shingles with the smallest hashes.  Items are partitioned by size, and the size sets how many
hashes the sketch needs so that a document with enough of the item cannot miss all of them.  Any
document that has one of them is a candidate, and candidates are checked on their full shingles.

Words are runs of letters and digits in lower case.  A text of fewer than five words is one
shingle.  Where such short items occur, documents also get a shingle for every run of as many words,
so that these items are found inside longer documents.  Items and documents without words, and rows
without an id, match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.llm.tables import matching, small
from tianguis.session import stored

SHINGLE = 5
CONTAINED = 0.8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _starts(n: int) -> Column:
    """First word of every shingle of ``n`` words; none for a text without words."""
    return F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0))))


def _hashes(n: int = SHINGLE) -> Column:
    return F.transform(_starts(n), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(n)]))


def _shingles(n: int = SHINGLE) -> Column:
    return F.transform(_starts(n), lambda i: F.array_join(F.slice("words", i + 1, n), " "))


def item_sketches(items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``item_id`` and each hash of its sketch.

    An item of n shingles may miss ``(1 - contained) * n`` of them, so one more hash suffices.
    The largest size of its partition (sizes up to a power of two) sets that number for all.
    """
    hashed = items.select("item_id", F.array_sort(F.array_distinct(_hashes())).alias("hashes"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    needed = F.floor((1 - contained) * largest + 1e-9).cast("int") + 1
    return hashed.select("item_id", F.explode(F.slice("hashes", F.lit(1), needed)).alias("hash"))


def find_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item that a document holds."""
    items = stored(items.filter("item_id is not null").select("item_id", _words(F.col("text")).alias("words"))
                   .filter(F.size("words") > 0).distinct(), "items")
    sketches = stored(item_sketches(items, contained), "sketches")
    short = items.select(F.size("words").alias("n")).filter(F.col("n") < SHINGLE).distinct().collect()
    sizes = [SHINGLE, *sorted(r["n"] for r in short)]
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    hashed = docs.select("doc_id", _words(F.col("text")).alias("words")) \
        .select("doc_id", F.explode(F.concat(*map(_hashes, sizes))).alias("hash"))
    pairs = stored(hashed.join(small(sketches, 1_000_000), "hash").select("doc_id", "item_id").distinct(), "candidates")

    texts = matching(docs, stored(pairs.select("doc_id").distinct(), "candidates"), "doc_id") \
        .select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.concat(*map(_shingles, sizes)).alias("held"))
    wanted = items.select("item_id", F.array_distinct(_shingles()).alias("wanted"))
    shared = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    return pairs.join(texts, "doc_id").join(small(wanted, 10_000), "item_id") \
        .select("doc_id", "item_id", shared.alias("containment")).filter(F.col("containment") >= contained) \
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """The documents that hold none of the items."""
    leaked = stored(find_items(docs, items, contained).select("doc_id").distinct(), "leaked")
    return matching(docs, leaked, "doc_id", keep=False)
