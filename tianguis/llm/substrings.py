"""Remove word sequences that occur earlier in the corpus, found by doubling the length compared.

A window is ``WIDTH`` consecutive words.  A window that repeats must also repeat in each of its
parts, so short parts are counted first: every window is represented by its anchor, the leftmost
of its 5-word runs with the smallest hash.  Windows whose anchor occurs once in the corpus are
done.  The others are compared by 10-word anchors, and what survives by all 20 words.
About one run in eight is an anchor, so the first count moves a small part of the corpus.

Rows without an id take no part in the comparison and keep their words.  Rows that repeat an id
and its text are one document.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.llm.tables import matching
from tianguis.llm.words import WordHashes, shingle_hashes, words
from tianguis.session import stored

WIDTH = 20
SHORTEST = 5


def anchor_runs(h: np.ndarray, size: int, width: int,
                alive: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows for each run of ``alive`` windows that share an anchor.

    Two windows of one run never hold the same words: their anchor lies at different offsets.
    """
    best = shingle_hashes(h, size)
    at = np.arange(len(best))
    covered, parts = 1, width - size + 1
    while covered < parts:
        hop = min(covered, parts - covered)
        smaller = best[hop:] < best[:-hop]
        best = np.where(smaller, best[hop:], best[:-hop])
        at = np.where(smaller, at[hop:], at[:-hop])
        covered += hop
    cut = at[1:] != at[:-1]
    if alive is not None:
        cut |= alive[1:] != alive[:-1]
    first = np.flatnonzero(np.r_[True, cut])
    n = np.diff(np.r_[first, len(at)])
    if alive is not None:
        first, n = first[alive[first]], n[alive[first]]
    return best[first], first, n


def in_runs(runs: pa.ListScalar, n: int) -> np.ndarray:
    """Which of ``n`` windows lie in the runs."""
    first, length = (runs.values.field(k).to_numpy() for k in ("first", "n"))
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(first + length, minlength=n + 1))[:n] > 0


def _anchors(docs: DataFrame, size: int, width: int) -> DataFrame:
    """Anchor rows of every text, or of the windows in its ``alive`` runs where it has that column."""
    limited = "alive" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found: list[tuple[np.ndarray, ...]] = []
            for k, text in enumerate(batch.column("text").cast(pa.large_binary())):
                h = hashes.of((text.as_py() or b"").split())
                if len(h) < width:
                    continue
                alive = in_runs(batch.column("alive")[k], len(h) - width + 1) if limited else None
                anchor, first, n = anchor_runs(h, size, width, alive)
                found.append((anchor.view(np.int64), np.full(len(n), ids[k]), first, n))
            if found:
                anchor, doc, first, n = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(doc, pa.int64()), pa.array(first.astype(np.int32)),
                     pa.array(n.astype(np.int32))], ["anchor", "doc_id", "first", "n"])

    return docs.mapInArrow(find, "anchor long, doc_id long, first int, n int")


def _kept_words(docs: DataFrame, width: int) -> DataFrame:
    """Remove the words of all ``alive`` windows but those that start here first.

    ``firsts`` holds the hashes of the windows that no document with a smaller id has.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, removed, kept = batch.column("doc_id"), [], []
            for text, alive, firsts in zip(*(batch.column(c) for c in ("text", "alive", "firsts")), strict=True):
                tokens = text.as_py().encode().split()
                windows = shingle_hashes(hashes.of(tokens), width)
                later = in_runs(alive, len(windows))
                own, start = np.unique(windows, return_index=True)
                if firsts.is_valid:
                    later[start[np.isin(own, firsts.values.to_numpy().view(np.uint64))]] = False
                steps = np.zeros(len(tokens) + 1, np.int32)
                steps[:len(later)] += later
                steps[width:] -= later
                covered = (np.cumsum(steps)[:-1] > 0).tolist()
                removed.append(sum(covered))
                kept.append(b" ".join(t for t, gone in zip(tokens, covered, strict=True) if not gone).decode())
            yield pa.RecordBatch.from_arrays([ids, pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_removed", "kept"])

    return docs.mapInArrow(remove, "doc_id long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, width: int = WIDTH, shortest: int = SHORTEST) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    A word is removed when a window that covers it also starts earlier: in a document with a
    smaller id, or further up in the same one.  ``width`` is ``shortest`` times a power of two.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kept = F.array_join(words(F.col("text")), " ")
    every = stored(docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"),
                               F.sha2(kept, 256).alias("sha")), "documents")

    # All windows of an exact copy start in its original too: it goes whole and need not be compared.
    known = every.filter("doc_id is not null")
    originals = known.groupBy("sha").agg(F.min("doc_id").alias("doc_id"))
    copies = stored(known.filter(F.col("n_words") >= width).join(originals, "doc_id", "left_anti")
                    .select("doc_id").distinct(), "copies")
    texts = matching(docs.filter("doc_id is not null"), copies, "doc_id", keep=False)

    size, alive = shortest, None
    while size < width:
        anchors = stored(_anchors(texts if alive is None else _with(texts, alive), size, width), "anchors")
        repeated = stored(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated")
        alive = stored(matching(anchors, repeated, "anchor").groupBy("doc_id")
                       .agg(F.collect_list(F.struct("first", "n")).alias("alive")), "alive")
        size *= 2
    firsts = _anchors(_with(texts, alive), width, width).groupBy("anchor").agg(F.min("doc_id").alias("doc_id")) \
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("firsts"))
    changed = _kept_words(_with(texts, alive.join(firsts, "doc_id", "left")), width)

    gone = copies.select("doc_id", F.lit(None).cast("long").alias("n_removed"), F.lit("").alias("kept"))
    changes = changed.filter("n_removed > 0").unionByName(gone) \
        .select("doc_id", F.lit(True).alias("changed"), "n_removed", F.sha2("kept", 256).alias("new")).distinct()
    return every.join(changes, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("changed"), F.coalesce("n_removed", "n_words")).otherwise(0).alias("n_removed"),
        F.coalesce("new", "sha").alias("kept_sha256"))


def _with(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts joined with their rows of ``runs``; the other texts are not moved."""
    return matching(texts, runs, "doc_id").join(runs, "doc_id")
