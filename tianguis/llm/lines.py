"""Remove runs of lines that occur earlier in the corpus.

Every three consecutive lines of a text form a window; a text with fewer lines is one window of all
its lines, so it only repeats texts that are equal to it.  A window that also starts earlier, in a
document with a smaller id or further up in the same one, is a repeat, and the lines that repeats
cover go.  Windows overlap, so a longer repeated passage goes whole.  Each window is hashed and
only its first place is kept for it, which combines before the shuffle however often it occurs;
the windows of a document that are nobody's first place are the repeats.

Windows of blank lines only do not count.  Null texts and rows without an id stay as they are.
Rows that repeat an id and its text are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, and with ``n_lines`` and ``n_removed``.

    Columns of ``docs`` with the names of the two counts are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    split = docs.select("doc_id", F.split("text", "\n").alias("lines")) \
        .filter(F.col("doc_id").isNotNull() & F.col("lines").isNotNull())
    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - window, F.lit(0)))
    places = split.select("doc_id", F.posexplode(
        F.transform(starts, lambda i: _window(F.col("lines"), i, window))).alias("at", "w"))
    firsts = places.filter("w.a is not null").groupBy("w.a", "w.b").agg(F.min(F.struct("doc_id", "at")).alias("first")) \
        .groupBy("first.doc_id").agg(F.collect_list("first.at").alias("firsts"))

    joined = docs.join(firsts, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    repeats = F.when(F.col("doc_id").isNotNull() & F.col("lines").isNotNull(),
                     F.array_except(starts, F.coalesce("firsts", F.array().cast("array<int>"))))
    found = joined.withColumn("repeats", F.filter(repeats, lambda i: _has_text(F.col("lines"), i, window)))
    covered = F.array_distinct(F.flatten(F.transform("repeats", lambda i: F.sequence(i, F.least(i + window, F.size("lines")) - 1))))
    cut = found.withColumn("gone", F.coalesce(covered, F.array().cast("array<int>")))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")),
                       lambda i: F.get("lines", i))
    text = F.when(F.size("gone") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return cut.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                      F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
                      F.size("gone").cast("long").alias("n_removed"))


def _has_text(lines, i, window):
    some = F.lit(False)
    for k in range(window):
        some = some | F.coalesce(F.get(lines, i + k).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return some


def _window(lines, i, window):
    """Two independent hashes of the lines from ``i`` on; null where all are blank.

    Places behind the last line are null and leave a hash as it is.
    """
    these = [F.get(lines, i + k) for k in range(window)]
    return F.when(_has_text(lines, i, window), F.struct(F.xxhash64(*these).alias("a"), F.hash(*these).alias("b")))
