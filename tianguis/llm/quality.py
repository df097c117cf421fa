"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per
failed rule, so that policies (named sets of rules) can be applied, compared and changed without
reading the texts again.  Null and empty texts have no words and zero for every measurement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of each rule, and when a document fails it.  The position of a rule is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2": list(RULES),
}

SYMBOLS = b"#*$%&|<>"


def repeated_words(tokens: list[bytes]) -> int:
    """Words in windows of three that occur more than once in the text."""
    windows = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(tokens))
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def measure_text(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, lines, repeated lines and repeated words."""
    raw = (text or "").encode()
    tokens = raw.split()
    characters = len(b"".join(tokens).decode())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(tokens), characters, sum(raw.count(s) for s in SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated_words(tokens))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def ledger(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, a bitmask of the failed rules."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure_text(t.as_py()) for t in batch.column("text")]
            columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", *MEASURES])

    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(when), F.lit(1 << k)).otherwise(F.lit(0)) for k, when in enumerate((rules or RULES).values())]
    return measured.withColumn("failures", sum(bits, F.lit(0)).cast("long"))


def policy_mask(policy: list[str], rules: dict[str, str] | None = None) -> int:
    names = list(rules or RULES)
    return sum(1 << names.index(rule) for rule in policy)


def passes(policy: list[str], rules: dict[str, str] | None = None) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablation(rows: DataFrame, policy: list[str], rules: dict[str, str] | None = None) -> DataFrame:
    """Per rule of the policy: how many documents fail it, and how many it alone rejects.

    Documents are counted by bitmask first, so the rules are compared on a few rows.
    """
    mask = policy_mask(policy, rules)
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    each = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r], rules)).alias("bit")) for r in policy])
    return counts.select("failed", "count", F.explode(each).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"))
