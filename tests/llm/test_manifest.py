"""The Merkle manifest against trees that the tests build one node at a time."""

from hashlib import sha256

import pytest

from tianguis.llm import merkle
from pyspark.sql import functions as F


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some digests, and for each the siblings on its way to the root."""
    siblings, level, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for i in under[node]:
                    siblings[i] += [level[k] for k in run if k != node]
        level, under = [digest(*(level[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return level[0], siblings


def expected(rows: list[tuple]) -> set[tuple]:
    """``doc_id, leaf, subroot, root, proof digest`` of rows ``doc_id, source, text``."""
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source: dict = {}
    for doc_id, source, text in rows:
        by_source.setdefault(source, []).append((doc_id, digest(encode(doc_id), encode(source), encode(text))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        by_source[name].sort(key=lambda leaf: (leaf[0] is not None, leaf))
        trees[name] = tree([leaf for _, leaf in by_source[name]])
    root, above = tree([trees[name][0] for name in names])
    return {(doc_id, leaf, trees[name][0], root, digest(*below, *above[i]))
            for i, name in enumerate(names) for (doc_id, leaf), below in zip(by_source[name], trees[name][1], strict=True)}


def manifest(spark, rows):
    # Extra columns have names that the operator uses itself.
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, number int, tree string")
    return merkle.manifest(frame.withColumn("leaf", merkle.leaf("doc_id", "source", "text")).drop("text"))


@pytest.mark.parametrize("rows", [
    [(i, "a" if i % 10 else None, f"text {i}") for i in range(7_000)] + [(7_001, "", "ñ"), (7_002, "é", None), (7_003, "z", "")],
    [(5, None, "alone")],
    [(i, f"s{i}", "t") for i in range(11)],
    [(None, "a", "no id"), (1, "a", "b"), (1, "a", "a"), (2, "a", "x" * 100_000)],
], ids=["large source", "one document", "many sources", "odd rows"])
def test_manifest_matches_trees_built_node_by_node(spark, rows):
    got = manifest(spark, rows).select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof"))).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = manifest(spark, [(1, "a", "same")] * 5)
    folded = merkle.folded_root(F.col("leaf"), F.col("proof"))
    assert rows.filter(folded == F.col("root")).count() == 5
    assert rows.select("proof").distinct().count() == 5


def test_a_changed_document_does_not_verify(spark):
    rows = manifest(spark, [(i, f"s{i % 3}", f"text {i}") for i in range(50)])
    seen = merkle.leaf("doc_id", "source", F.when(F.col("doc_id") == 7, "changed").otherwise(F.concat(F.lit("text "), "doc_id")))
    wrong = rows.filter(merkle.folded_root(seen, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]


def test_empty_table(spark):
    assert manifest(spark, []).count() == 0
