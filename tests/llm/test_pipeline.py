"""Stages of the corpus pipeline on rows that a test makes up, and the whole pipeline over a folder."""

import pytest

import corpus_pipeline

PASSAGE = "\n".join(" ".join(f"word{i * 10 + k}" for k in range(10)) for i in range(8))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, score double"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, PASSAGE, "a"), (2, PASSAGE, None), (2, PASSAGE, None), (3, None, "a"), (4, "", "b"), (5, " \n\n\n ", "b"),
            (None, "no id", "b"), (6, "one", "c"), (7, "ONE", "c"), (8, "w " * 20_000, "c")]
    return spark.createDataFrame([(d, t, None, s, None, "x", 0.5) for d, t, s in rows], SCHEMA)


# Ids that each stage keeps of the odd rows.
KEPT = {
    "toxicity": [None, 1, 2, 2, 3, 4, 5, 6, 7, 8],
    "line dedup": [None, 1, 3, 4, 5, 6, 7, 8],
    "near-duplicates": [None, 1, 3, 4, 5, 6, 8],
    "benchmark decontamination": [None, 1, 2, 2, 3, 4, 5, 6, 7, 8],
}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, odd, sf0001, name, stage):
    out = stage(spark, odd, sf0001)
    assert stage(spark, odd.limit(0), sf0001).count() == 0
    if name in KEPT:
        assert out.schema.names == odd.schema.names
        assert sorted((r.doc_id for r in out.collect()), key=lambda d: (d is not None, d)) == KEPT[name]
    else:
        assert {r.doc_id for r in out.collect()} <= {None, *range(9)}


def test_copies_with_a_similarity_of_four_fifths_go(spark, odd, sf0001):
    """Of 100 shingles, the second text has 90 in common with the first, and the third 88."""
    words = [f"word{i}" for i in range(104)]
    texts = [words, words[:94] + [f"new{i}" for i in range(10)], [f"other{i}" for i in range(12)] + words[12:]]
    rows = spark.createDataFrame([(i, " ".join(t), None, "a", None, "x", 0.5) for i, t in enumerate(texts)], odd.schema)
    left = dict(corpus_pipeline.STAGES)["near-duplicates"](spark, rows, sf0001)
    assert {r.doc_id for r in left.collect()} == {0, 2}


def test_whole_pipeline(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.count() == rows.select("doc_id").distinct().count() > 0
    assert rows.filter("copies not between 1 and 3").isEmpty()
