"""Whitened vectors against the singular vectors of the whole centred matrix."""

import math

import numpy as np
import pytest

from tianguis.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def whitened(spark, vectors, **options):
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)
    return {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(frame, **options).collect()}


def expected(vectors, components=4):
    """By vector and component: deviation, whitened value and share of the variance."""
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors])
    once = np.unique(x, axis=0)
    centred = once - once.mean(axis=0)
    _, spread, directions = np.linalg.svd(centred, full_matrices=False)
    variance = spread ** 2 / len(once)
    out = {}
    for k in range(components):
        e, direction = variance[k], directions[k]
        for i, row in enumerate(x):
            exact = sum((len(once) * int(a) - int(s)) ** 2 for a, s in zip(row, once.sum(axis=0), strict=True))
            out[i, k + 1] = exact, float((row - once.mean(axis=0)) @ direction / math.sqrt(e)), e / variance.sum()
    return out


@pytest.mark.parametrize("spread", [1, 1e-4], ids=["plain", "nearly dependent columns"])
def test_matches_the_singular_vectors(spark, spread):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 3)) * [40, 20, 9]
    vectors = np.hstack([base, base @ draw.normal(size=(3, 3)) + draw.normal(size=(300, 3)) * 5 * spread])
    vectors = [[*map(float, v)] for v in np.vstack([vectors, vectors[:50], vectors[:1]])]
    got, want = whitened(spark, vectors), expected(vectors)
    assert got.keys() == want.keys()
    for k in range(1, 5):
        sign = math.copysign(1, got[0, k].whitened * want[0, k][1])
        for i in range(len(vectors)):
            deviation, value, explained = want[i, k]
            r = got[i, k]
            assert (r.n, r.deviation) == (300, deviation)
            assert r.whitened == pytest.approx(sign * value, abs=1e-7)
            assert r.explained == pytest.approx(explained, rel=1e-7)
    assert got[0, 1].identity_error < 1e-9


def test_odd_vectors(spark):
    """Those without a finite number in every place are left out, and so are others of another length."""
    inf, nan = float("inf"), float("nan")
    vectors = [[1.0, 0.0], None, [1.0, None], [nan, 1.0], [inf, 1.0], [2.0, -0.0], [5.0, 0.0], [1.0, 2.0, 3.0], [], [1.0, 0.0], [3e38, 0.0]]
    got = whitened(spark, vectors)
    assert sorted(got) == [(0, 1), (5, 1), (6, 1), (9, 1)]  # the second direction has no variance
    assert {r.n for r in got.values()} == {3} and got[0, 1].explained == pytest.approx(1)


def test_no_components_without_variance(spark):
    assert whitened(spark, [[1.0, 2.0]] * 4) == {}
    assert whitened(spark, []) == {}
    assert whitened(spark, [None, []]) == {}
