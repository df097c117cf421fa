"""Whiten embeddings: uncorrelated components of variance one, by shifted Cholesky QR.

The rows of a distributed matrix are centred and orthogonalised in passes.  Each pass sums the Gram
matrices of all partitions, takes the Cholesky factor of the sum and divides the rows by it through
a triangular solve.  A small shift on the diagonal lets the factor exist however close to dependent
the columns are, and the next passes remove what it leaves.  The product of the factors is the R of
a QR decomposition of all rows, and its singular vectors and values are the components and their
spreads.  Only matrices of the vectors' own dimension leave the executors.

Vectors are whole numbers, so that means and distances are exact.  A vector that occurs many times
counts once in the fit.  Nulls, vectors that hold nulls or numbers that are not finite, and those of
another length than most are left out.  Directions without variance are no components, so vectors
that are all equal have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.session import stored

SCALE = 256
LARGEST = float(1 << 40)  # a vector with larger whole numbers counts as not finite
PASSES = 3
FLAT = 1e-20  # variance, as a share of the largest, below which a direction has none
EXACT = 9e18  # sums of squares beyond this do not fit a long


@dataclass
class Whitening:
    """What a fit learns: one row of ``directions`` for each component, divided by its spread."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fixed_point(vector: Column, scale: int = SCALE) -> Column:
    """``vector`` in whole numbers of 1 / ``scale``; null if it holds a null or no finite number."""
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(usable, scaled)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    return np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a square matrix that ``measure`` takes of some of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    cells = vectors.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    values = np.array([value for _, value in sorted(cells)])
    return values.reshape(int(len(values) ** 0.5), -1)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` of the distinct vectors in column ``x``; None if there are no vectors."""
    rows = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value"), F.count("*")).collect()
    if not rows:
        return None
    n, sums = rows[0][2], np.array([total for _, total, _ in sorted(rows)])
    mean = sums / n
    r = np.eye(len(mean))
    for _ in range(PASSES):
        # Rows q with q r = x - mean.
        gram = _summed(vectors, lambda x, r=r: (lambda q: q @ q.T)(np.linalg.solve(r.T, (x - mean).T)))
        if not gram.any():
            return Whitening(n, sums, np.empty((0, len(mean))), np.empty(0), 0.0)
        shift = 10 * len(mean) * np.finfo(float).eps * np.trace(gram)
        r = np.linalg.cholesky(gram + shift * np.eye(len(mean))).T @ r
    _, spread, directions = np.linalg.svd(r)
    variance = spread ** 2 / n
    found = min(components, int((variance > FLAT * variance[0]).sum()))
    scaled = directions[:found] / np.sqrt(variance[:found, None])
    whitened = _summed(vectors, lambda x: (lambda w: w.T @ w)((x - mean) @ scaled.T)) / n
    return Whitening(n, sums, scaled, variance[:found] / variance.sum(), float(np.abs(whitened - np.eye(found)).max()))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """One row for each vector (``vec_id``, ``x``) and component, with its whitened value.

    ``deviation`` is the squared distance of ``n`` times the vector from the sum of all; null where it
    does not fit a long.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.directions)
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch)
                values = (x - model.sums / model.n) @ model.directions.T
                about = ((model.n * x.astype(float) - model.sums) ** 2).sum(axis=1)
                exact = ((model.n * x - model.sums) ** 2).sum(axis=1)
                each = lambda column: np.tile(column, batch.num_rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), k))),
                    pa.array(each(np.arange(1, k + 1, dtype=np.int32))),
                    pa.array(np.repeat(exact, k), mask=np.repeat(about > EXACT, k)),
                    pa.array(values.ravel()), pa.array(each(model.explained))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    scored = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(
        project, "vec_id long, component int, deviation long, whitened double, explained double")
    return scored.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                         F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(embeddings: DataFrame, vector: str = "embedding", components: int = 4, scale: int = SCALE) -> DataFrame:
    """Fit the components of ``embeddings`` and whiten every vector: see ``whiten`` for the columns."""
    rows = stored(embeddings.select("vec_id", fixed_point(F.col(vector), scale).alias("x")).filter("x is not null"), "vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("x") == (length["length"] if length else 0))
    model = fit(stored(rows.select("x").distinct(), "distinct"), components)
    return whiten(rows, model or Whitening(1, np.zeros(1), np.empty((0, 1)), np.empty(0), 0.0))
