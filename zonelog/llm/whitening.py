"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A = QR. Each pass over the
data adds up the small matrix Q'Q, takes its Cholesky factor and divides the
rows by it with triangular solves, which brings Q closer to orthonormal
columns. A small shift keeps the first factor regular where dimensions nearly
depend on each other. The product of the factors is R; its singular values and
vectors give the principal components without ever squaring their condition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonelog.llm.tables import stored
from zonelog.llm.vectors import grid_points, matrix, total
from zonelog.sources.tables import load_table

SHIFT = 1e-11
NEARLY_ORTHONORMAL = 1e-8
MOST_PASSES = 6


def centred(points: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Integer points less their mean, rounded once."""
    return (count * points - sums) / count


def divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, solved column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of ``count`` integer points.

    ``directions`` has one unit column for each component, by falling
    variance; components without variance are left out.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Each point's components, with mean 0 and variance 1 over the fitted points."""
        return centred(points, self.count, self.sums) @ (self.directions / np.sqrt(self.variances))


def fit(points: DataFrame, components: int) -> Whitening | None:
    """The whitening of ``points`` (array column ``point``, one length), or None without rows."""
    found = total(points, lambda m: np.append(m.sum(0), len(m)), "bigint")
    if not len(found):
        return None
    sums, count = found[:-1], int(found[-1])
    factor = np.eye(len(sums))
    for _ in range(MOST_PASSES):

        def gram(m, factor=factor):
            q = divided(centred(m, count, sums), factor)
            return q.T @ q

        held = total(points, gram)
        if not held.any():  # all points are equal
            return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
        apart = np.abs(np.linalg.eigvalsh(held) - 1).max()
        shift = SHIFT * np.trace(held) if apart > 0.5 else 0.0
        factor = np.linalg.cholesky(held + shift * np.eye(len(held))).T @ factor
        if apart < NEARLY_ORTHONORMAL:
            break
    _, sizes, turned = np.linalg.svd(factor)
    variances = sizes**2 / count
    # Directions in which the points don't differ keep a size at rounding level.
    differing = int((sizes > len(sizes) * np.finfo(float).eps * sizes[0]).sum())
    kept = min(differing, components)
    return Whitening(count, sums, turned[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened points is from the identity, at most."""

    def gram(m):
        w = np.column_stack([model.apply(m), np.ones(len(m))])
        return w.T @ w

    held = total(points, gram) / model.count
    mean = held[-1, :-1]
    return float(np.abs(held[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0.0))


def whitened_components(
    rows: DataFrame, id_col: str, vector_col: str, components: int = 32, scale: int = 64, offset: int = 0
) -> DataFrame:
    """One row for each vector and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    Vectors are put on a grid first (see ``grid_points``, which also says which
    ones are left out), so that mean and ``deviation`` are exact: the sum over
    dimensions of ``(n * x - sum of x) ** 2``, null where that exceeds 64 bits.
    Components count from 1 by falling variance; there are at most as many as
    directions in which the vectors differ, so none for equal vectors. Repeated
    rows count as often as they occur, ids may be null or repeat, and other
    columns are ignored. An empty table gives an empty result.
    """
    points = stored(grid_points(rows, id_col, vector_col, scale, offset), "whitening-points")
    model = fit(points, components)
    error = identity_error(points, model) if model else 0.0

    def run(batches):
        for batch in batches:
            if not batch.num_rows or not model or not len(model.variances):
                continue
            m, k = matrix(batch.column("point")), len(model.variances)
            off = model.count * m - model.sums
            fits = (off.astype(float) ** 2).sum(1) < 2.0**62
            deviation = np.where(fits, (np.where(fits[:, None], off, 0) ** 2).sum(1), 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(m)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(m))),
                pa.array(np.full(len(m) * k, model.count)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                pa.array(model.apply(m).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(m))),
                pa.array(np.full(len(m) * k, error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(
        run,
        f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, with the share of variance of each."""
    rows = load_table(spark, data_dir, "embeddings")
    return whitened_components(rows, "vec_id", "embedding", offset=1_000_000).withColumnRenamed("id", "vec_id")
