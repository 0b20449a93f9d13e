"""K-means over integer vectors that skips most distances by Ptolemy's inequality.

For any vector x, centroid c and pivots p and q, the product of the diagonals
of a quadrilateral is at most the sum of the products of opposite sides, so

    d(x, c) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)| / d(p, q).

Distances from each vector to a few fixed pivots are stored once. From then on
a round needs only the pivots' distances to the centroids to rule centroids
out, and computes exact distances to those that are left.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import stored
from zonelog.llm.vectors import grid_points, matrix
from zonelog.sources.tables import load_table

PIVOTS = 6
#: Above the rounding error of a bound, as a share of it.
SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances that no vector can be nearer to each centroid than, rounded down.

    ``to_pivots`` has the squared distances of the vectors to the pivots.
    """
    out = np.zeros((len(to_pivots), len(centroids)))
    x, c = np.sqrt(to_pivots), np.sqrt(squared_distances(centroids, pivots))
    between = np.sqrt(squared_distances(pivots, pivots))
    for p, q in combinations(range(len(pivots)), 2):
        left, right = np.outer(x[:, p], c[:, q]), np.outer(x[:, q], c[:, p])
        bound = np.abs(left - right) - SLACK * (left + right)
        np.maximum(out, bound / between[p, q], out=out)
    return out**2 * (1 - SLACK)


def nearest(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray):
    """Number and squared distance of each vector's nearest centroid; the smaller number wins ties."""
    bounds = lower_bounds(to_pivots, pivots, centroids)
    number = bounds.argmin(1)
    least = ((points - centroids[number]) ** 2).sum(1)
    for k, centroid in enumerate(centroids):
        open_rows = np.nonzero((bounds[:, k] <= least) & (number != k))[0]
        distance = ((points[open_rows] - centroid) ** 2).sum(1)
        closer = (distance < least[open_rows]) | ((distance == least[open_rows]) & (k < number[open_rows]))
        rows = open_rows[closer]
        number[rows], least[rows] = k, distance[closer]
    return number, least


def _with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                found = squared_distances(matrix(batch.column("point")), pivots)
                yield batch.append_column("to_pivots", pa.array(list(found), pa.list_(pa.int64())))

    kind = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(run, f"id {kind}, point array<bigint>, to_pivots array<bigint>")


def _moved(points: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of the mean of its vectors; one without vectors stays."""

    def run(batches):
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                m = matrix(batch.column("point"))
                number, _ = nearest(m, matrix(batch.column("to_pivots")), pivots, centroids)
                for k in np.unique(number):
                    mine = m[number == k]
                    sums[k] += np.append(mine.sum(0), len(mine))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = points.select("point", "to_pivots").mapInArrow(run, "cell bigint, value bigint")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()
    sums = found.column("value").to_numpy().reshape(len(centroids), -1)
    held = sums[:, -1:] > 0
    return np.where(held, sums[:, :-1] // np.where(held, sums[:, -1:], 1), centroids)


def clusters(
    rows: DataFrame, id_col: str, vector_col: str, count: int, rounds: int, scale: int = 64,
    width: int | None = None, seed: int = 1,
) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each vector.

    Vectors are put on a grid first (see ``grid_points``, which also says which
    ones are left out), so all distances and means are exact integers. The
    first centroids are the ``count`` vectors with the least SHA-256 of
    ``seed:id``. Each round assigns all vectors to the nearest centroid and
    moves every centroid to the floor of its vectors' mean; then they are
    assigned once more. ``distance`` is squared, and the inertias are its sums
    over the cluster and over all.

    With fewer vectors than ``count`` there are as many centroids as vectors.
    Rows with a null id are clustered but start no centroid. Repeated rows each
    count, rows with one id rank by their vectors, other columns are ignored,
    and an empty table gives an empty result.
    """
    points = grid_points(rows, id_col, vector_col, scale, width=width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.where("id is not null").orderBy(order, "point").limit(count).toArrow()
    if not first.num_rows:
        return points.where("false").selectExpr(
            "id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    centroids = matrix(first.column("point").combine_chunks())
    pivots = np.unique(centroids, axis=0)[:PIVOTS]
    points = stored(_with_pivot_distances(points, pivots), "cluster-points")
    for _ in range(rounds):
        centroids = _moved(points, pivots, centroids)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                found = nearest(matrix(batch.column("point")), matrix(batch.column("to_pivots")), pivots, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(found[0], pa.int32()), pa.array(found[1])], ["id", "cluster", "distance"]
                )

    kind = points.schema["id"].dataType.simpleString()
    placed = stored(points.mapInArrow(run, f"id {kind}, cluster int, distance bigint"), "clusters")
    spread = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return placed.select(
        "*",
        F.get(F.lit([spread.get(k, 0) for k in range(len(centroids))]), F.col("cluster")).cast("long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 components in one of 16 clusters, after 3 rounds."""
    rows = load_table(spark, data_dir, "embeddings")
    return clusters(rows, "vec_id", "embedding", count=16, rounds=3, width=64).withColumnRenamed("id", "vec_id")
