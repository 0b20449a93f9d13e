"""Exact search for the vectors with the highest inner products.

No inner product exceeds the product of the two lengths, so the longest
vectors are compared first, and the scores they reach rule out shorter ones.
All vectors are also turned so that the first few coordinates hold most of
their length (by the singular vectors of the whole table). A partial sum over
those, plus the product of the lengths that remain, is an upper bound of the
score; only vectors whose bound reaches a query's current k-th score are
scored exactly.
"""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelog.llm.tables import stored
from zonelog.llm.vectors import grid_points, matrix, total
from zonelog.sources.tables import load_table

QUERIES_AT_ONCE = 1 << 16
#: The longest vectors that the first two rounds hold, as shares of all.
EARLY_SHARES = (1 / 64, 1 / 8)
LEADING_SHARE = 4
TILE = 256
LOWEST = np.iinfo(np.int64).min
#: Above the rounding error of a sum of products, as a share of the two lengths.
SLACK = 1e-9


def _best(query, score, found, k):
    """The ``k`` highest scores of each query; the smaller id wins a tie."""
    order = np.lexsort((found, -score, query))
    query, score, found = query[order], score[order], found[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], found[keep]


class Queries:
    """A block of queries with the scores that a new vector has to beat."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.axes, self.k = ids, axes, k
        self.points = points
        self.lead = max(1, len(axes) // LEADING_SHARE)
        turned = points @ axes
        self.turned = turned[:, : self.lead]
        self.rest = np.linalg.norm(turned[:, self.lead :], axis=1)
        self.length = np.linalg.norm(points.astype(float), axis=1)
        self.least = np.full(len(ids), LOWEST)
        self.last = np.full(len(ids), np.iinfo(np.int64).max)

    def raise_bar(self, query, score, found) -> None:
        """Take over the k-th score of each query, and its id, from its best ``k`` so far."""
        place = np.arange(len(query)) - np.searchsorted(query, query)
        at = place == self.k - 1
        self.least[query[at]], self.last[query[at]] = score[at], found[at]

    def meet(self, ids: np.ndarray, points: np.ndarray):
        """``query, score, id`` of the vectors in a block that may be among a query's best."""
        length = np.linalg.norm(points.astype(float), axis=1)
        turned = points @ self.axes
        rest = np.linalg.norm(turned[:, self.lead :], axis=1)
        turned = turned[:, : self.lead]
        exact = float if self.length.max() * length.max() < 2**53 else np.int64
        near = np.nonzero(self.length * length.max() * (1 + SLACK) >= self.least)[0]
        out = []
        for start in range(0, len(near), TILE):
            q = near[start : start + TILE]
            bound = self.turned[q] @ turned.T + np.outer(self.rest[q], rest)
            bound += SLACK * np.outer(self.length[q], length)
            live = np.nonzero((bound >= self.least[q, None]).any(0))[0]
            if not len(live):
                continue
            score = (self.points[q].astype(exact) @ points[live].astype(exact).T).astype(np.int64)
            score[self.ids[q, None] == ids[live]] = LOWEST
            bar = self.least[q, None]
            enters = (score > bar) | ((score == bar) & (ids[live] < self.last[q, None]))
            enters &= score > LOWEST
            if len(live) > self.k:
                enters &= score >= np.partition(score, -self.k, axis=1)[:, -self.k, None]
            row, column = np.nonzero(enters)
            out.append((q[row], score[row, column], ids[live][column]))
        return out


def _search(points: DataFrame, queries: Queries) -> DataFrame:
    """``query, query_id, id, score``: the best vectors that each task finds for each query."""
    shared = points.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        block = copy(shared.value)
        block.least, block.last = block.least.copy(), block.last.copy()
        none = np.zeros(0, np.int64)
        best = (none, none, none)
        for batch in batches:
            if not batch.num_rows:
                continue
            found = block.meet(batch.column("id").to_numpy(), matrix(batch.column("point")))
            if found:
                best = _best(*(np.concatenate(x) for x in zip(best, *found)), block.k)
                block.raise_bar(*best)
        query, score, found = best
        yield pa.RecordBatch.from_pydict({"query": query, "query_id": block.ids[query], "id": found, "score": score})

    return points.select("id", "point").mapInArrow(run, "query bigint, query_id bigint, id bigint, score bigint")


def highest_products(rows: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` highest inner products of each query.

    Vectors are put on a grid first (see ``grid_points``, which also says which
    ones are left out), so scores are exact integers. ``is_query`` is a
    condition on column ``id``, an integer. Every row with another id than the
    query's is a candidate; ties go to the smaller id, and a query gets fewer
    than ``k`` rows only if there are fewer candidates. Rows without an id take
    no part, rows repeated with the same id and vector count once, other
    columns are ignored, and an empty table gives an empty result.

    Queries are broadcast in blocks of at most ``QUERIES_AT_ONCE``, so memory
    stays bounded however many there are, and each block meets the vectors in
    rounds by falling length.
    """
    grid = grid_points(rows.where(F.col(id_col).isNotNull()), id_col, vector_col, scale)
    squares = F.aggregate("point", F.lit(0.0), lambda held, x: held + x.cast("double") * x)
    points = stored(
        grid.select(F.col("id").cast("long"), "point", F.sqrt(squares).alias("length"))
        .repartitionByRange(F.desc("length"), "id")
        .dropDuplicates(["length", "id", "point"])
        .sortWithinPartitions(F.desc("length"), "id"),
        "search-points",
    )
    held = total(points, lambda m: m.astype(float).T @ m)
    axes = np.linalg.svd(held)[0] if held.size else held
    early = points.approxQuantile("length", [1 - x for x in EARLY_SHARES], 0.002)
    cuts = [float("inf"), *early, -1.0]

    asked = points.where(is_query)
    blocks = asked.count() // QUERIES_AT_ONCE + 1
    while True:
        block = F.pmod(F.xxhash64("id", "point"), F.lit(blocks))
        largest = asked.groupBy(block.alias("block")).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= QUERIES_AT_ONCE:
            break
        blocks += 1 + blocks // 8

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    results = points.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    for number in range(blocks):
        chosen = asked.where(block == number).select("id", "point").toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        ids, vectors = (chosen.column(c).combine_chunks() for c in ("id", "point"))
        queries = Queries(ids.to_numpy(), matrix(vectors), axes, k)
        best = None
        for above, least in zip(cuts, cuts[1:]):
            found = _search(points.where((F.col("length") < above) & (F.col("length") >= least)), queries)
            merged = found if best is None else found.union(best.drop("rank"))
            best = stored(merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "search-best")
            if least > 0:
                so_far = best.orderBy("query", "rank").toArrow()
                queries.raise_bar(*(so_far.column(c).to_numpy() for c in ("query", "score", "id")))
        results = results.union(best.select("query_id", "rank", "id", "score"))
    return results


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the highest inner product, for every fiftieth one."""
    rows = load_table(spark, data_dir, "embeddings")
    found = highest_products(rows, "vec_id", "embedding", F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
