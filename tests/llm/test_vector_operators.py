"""Vector operators against brute-force versions, on small vectors made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonelog.llm import centroids, product_search, whitening
from zonelog.llm.vectors import grid_points

SCHEMA = "id long, vector array<float>, point string, score string, cluster string"
WIDTH = 6


@pytest.fixture(scope="module")
def rows():
    """Unequal lengths, ties, a vector that a third of the rows share, and unusable vectors."""
    draw = random.Random(11)
    found = [[draw.gauss(0, 1 + i % 5) for _ in range(WIDTH)] for i in range(160)]
    found += [found[3]] * 80 + [[0.0] * WIDTH, [-x for x in found[4]]]
    odd = [None, [], [1.0] * (WIDTH - 1), [float("nan")] + [1.0] * (WIDTH - 1), [float("-inf")] * WIDTH, [None] * WIDTH]
    return list(enumerate(found + odd))


def usable(rows, scale):
    good = [(i, v) for i, v in rows if v and len(v) == WIDTH and None not in v and np.isfinite(v).all()]
    grid = np.floor(scale * np.array([v for _, v in good], np.float32).astype(float)).astype(np.int64)
    return np.array([i for i, _ in good]), grid


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash", "clash") for i, v in rows], SCHEMA).repartition(5)


def test_grid_keeps_sound_vectors_of_the_usual_length(table, rows):
    ids, grid = usable(rows, 64)
    got = {r.id: r.point for r in grid_points(table, "id", "vector", 64, offset=7).collect()}
    assert got == {i: (x + 7).tolist() for i, x in zip(ids.tolist(), grid)}


def test_whitened_components_match_eigenvectors(table, rows):
    ids, x = usable(rows, 64)
    n, sums = len(x), x.sum(0)
    off = x - sums / n
    values, vectors = np.linalg.eigh(off.T @ off / n)
    want = off @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = whitening.whitened_components(table, "id", "vector", components=4, offset=1_000_000)
    got = {(r.id, r.component): r for r in found.collect()}
    assert len(got) == 4 * n
    sign = [1 if got[ids[0], c + 1].whitened * want[0, c] > 0 else -1 for c in range(4)]
    for row, i in enumerate(ids.tolist()):
        for c in range(4):
            r = got[i, c + 1]
            assert r.whitened * sign[c] == pytest.approx(want[row, c], abs=1e-9)
            assert r.explained == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
            assert (r.n, r.deviation) == (n, int(((n * x[row] - sums) ** 2).sum()))
            assert r.identity_error < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    draw = random.Random(2)
    pairs = [(draw.gauss(0, 1000), draw.gauss(0, 1)) for _ in range(50)]
    # The third value repeats the first, the fourth is the same everywhere.
    data = [(None if i == 0 else i % 7, [a, b, a, 5.0]) for i, (a, b) in enumerate(pairs)]
    found = whitening.whitened_components(spark.createDataFrame(data, "id long, vector array<double>"), "id", "vector")
    assert {r.component for r in found.collect()} == {1, 2}
    assert found.count() == 100 and found.agg(F.max("identity_error")).first()[0] < 1e-9
    same = spark.createDataFrame([(1, [2.0, 3.0])] * 4, "id long, vector array<double>")
    assert whitening.whitened_components(same, "id", "vector").count() == 0


def best(ids, x, i, k):
    scores = [(-int(x[j] @ x[i]), int(ids[j])) for j in range(len(x)) if ids[j] != ids[i]]
    return [(int(ids[i]), rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("at_once", [1 << 16, 5])
def test_product_search_matches_all_scores(table, rows, monkeypatch, at_once):
    monkeypatch.setattr(product_search, "QUERIES_AT_ONCE", at_once)
    ids, x = usable(rows, 256)
    found = product_search.highest_products(table, "id", "vector", F.col("id") % 9 == 0, k=4)
    want = [row for i in range(len(x)) if ids[i] % 9 == 0 for row in best(ids, x, i, 4)]
    assert sorted(tuple(r) for r in found.select("query_id", "rank", "id", "score").collect()) == sorted(want)


def test_product_search_on_few_repeated_and_large_rows(spark):
    big, one = 2.0**22, 1 / 256  # scores that doubles can't hold
    data = [(0, [big, one]), (0, [big, one]), (1, [big, 2 * one]), (2, [-big, 3 * one]), (None, [big, big])]
    found = product_search.highest_products(
        spark.createDataFrame(data, "id long, vector array<double>"), "id", "vector", F.col("id") == 0, k=5
    )
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2**60 + 2), (0, 2, 2, 3 - 2**60)]


def brute_clusters(ids, x, count, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    middle = x[order[:count]]
    for step in range(rounds + 1):
        distance = np.stack([((x - c) ** 2).sum(1) for c in middle], 1)
        number = distance.argmin(1)
        if step < rounds:
            middle = np.array([
                x[number == k].sum(0) // (number == k).sum() if (number == k).any() else c for k, c in enumerate(middle)
            ])
    least = distance.min(1)
    return {
        (int(i), int(k), int(d), int(least[number == k].sum()), int(least.sum()),
         hashlib.sha256(",".join(map(str, middle[k].tolist())).encode()).hexdigest())
        for i, k, d in zip(ids, number, least)
    }


@pytest.mark.parametrize("count", [1, 12, 400])
def test_clusters_match_all_distances(table, rows, count):
    ids, x = usable(rows, 64)
    found = centroids.clusters(table, "id", "vector", count=count, rounds=3)
    assert {tuple(r) for r in found.collect()} == brute_clusters(ids, x, count, 3)


def test_ptolemaic_bounds_never_exceed_the_distance_and_rule_centroids_out():
    draw = np.random.default_rng(3)
    middle = draw.integers(-500, 500, (12, 8))
    x = middle[draw.integers(0, 12, 600)] + draw.integers(-40, 40, (600, 8))
    pivots = middle[:6]
    to_pivots = centroids.squared_distances(x, pivots)
    bounds, exact = centroids.lower_bounds(to_pivots, pivots, middle), centroids.squared_distances(x, middle)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(1)[:, None]).mean() > 0.5


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([(1, None)], "id long, vector array<float>")
    for rows in (empty, empty.where("false")):
        assert whitening.whitened_components(rows, "id", "vector").isEmpty()
        assert product_search.highest_products(rows, "id", "vector", F.col("id") > 0, k=3).isEmpty()
        assert centroids.clusters(rows, "id", "vector", count=3, rounds=2).isEmpty()
