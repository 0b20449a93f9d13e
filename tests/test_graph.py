import random

from hypothesis import given, settings
from hypothesis import strategies as st

from zonelog.operators import graph


def _walk(edges, owners, start, max_hops=32):
    nxt = {}
    for a, b in edges:
        nxt[a] = min(nxt.get(a, b), b)
    seen, cur, hops = [start], start, 0
    while True:
        if cur not in nxt:
            return (cur, hops, "resolved" if cur in owners else "dangling")
        if hops >= max_hops:
            return (None, hops, "too_long")
        cur = nxt[cur]
        hops += 1
        if cur in seen:
            return (None, hops, "cycle")
        seen.append(cur)


def _shortest_cycles(edges):
    adj = {}
    for a, b in set(edges):
        adj.setdefault(a, set()).add(b)
    out = {}
    for src in adj:
        frontier, seen, d = set(adj[src]), set(adj[src]), 1
        while frontier:
            if src in frontier:
                out[src] = d
                break
            nxt = {b for a in frontier for b in adj.get(a, ())} - seen
            seen |= nxt
            frontier, d = nxt, d + 1
    return out


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(m), len(m)) for m in groups.values() for v in m}


def _df(spark, edges):
    return spark.createDataFrame(edges, "name string, rdata string")


def _random_graph(seed, n=40, m=55):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(n)]
    return [(rnd.choice(names), rnd.choice(names + ["ext1", "ext2"])) for _ in range(m)]


EXAMPLE = [("a", "b"), ("a2", "b"), ("b", "c"), ("c", "d"), ("c", "d2"), ("d", "e"),
           ("p", "q"), ("q", "c"), ("s", "s"), ("x", "y"), ("m", "n"), ("n", "m"), ("t", "m")]


def test_resolution_example(spark):
    owners = {"a", "b", "c", "d", "e", "p", "q", "s", "x", "m", "n", "t", "a2"}
    got = {r.name: (r.terminal, r.hops, r.status) for r in graph.resolve_aliases(
        _df(spark, EXAMPLE), spark.createDataFrame([(o,) for o in owners], "name string")).collect()}
    want = {s: _walk(EXAMPLE, owners, s) for s, _ in EXAMPLE}
    assert got == want
    assert got["s"] == (None, 1, "cycle") and got["t"] == (None, 3, "cycle")
    assert got["x"] == ("y", 1, "dangling") and got["a"] == ("e", 4, "resolved")


def test_resolution_too_long(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    owners = spark.createDataFrame([(f"c{i:03d}",) for i in range(41)], "name string")
    got = {r.name: (r.terminal, r.hops, r.status) for r in graph.resolve_aliases(_df(spark, chain), owners).collect()}
    assert got["c000"] == (None, 32, "too_long")
    assert got["c008"] == ("c040", 32, "resolved")
    assert got["c039"] == ("c040", 1, "resolved")


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000))
def test_graph_walks_match_brute_force(spark, seed):
    edges = _random_graph(seed)
    df = _df(spark, edges)
    assert {r.name: r.shortest_cycle for r in graph.shortest_cycles(df).collect()} == _shortest_cycles(edges)
    got = {r.vertex: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


def test_components_example(spark):
    got = {r.vertex: (r.component, r.size) for r in graph.connected_components(_df(spark, EXAMPLE)).collect()}
    assert got == _components(EXAMPLE)
    assert got["s"] == ("s", 1)


def test_maximal_paths(spark):
    edges = [("a", "b"), ("b", "c"), ("b", "d"), ("d", "a"), ("s", "s")]
    got = sorted((";".join(r.path), r.ends) for r in graph.maximal_paths(_df(spark, edges)).collect())
    assert ("a;b;c", "no_target") in got and ("a;b;d;a", "cycle") in got and ("s;s", "cycle") in got
    assert all(h.count(";") >= 1 for h, _ in got)
    assert len(got) == len(set(got))


def _maximal_paths(edges):
    adj = {}
    for a, b in set(edges):
        adj.setdefault(a, set()).add(b)
    out = []

    def grow(path):
        last = path[-1]
        if last not in adj:
            out.append((";".join(path), "no_target"))
            return
        for t in sorted(adj[last]):
            if t in path:
                out.append((";".join(path + [t]), "cycle"))
            else:
                grow(path + [t])

    for start in adj:
        grow([start])
    return sorted(out)


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 10_000))
def test_maximal_paths_match_brute_force(spark, seed):
    edges = _random_graph(seed, n=25, m=30)
    got = sorted((";".join(r.path), r.ends) for r in graph.maximal_paths(_df(spark, edges)).collect())
    assert got == _maximal_paths(edges)


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "name string, rdata string")
    owners = spark.createDataFrame([], "name string")
    assert graph.resolve_aliases(empty, owners).count() == 0
    assert graph.shortest_cycles(empty).count() == 0
    assert graph.connected_components(empty).count() == 0
    assert graph.maximal_paths(empty).count() == 0


def test_long_cycle_needs_many_levels(spark):
    ring = [(f"r{i:02d}", f"r{(i + 1) % 12:02d}") for i in range(12)]
    edges = ring + [("t0", "r00"), ("r05", "x")]
    got = {r.name: r.shortest_cycle for r in graph.shortest_cycles(_df(spark, edges)).collect()}
    assert got == {f"r{i:02d}": 12 for i in range(12)}


def test_chains_without_a_cycle_start_no_search(spark, monkeypatch):
    written = []
    settle = graph.Rounds.settle
    monkeypatch.setattr(graph.Rounds, "settle", lambda self, df: written.append(1) or settle(self, df))
    chain = [(f"n{i}", f"n{i + 1}") for i in range(24)]
    assert graph.shortest_cycles(_df(spark, chain)).isEmpty()
    assert len(written) <= 5
    tails = [("t1", "t2"), ("t2", "x"), ("x", "y"), ("y", "x"), ("y", "u1"), ("u1", "u2")]
    got = {r.name: r.shortest_cycle for r in graph.shortest_cycles(_df(spark, tails)).collect()}
    assert got == {"x": 2, "y": 2}
