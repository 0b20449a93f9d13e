from pyspark.sql import functions as F

from fixtures import alias_records
from zonelog.operators import aliases, graph
from zonelog.operators.relational import pair_join, tagged_union


def _paths(df):
    return sorted(";".join(r) for r in df.collect())


def _edges(spark):
    return alias_records(spark).select("name", "rdata")


def test_linked_aliases(spark):
    assert _paths(aliases.linked_aliases(alias_records(spark))) == ["a2;b", "c;d", "p;q", "q;c", "s;s"]


def test_chain_stages_pair(spark):
    stages = aliases.chain_stages(_edges(spark), hops=3, mode="pair")
    assert _paths(stages[0]) == ["a2;b", "c;d", "p;q", "q;c", "s;s"]
    assert _paths(stages[1]) == ["a2;b;c", "c;d;e", "p;q;c", "q;c;d", "s;s;s"]
    assert _paths(stages[2]) == ["p;q;c;d", "q;c;d;e", "s;s;s;s"]


def test_chain_stages_all(spark):
    stages = aliases.chain_stages(_edges(spark), hops=3, mode="all")
    assert _paths(stages[2]) == [
        "a2;b;c;d", "a2;b;c;d2", "a;b;c;d", "a;b;c;d2", "b;c;d;e", "p;q;c;d", "p;q;c;d2", "q;c;d;e", "s;s;s;s"
    ]


def test_unpaired_records(spark):
    e = alias_records(spark).select("name", "rdata", F.concat_ws(";", "name", "rdata").alias("record"))
    keyed = e.select(F.lit(1).alias("side"), F.col("name").alias("key"), "record").unionByName(
        e.select(F.lit(2).alias("side"), F.col("rdata").alias("key"), "record"))
    out = aliases.unpaired_records(keyed).collect()
    side1 = sorted(r.record for r in out if r.side == 1)
    side2 = sorted(r.record for r in out if r.side == 2)
    assert side1 == ["a2;b", "a;b", "c;d", "p;q", "x;y"]
    # "a2;b" sorts before "a;b" by bytes, so it is the withheld least record.
    assert side2 == ["a;b", "c;d2", "d;e", "q;c", "x;y"]


def test_unpaired_law_with_repeats(spark):
    rows = [(1, "k"), (1, "k"), (1, "k"), (2, "k"), (2, "j")]
    keyed = spark.createDataFrame([(s, k, f"r{i % 2}") for i, (s, k) in enumerate(rows)], "side int, key string, record string")
    # Left 3, right 2 rows; one key on both sides withholds two rows.
    assert aliases.unpaired_records(keyed).count() == len(rows) - 2


def test_pair_join_counts(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2), ("j", 3)], "key string, v int")
    right = spark.createDataFrame([("k", 10), ("k", 20), ("m", 30)], "key string, v int")
    got = pair_join(left, right, "key", "key", ["v"], ["v"]).collect()
    assert [(r.key, r.l.v, r.r.v) for r in got] == [("k", 2, 10)]


def test_tagged_union(spark):
    a = spark.createDataFrame([(1,)], "x int")
    got = tagged_union(a, a, a).groupBy("source_tag").count().collect()
    assert sorted((r.source_tag, r["count"]) for r in got) == [(1, 1), (2, 1), (3, 1)]


def test_record_chains(spark):
    recs = alias_records(spark).select("name", "rdata", "record_id")
    got = sorted(tuple(r[f"r{i}"].name for i in range(4)) for r in graph.record_chains(recs).collect())
    assert ("s", "s", "s", "s") in got
    for chain in graph.record_chains(recs, mode="all").collect():
        assert all(chain[f"r{i}"].rdata == chain[f"r{i + 1}"].name for i in range(3))


def test_repeat_rows_in_blocks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 7), ("c", 1)], "k string, n long")
    got = aliases.repeat_rows(df, "n", block=2).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in got) == [("a", 3), ("b", 7), ("c", 1)]
    assert aliases.repeat_rows(df, "n", block=2).columns == ["k"]


def test_record_chains_all_mode_brute_force(spark):
    edges = [("a", "b"), ("a2", "b"), ("b", "c"), ("b", "c"), ("c", "d"), ("c", "d2"),
             ("d", "e"), ("p", "q"), ("q", "c"), ("s", "s")]
    recs = spark.createDataFrame([(i, n, r) for i, (n, r) in enumerate(edges)], "record_id long, name string, rdata string")
    got = sorted(tuple(r[f"r{i}"].record_id for i in range(4))
                 for r in graph.record_chains(recs.select("name", "rdata", "record_id"), mode="all").collect())
    want = sorted(
        (i, j, k, m)
        for i, a in enumerate(edges) for j, b in enumerate(edges) for k, c in enumerate(edges) for m, d in enumerate(edges)
        if a[1] == b[0] and b[1] == c[0] and c[1] == d[0]
    )
    assert got == want
