"""Iterative walks over the alias graph (edges name -> rdata).

Each algorithm advances a frontier DataFrame one step per round with a join
against an edge table keyed by name. Every round's frontier is written as a
Parquet table under the session's shared checkpoint folder and read back,
which cuts the lineage (a lost executor recomputes one round, not the whole
walk) and lets the driver test cheaply whether anything is left to do.
Rounds stop when the frontier is empty, so their number follows the longest
walk, not the data size. When an algorithm ends, its result is written once
more and the round tables it wrote are removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.session import work_dir


class Rounds:
    """Round tables of one run of an iterative algorithm."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.base = work_dir(spark, f"rounds/{purpose}/{uuid.uuid4().hex}")
        self.n = 0

    def settle(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next round table and read it back."""
        path = f"{self.base}/r{self.n:04d}"
        self.n += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result next to the rounds, then remove the round tables."""
        path = f"{self.base}/result"
        df.write.mode("overwrite").parquet(path)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for i in range(self.n):
            p = jvm.org.apache.hadoop.fs.Path(f"{self.base}/r{i:04d}")
            p.getFileSystem(conf).delete(p, True)
        return self.spark.read.parquet(path)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ walks


def least_target(edges: DataFrame) -> DataFrame:
    """``name, next``: each name's least target (one row per name)."""
    return edges.groupBy("name").agg(F.min("rdata").alias("next"))


def resolve_aliases(
    edges: DataFrame, owners: DataFrame, max_hops: int = 32, rounds_per_write: int = 4
) -> DataFrame:
    """``name, terminal, hops, status`` for every name with an edge.

    From each name, follow the least target until a name without an edge
    ('resolved' if ``owners`` holds it, else 'dangling'; terminal is that
    name), a name already on the walk ('cycle'), or ``max_hops`` edges
    without either ('too_long'). ``owners`` has one column ``name``.

    Walks advance ``rounds_per_write`` steps between writes of the frontier.
    Finished walks ride along in the frontier with a join condition that
    cannot match, partitioned by their own last name like any other row.
    """
    rounds = Rounds(edges.sparkSession, "resolve")
    nxt = rounds.settle(least_target(edges).withColumnRenamed("name", "_k"))
    frontier = nxt.select(
        F.col("_k").alias("start"), F.col("_k").alias("cur"), F.lit(0).alias("hops"),
        F.array("_k").alias("seen"), F.lit("go").alias("state"),
    )
    done: list[DataFrame] = []
    while True:
        for _ in range(rounds_per_write):
            going = F.col("state") == "go"
            step = frontier.join(nxt, (frontier["cur"] == nxt["_k"]) & going, "left")
            new_state = (
                F.when(~going, F.col("state"))
                .when(F.col("next").isNull(), F.lit("end"))
                .when(F.col("hops") >= max_hops, F.lit("too_long"))
                .when(F.array_contains("seen", F.col("next")), F.lit("cycle"))
                .otherwise(F.lit("go"))
            )
            step = step.withColumn("_new", new_state)
            moved = going & F.col("_new").isin("go", "cycle")
            frontier = step.select(
                "start",
                F.when(F.col("_new") == "go", F.col("next")).otherwise(F.col("cur")).alias("cur"),
                F.when(moved, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
                F.when(F.col("_new") == "go", F.concat("seen", F.array("next"))).otherwise(F.col("seen")).alias("seen"),
                F.col("_new").alias("state"),
            )
        frontier = rounds.settle(frontier)
        done.append(frontier.filter(F.col("state") != "go").drop("seen"))
        frontier = frontier.filter(F.col("state") == "go")
        if frontier.isEmpty():
            break
    finished = union_all(done)
    # Written first, so that a terminal shared by very many names can be split.
    owned = rounds.settle(owners.select(F.col("name").alias("terminal")).distinct())
    owned = owned.withColumn("_owned", F.lit(True))
    result = finished.select(
        F.col("start").alias("name"),
        F.when(F.col("state") == "end", F.col("cur")).alias("terminal"),
        F.col("hops").cast("int").alias("hops"),
        "state",
    ).join(owned, "terminal", "left")
    return rounds.finish(result.select(
        "name",
        "terminal",
        "hops",
        F.when(F.col("state") == "end", F.when(F.col("_owned"), F.lit("resolved")).otherwise(F.lit("dangling")))
        .otherwise(F.col("state"))
        .alias("status"),
    ))


def depth_histogram(resolution: DataFrame) -> DataFrame:
    """``status, hops, names``: starting names per outcome and walk length."""
    return resolution.groupBy("status", "hops").agg(F.count(F.lit(1)).alias("names"))


# ------------------------------------------------------------------ cycles


def _without_dead_ends(rounds: Rounds, edges: DataFrame, layers: int = 4) -> DataFrame:
    """The edges (``cur, nxt``) that walks of any length lead to and go on from.

    Each written table is rid of names that no walk of ``layers`` edges leads
    to, and of names that none starts from, until nothing more goes.
    """
    core = rounds.settle(edges)
    left = core.count()
    while left:
        reached = core.select(F.col("nxt").alias("v")).distinct()
        onward = core.select(F.col("cur").alias("v")).distinct()
        for _ in range(layers - 1):
            reached = core.join(reached, core["cur"] == reached["v"], "left_semi").select(F.col("nxt").alias("v")).distinct()
            onward = core.join(onward, core["nxt"] == onward["v"], "left_semi").select(F.col("cur").alias("v")).distinct()
        core = rounds.settle(
            core.join(reached.withColumnRenamed("v", "cur"), "cur", "left_semi")
            .join(onward.withColumnRenamed("v", "nxt"), "nxt", "left_semi")
            .select("cur", "nxt")
        )
        before, left = left, core.count()
        if left == before:
            break
    return core


def strong_components(rounds: Rounds, edges: DataFrame) -> DataFrame:
    """``name, component`` of every name on a loop of the distinct ``edges`` (``cur, nxt``).

    Names between two loops may be listed too, as components of one name.

    Two names have one component if each leads to the other; it is named by its
    least name. Chains and tails are taken off first. Every name then learns the
    least name that leads to it and the least one it leads to. Where both agree,
    that name stands for the component; links between names that disagree lie on
    no loop and are cut, and what is left goes into the next turn.
    """
    core = _without_dead_ends(rounds, edges)
    done = [core.select(F.col("cur").alias("name"), F.col("nxt").alias("component")).where("false")]
    while not core.isEmpty():
        labels = _least_both_ways(rounds, core)
        done.append(labels.where("before = after").select("name", F.col("before").alias("component")))
        open_names = labels.where("before <> after")
        here = open_names.select(F.col("name").alias("cur"), "before", "after")
        there = open_names.select(F.col("name").alias("nxt"), "before", "after")
        core = rounds.settle(core.join(here, "cur").join(there, ["nxt", "before", "after"]).select("cur", "nxt"))
    return union_all(done)


def _least_both_ways(rounds: Rounds, edges: DataFrame) -> DataFrame:
    """``name, before, after``: the least name that leads to each name, and that it leads to.

    Each round takes the labels of neighbours and then the labels of those
    labels, which doubles the distance that labels have come.
    """
    names = edges.select(F.col("cur").alias("name")).union(edges.select("nxt")).distinct()
    labels = rounds.settle(names.select("name", F.col("name").alias("before"), F.col("name").alias("after")))
    while True:
        ahead = edges.join(labels, edges["nxt"] == labels["name"]).select(
            F.col("cur").alias("name"), F.lit(None).cast("string").alias("before"), "after"
        )
        behind = edges.join(labels, edges["cur"] == labels["name"]).select(
            F.col("nxt").alias("name"), "before", F.lit(None).cast("string").alias("after")
        )
        near = rounds.settle(
            labels.union(ahead).union(behind).groupBy("name").agg(F.min("before").alias("before"), F.min("after").alias("after"))
        )
        before = near.select(F.col("name").alias("before"), F.col("before").alias("first"))
        after = near.select(F.col("name").alias("after"), F.col("after").alias("last"))
        moved = rounds.settle(
            near.join(before, "before").join(after, "after").select("name", F.col("first").alias("before"), F.col("last").alias("after"))
        )
        if moved.join(labels, ["name", "before", "after"], "left_anti").isEmpty():
            return moved
        labels = moved


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """``name, shortest_cycle`` for every name a walk can lead back to.

    A cycle stays within one strongly connected component, so only the edges
    inside components are searched, and only names on a loop start a search. A
    breadth-first search from every such name then advances one level per
    round; a search stops at the first level that returns to its source, and
    each (source, name) pair is visited once.
    """
    rounds = Rounds(edges.sparkSession, "cycles")
    links = rounds.settle(edges.select(F.col("name").alias("cur"), F.col("rdata").alias("nxt")).dropna().distinct())
    none = links.where("false").select(F.col("cur").alias("name"), F.lit(0).alias("shortest_cycle"))
    here = strong_components(rounds, links).withColumnRenamed("name", "cur")
    if here.isEmpty():
        return rounds.finish(none)
    here = rounds.settle(here)
    there = here.withColumnRenamed("cur", "nxt")
    core = rounds.settle(links.join(here, "cur").join(there, ["nxt", "component"]).select("cur", "nxt"))
    if core.isEmpty():
        return rounds.finish(none)
    level = 1
    # The core edges are distinct already, so they are the first level as they stand.
    frontier = core.select(F.col("cur").alias("src"), F.col("nxt").alias("cur"))
    found: list[DataFrame] = []
    found_srcs = None
    # Each level's frontier is written once; the visited pairs are the union
    # of those tables. Every few levels the union is written as one table,
    # so a deep search does not reread a growing list of level tables.
    levels = [frontier]
    while True:
        hit = frontier.filter(F.col("cur") == F.col("src")).select("src").distinct()
        hit = hit.withColumn("shortest_cycle", F.lit(level))
        found.append(hit)
        found_srcs = hit.select("src") if found_srcs is None else found_srcs.unionByName(hit.select("src"))
        open_rows = frontier.filter(F.col("cur") != F.col("src")).join(found_srcs, "src", "left_anti")
        nxt = (
            open_rows.join(core, "cur")
            .select("src", F.col("nxt").alias("cur"))
            .distinct()
            .join(union_all(levels), ["src", "cur"], "left_anti")
        )
        frontier = rounds.settle(nxt)
        if frontier.isEmpty():
            break
        levels.append(frontier)
        if len(levels) > 4:
            levels = [rounds.settle(union_all(levels))]
        level += 1
    return rounds.finish(
        union_all(found).select(F.col("src").alias("name"), F.col("shortest_cycle").cast("int"))
    )


# ------------------------------------------------------------------ components


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _normalise(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return (
        pairs.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component, size`` of the undirected graph of ``edges``.

    Uses the alternating large-star / small-star contraction (Kiveris et
    al., 2014), which needs O(log^2 n) rounds and never gathers a component
    in one task. It ends when every edge joins a vertex to its component's
    least vertex. ``component`` is that least vertex.
    """
    rounds = Rounds(edges.sparkSession, "components")
    vertices = (
        edges.select(F.col("name").alias("vertex"))
        .unionByName(edges.select(F.col("rdata").alias("vertex")))
        .distinct()
    )
    e = rounds.settle(_normalise(edges, "name", "rdata"))
    while True:
        # Large star: attach every larger neighbour of u to u's least neighbour.
        nb = _both_ways(e)
        # Least neighbours are written first, so that a large centre can be split.
        m = rounds.settle(nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = rounds.settle(
            _normalise(nb.filter(F.col("v") > F.col("u")).join(m, "u").select("v", "m"), "v", "m")
        )
        # Small star: attach u and its smaller neighbours to the least of them.
        nb2 = _both_ways(large).filter(F.col("v") <= F.col("u"))
        m2 = rounds.settle(nb2.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        small = _normalise(
            nb2.join(m2, "u").select("v", "m").unionByName(m2.select(F.col("u").alias("v"), "m")),
            "v",
            "m",
        )
        e = rounds.settle(small)
        # A star forest: no vertex is both a leaf and a centre, and each leaf
        # has one edge.
        leaves_twice = e.groupBy("hi").count().filter(F.col("count") > 1).select("hi")
        centre_leaf = e.select(F.col("lo").alias("hi")).join(e.select("hi"), "hi", "left_semi")
        if leaves_twice.unionByName(centre_leaf).isEmpty():
            break
    labelled = vertices.join(e.select(F.col("hi").alias("vertex"), F.col("lo").alias("c")), "vertex", "left")
    labelled = rounds.settle(labelled.select("vertex", F.coalesce("c", "vertex").alias("component")))
    sizes = rounds.settle(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return rounds.finish(labelled.join(sizes, "component").select("vertex", "component", "size"))


# ------------------------------------------------------------------ paths


def maximal_paths(edges: DataFrame, rounds_per_write: int = 4) -> DataFrame:
    """Every maximal simple alias path: ``n0, path, hops, ends``.

    Paths start at every name with an edge and grow along every edge. A
    path ends when its last name has no edge (``ends='no_target'``) or when
    the next name is already on it (``ends='cycle'``; the path then closes
    with that repeated name). Paths grow ``rounds_per_write`` steps between
    writes; finished paths ride along with a join condition that cannot
    match.
    """
    rounds = Rounds(edges.sparkSession, "paths")
    e = rounds.settle(edges.select(F.col("name").alias("_k"), F.col("rdata").alias("next")).distinct())
    frontier = e.select(
        F.col("_k").alias("n0"), F.array("_k").alias("path"), F.col("_k").alias("last"), F.lit("go").alias("ends")
    ).distinct()
    done: list[DataFrame] = []
    while True:
        for _ in range(rounds_per_write):
            going = F.col("ends") == "go"
            step = frontier.join(e, (frontier["last"] == e["_k"]) & going, "left")
            state = (
                F.when(~going, F.col("ends"))
                .when(F.col("next").isNull(), F.lit("no_target"))
                .when(F.array_contains("path", F.col("next")), F.lit("cycle"))
                .otherwise(F.lit("go"))
            )
            frontier = step.select(
                "n0",
                F.when(going & F.col("next").isNotNull(), F.concat("path", F.array("next")))
                .otherwise(F.col("path"))
                .alias("path"),
                F.when(going, F.coalesce("next", "last")).otherwise(F.col("last")).alias("last"),
                state.alias("ends"),
            )
        frontier = rounds.settle(frontier)
        done.append(frontier.filter(F.col("ends") != "go").select("n0", "path", "ends"))
        frontier = frontier.filter(F.col("ends") == "go")
        if frontier.isEmpty():
            break
    return rounds.finish(union_all(done).select(
        "n0", "path", (F.size("path") - 1).cast("int").alias("hops"), "ends"
    ))


def record_chains(records: DataFrame, length: int = 4, mode: str = "pair") -> DataFrame:
    """Chains of whole records ``r0..r<length-1>`` with r[i].rdata = r[i+1].name.

    ``records`` needs ``name`` and ``rdata`` plus any other columns; each
    record travels as a struct. In pair mode each stage keeps, per joining
    name, the greatest chain so far with the least record owning that name;
    in all mode every combination is kept. The last record must own its name,
    so every chain ends in a real record.
    """
    cols = records.columns
    rec = records.select(F.struct(*cols).alias("r"))
    if mode == "pair":
        right = rec.groupBy(F.col("r.name").alias("_k")).agg(F.min("r").alias("_r"))
    elif mode == "all":
        right = rec.select(F.col("r.name").alias("_k"), F.col("r").alias("_r"))
    else:
        raise ValueError("mode must be 'pair' or 'all'")
    chain = rec.select(F.col("r").alias("r0"))
    for i in range(1, length):
        names = [f"r{j}" for j in range(i)]
        last = F.col(f"r{i - 1}.rdata")
        if mode == "pair":
            keyed = chain.groupBy(last.alias("_k")).agg(F.max(F.struct(*names)).alias("_c")).select(
                "_k", *[F.col(f"_c.{n}").alias(n) for n in names]
            )
        else:
            keyed = chain.select(last.alias("_k"), *names)
        chain = keyed.join(right, "_k").select(*names, F.col("_r").alias(f"r{i}"))
    return chain
