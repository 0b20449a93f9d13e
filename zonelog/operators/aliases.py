"""Alias chains built with keyed self-joins of DNS records.

An alias edge runs from a record's name to its rdata. Stages join the end of
a path with records owning that name. In ``mode="pair"`` every joining name
yields one path: the greatest left side with the least right side, both
reduced to one row per key by aggregates before the join, so a hot key costs
one row. ``mode="all"`` keeps every combination, a plain inner join whose hot
keys are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelog.operators.dns import linkable
from zonelog.operators.relational import pair_join

PAYLOAD = ["name", "rtype", "rclass", "ttl", "rdata", "record_id"]


def alias_target_pairs(records: DataFrame) -> DataFrame:
    """``key, left_id, right_id``: one pair per name that is both a target and an owner.

    Left records are keyed by rdata, right records by name; the greatest left
    record pairs with the least right record, records ordered as tuples
    (name, rtype, rclass, ttl, rdata, record_id) with nulls first.
    """
    recs = linkable(records).select(*PAYLOAD)
    joined = pair_join(recs, recs, "rdata", "name", PAYLOAD, PAYLOAD)
    return joined.select("key", F.col("l.record_id").alias("left_id"), F.col("r.record_id").alias("right_id"))


def alias_target_join_all(records: DataFrame) -> DataFrame:
    """``key, left_id, right_id``: every record pair with L.rdata = R.name."""
    recs = linkable(records)
    left = recs.select(F.col("rdata").alias("key"), F.col("record_id").alias("left_id"))
    right = recs.select(F.col("name").alias("key"), F.col("record_id").alias("right_id"))
    return left.join(right, "key", "inner")


def linked_aliases(records: DataFrame) -> DataFrame:
    """``n0, n1``: for each target that also owns a record, its greatest alias."""
    recs = linkable(records).select("name", "rdata")
    owners = recs.select(F.col("name").alias("n1")).distinct()
    best = recs.groupBy(F.col("rdata").alias("n1")).agg(F.max("name").alias("n0"))
    return best.join(owners, "n1", "left_semi").select("n0", "n1")


def alias_chains_all(records: DataFrame) -> DataFrame:
    """Every record triple chained by rdata = name: ``n0..n3, r1_id, r2_id, r3_id``."""
    recs = linkable(records).select("record_id", "name", "rdata")
    r1 = recs.select(F.col("record_id").alias("r1_id"), F.col("name").alias("n0"), F.col("rdata").alias("n1"))
    r2 = recs.select(F.col("record_id").alias("r2_id"), F.col("name").alias("n1"), F.col("rdata").alias("n2"))
    r3 = recs.select(F.col("record_id").alias("r3_id"), F.col("name").alias("n2"), F.col("rdata").alias("n3"))
    return r1.join(r2, "n1").join(r3, "n2").select("n0", "n1", "n2", "n3", "r1_id", "r2_id", "r3_id")


# ----------------------------------------------------------- raw-line chains


def _path_text(cols: list[str]) -> F.Column:
    return F.concat_ws(";", *[F.col(c) for c in cols])


def name_roles(edges: DataFrame) -> DataFrame:
    """``key, best_alias, owns, next`` for every name in ``name, rdata`` edges.

    ``best_alias`` is the greatest name among edges whose rdata is the key,
    ``owns`` says whether the key owns an edge, and ``next`` is the least
    rdata among the key's own edges. Each edge is exploded into its two
    roles, so one scan and one map-side combined aggregate give all three.
    """
    roles = F.explode(
        F.array(
            F.struct(F.col("rdata").alias("key"), F.col("name").alias("alias"), F.lit(None).cast("string").alias("target")),
            F.struct(F.col("name").alias("key"), F.lit(None).cast("string").alias("alias"), F.col("rdata").alias("target")),
        )
    )
    return (
        edges.select(roles.alias("r"))
        .groupBy(F.col("r.key").alias("key"))
        .agg(
            F.max("r.alias").alias("best_alias"),
            F.min("r.target").alias("next"),
        )
        .withColumn("owns", F.col("next").isNotNull())
    )


def _third_stage(roles: DataFrame) -> DataFrame:
    """Stage 3 of pair mode, from the per-name table alone.

    Stage-2 paths are rows of ``roles`` (best alias, name, least target), so
    one more aggregate finds, per name K, both the greatest path ending at K
    and K's least target: each row is exploded into its two roles and grouped
    by K. No join is needed and the input is read once.
    """
    linked = F.col("owns") & F.col("best_alias").isNotNull()
    path = F.struct(
        F.concat_ws(";", "best_alias", "key", "next").alias("t"),
        F.col("best_alias").alias("n0"),
        F.col("key").alias("n1"),
        F.col("next").alias("n2"),
    )
    path_type = "struct<t:string,n0:string,n1:string,n2:string>"
    as_path = F.when(linked, F.struct(F.col("next").alias("k"), path.alias("p"), F.lit(None).cast("string").alias("x")))
    as_owner = F.when(
        F.col("owns"),
        F.struct(F.col("key").alias("k"), F.lit(None).cast(path_type).alias("p"), F.col("next").alias("x")),
    )
    both = (
        roles.select(F.explode(F.array(as_path, as_owner)).alias("r"))
        .filter(F.col("r").isNotNull())
        .groupBy(F.col("r.k").alias("k"))
        .agg(F.max("r.p").alias("best"), F.min("r.x").alias("x"))
        .filter(F.col("best").isNotNull() & F.col("x").isNotNull())
    )
    return both.select(
        F.col("best.n0").alias("n0"), F.col("best.n1").alias("n1"), F.col("best.n2").alias("n2"), F.col("x").alias("n3")
    )


def chain_stages(edges: DataFrame, hops: int = 3, mode: str = "pair") -> list[DataFrame]:
    """Alias paths of 1 to ``hops`` hops from ``name, rdata`` edges.

    Stage 1 pairs each target that owns a record with its greatest alias.
    Each later stage extends paths ending at a name K that owns records: in
    pair mode the greatest path ending at K (by its ';'-joined text) takes
    the least rdata among K's records; in all mode every path takes every
    rdata. Returns one DataFrame per stage with columns ``n0..n<stage>``.

    Pair mode reads the edges once, through ``name_roles``; every stage
    joins that one per-name table, whose shuffle Spark reuses.
    """
    if mode == "pair":
        roles = name_roles(edges)
        linked = roles.filter(F.col("owns") & F.col("best_alias").isNotNull())
        stages = [linked.select(F.col("best_alias").alias("n0"), F.col("key").alias("n1"))]
        if hops >= 2:
            # Stage 1 holds one path per name, so extending it needs no join:
            # the path ending at K is (best alias of K, K) and K's least
            # target is on the same row.
            stages.append(
                linked.select(F.col("best_alias").alias("n0"), F.col("key").alias("n1"), F.col("next").alias("n2"))
            )
        if hops >= 3:
            stages.append(_third_stage(roles))
        nxt = roles.filter(F.col("owns")).select(F.col("key").alias("_k"), F.col("next").alias("_next"))
        for k in range(4, hops + 1):
            prev = stages[-1]
            cols = [f"n{i}" for i in range(k)]
            best = prev.groupBy(F.col(cols[-1]).alias("_k")).agg(
                F.max(F.struct(_path_text(cols).alias("t"), *cols)).alias("p")
            ).select("_k", *[F.col(f"p.{c}").alias(c) for c in cols])
            stages.append(best.join(nxt, "_k").select(*cols, F.col("_next").alias(f"n{k}")))
        return stages
    if mode != "all":
        raise ValueError("mode must be 'pair' or 'all'")
    owners = edges.select(F.col("name").alias("n1")).distinct()
    stages = [
        edges.select(F.col("name").alias("n0"), F.col("rdata").alias("n1"))
        .join(owners, "n1", "left_semi")
        .select("n0", "n1")
    ]
    nxt = edges.select(F.col("name").alias("_k"), F.col("rdata").alias("_next"))
    for k in range(2, hops + 1):
        prev = stages[-1]
        cols = [f"n{i}" for i in range(k)]
        stages.append(
            prev.withColumnRenamed(cols[-1], "_k").join(nxt, "_k").select(
                *cols[:-1], F.col("_k").alias(cols[-1]), F.col("_next").alias(f"n{k}")
            )
        )
    return stages


def unpaired_records(keyed: DataFrame) -> DataFrame:
    """``side, key, record`` rows that the name-to-target pair join leaves out.

    ``keyed`` holds every record twice: side 1 keyed by name and side 2 keyed
    by rdata. For a key on both sides, the greatest side-1 record and the
    least side-2 record are withheld (one copy each); all other rows are
    returned.

    The input is first counted per (side, key, record), a map-side combined
    aggregate; the withheld copies are found from those counts, subtracted,
    and the remaining copies are generated again. Every later step reads the
    one counted table, so the input is scanned once and no key's rows meet
    in one task.
    """
    counts = keyed.groupBy("side", "key", "record").agg(F.count(F.lit(1)).alias("n"))
    # The per-key step also sums n, so it reads the same columns of the
    # counted table as the final step and both share one shuffle of it.
    per_key = counts.groupBy("key").agg(
        F.max(F.when(F.col("side") == 1, F.col("record"))).alias("r1"),
        F.min(F.when(F.col("side") == 2, F.col("record"))).alias("r2"),
        F.sum("n").alias("_rows"),
    ).filter(F.col("r1").isNotNull() & F.col("r2").isNotNull() & (F.col("_rows") > 0))
    withheld = per_key.select(
        "key",
        F.explode(F.array(
            F.struct(F.lit(1).alias("side"), F.col("r1").alias("record")),
            F.struct(F.lit(2).alias("side"), F.col("r2").alias("record")),
        )).alias("w"),
    ).select(F.col("w.side").alias("side"), "key", F.col("w.record").alias("record"), F.lit(1).alias("held"))
    # A null-safe join keeps the optimizer from adding a not-null filter to
    # one reading of the counted table, which would stop both readings from
    # sharing one shuffle.
    w = withheld.select(
        F.col("side").alias("w_side"), F.col("key").alias("w_key"), F.col("record").alias("w_record"), "held"
    )
    cond = (
        counts["side"].eqNullSafe(w["w_side"])
        & counts["key"].eqNullSafe(w["w_key"])
        & counts["record"].eqNullSafe(w["w_record"])
    )
    left = counts.join(w, cond, "left")
    remaining = left.select("side", "key", "record", (F.col("n") - F.coalesce("held", F.lit(0))).alias("n"))
    return repeat_rows(remaining.filter(F.col("n") > 0), "n")


def repeat_rows(df: DataFrame, count_col: str, block: int = 1_000_000) -> DataFrame:
    """Each row ``count_col`` times, without the count column.

    Copies are generated in blocks of at most ``block`` rows, so no task
    holds more than one block in memory. Rows whose count exceeds one block
    are first split into block rows that are spread over the tasks, so the
    copies of one very large group are generated in parallel.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.filter(n <= block).select(*cols, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_c"))
    blocks = (
        df.filter(n > block)
        .select(*cols, n, F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / block) - 1)).alias("_b"))
        .repartition("_b", *cols)
        .select(*cols, F.least(F.lit(block).cast("long"), n - F.col("_b") * block).alias("_n"))
    )
    big = blocks.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_c"))
    return small.unionByName(big).drop("_c")
