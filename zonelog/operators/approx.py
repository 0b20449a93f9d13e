"""Approximate aggregates with stated error bounds.

They trade exactness for bounded memory per group: HyperLogLog sketches
for distinct counts, Greenwald-Khanna summaries for quantiles, a frequent
items pass for heavy hitters, and Bernoulli sampling for histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelog.functions.names import domain_level


def approx_distinct_per_key(
    df: DataFrame, key: str, value: str, out: str, log_slots: int = 14
) -> DataFrame:
    """``key, out``: HyperLogLog estimate of distinct ``value`` per ``key``.

    A sketch grows with its values up to ``2 ** log_slots`` bytes, so many
    small groups stay small in the shuffle and a key with a billion values
    costs no more than that. With 14 the standard error is under 1%.
    """
    # Sketches skip empty strings, but not their hashes.
    known = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(known, log_slots)).cast("double").alias(out)
    )


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """``col, n_estimate``: values carrying at least ``share`` of the rows.

    A frequent items pass keeps at most ``1/support`` candidate values per
    partition and merges them, which yields every value above ``support``
    of the rows (and perhaps some below). The candidates are then counted
    exactly in a second pass, through a broadcast join whose build side is
    bounded by that candidate count, and those under ``share`` are dropped.
    """
    rows = df.select(col).filter(F.col(col).isNotNull())
    candidates = rows.stat.freqItems([col], support).select(
        F.explode(F.col(f"{col}_freqItems")).alias(col), F.lit(True).alias("_candidate")
    )
    # Rows that are not candidates fall into one null group, so the grouped
    # result has at most one row per candidate plus one, and its sum is the
    # row total.
    grouped = (
        rows.join(F.broadcast(candidates), col, "left")
        .groupBy(F.when(F.col("_candidate"), F.col(col)).alias(col))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .filter(F.col(col).isNotNull() & (F.col("n") >= F.col("_total") * F.lit(share)))
        .select(col, F.col("n").cast("double").alias("n_estimate"))
    )


def approx_quantiles(
    df: DataFrame, col: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """``q, value``: approximate quantiles with rank error about 1/accuracy."""
    arr = F.percentile_approx(F.col(col), list(qs), accuracy)
    return df.agg(arr.alias("v")).select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "v"
    ).select(F.col("q").cast("double").alias("q"), F.get(F.col("v"), F.col("i")).alias("value"))


def sampled_level_histogram(
    records: DataFrame, fraction: float = 0.01, seed: int | None = 17
) -> DataFrame:
    """``level, n_estimate``: records per name depth from a Bernoulli sample.

    Each record is kept independently with probability ``fraction`` and the
    kept counts are scaled by ``1/fraction``.
    """
    kept = records.filter(F.col("name").isNotNull()).select("name").sample(
        withReplacement=False, fraction=fraction, seed=seed
    )
    return (
        kept.select(domain_level(F.col("name")).alias("level"))
        .groupBy("level")
        .agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("n_estimate"))
    )
