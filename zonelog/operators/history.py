"""How a value changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelog.operators.graph import Rounds


def target_periods(answers: DataFrame) -> DataFrame:
    """``name, period, target, first_seen, last_seen, answers``: where each name pointed, and when.

    ``answers`` has ``name, rdata, seen_at, answer_id``. A period is a longest run
    of answers with one ``rdata`` in order of time, then id; answers without a
    time come first.

    Rows are cut into ranges of name and time, so a name with very many answers
    is spread over many tasks. Each range numbers its own runs. How far that
    numbering moves on, and whether the first run continues the one before,
    follows from one row per name and range.
    """
    spark = answers.sparkSession
    rounds = Rounds(spark, "periods")
    order = ["seen_at", "answer_id", "rdata"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = answers.select("name", *order).repartitionByRange(ranges, "name", *order)
    within = Window.partitionBy("name", "range").orderBy(*order)
    changed = F.coalesce((F.col("rdata") != F.lag("rdata").over(within)).cast("int"), F.lit(1))
    runs = rounds.settle(
        rows.withColumn("range", F.spark_partition_id())
        .withColumn("changed", changed)
        .withColumn("run", F.sum("changed").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("name", "range", "run")
        .agg(
            F.first("rdata").alias("target"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count(F.lit(1)).alias("answers"),
        )
    )
    along = Window.partitionBy("name").orderBy("range")
    edges = runs.groupBy("name", "range").agg(
        F.max("run").alias("runs"), F.min_by("target", "run").alias("first"), F.max_by("target", "run").alias("last")
    )
    continued = F.coalesce((F.col("first") == F.lag("last").over(along)).cast("int"), F.lit(0))
    moved = edges.withColumn("continued", continued).select(
        "name",
        "range",
        (F.sum(F.col("runs") - F.col("continued")).over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("runs")).alias("before"),
    )
    periods = runs.join(moved, ["name", "range"]).groupBy("name", (F.col("before") + F.col("run")).cast("int").alias("period"))
    return rounds.finish(
        periods.agg(
            F.first("target").alias("target"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("answers").alias("answers"),
        )
    )
