"""What names lead to through aliases of any length.

Links run from ``name`` to ``rdata``. Marks placed on some names are carried
back along the links, one link per round, so all names learn at once which
marks they lead to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelog.operators.graph import Rounds, strong_components, union_all

#: Carried back from names with several targets; no name is empty.
BRANCHES = ""


def carried_back(rounds: Rounds, links: DataFrame, marks: DataFrame) -> DataFrame:
    """``name, mark, hops`` for each name and each mark it leads to.

    ``marks`` has ``name, mark``. ``hops`` is the fewest links to a name with
    that mark, 0 for a name's own. Each (name, mark) is carried on once, when
    it is first reached, so loops end by themselves. Both sides of every join
    are written tables, which lets adaptive execution split a name that very
    many aliases point at.
    """
    onward = rounds.settle(links.select("name", F.col("rdata").alias("target")).distinct())
    reached = rounds.settle(marks.select("name", "mark").distinct().withColumn("hops", F.lit(0)))
    levels = [reached]
    while not reached.isEmpty():
        step = (
            reached.join(onward, reached["name"] == onward["target"])
            .select(onward["name"], "mark", F.col("hops") + 1)
            .toDF("name", "mark", "hops")
            .distinct()
        )
        reached = rounds.settle(step.join(union_all(levels), ["name", "mark"], "left_anti"))
        levels.append(reached)
        if len(levels) > 4:
            levels = [rounds.settle(union_all(levels))]
    return union_all(levels)


def final_addresses(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """``name, ip, hops`` for each address that a name leads to.

    ``addresses`` has ``name, ip``. A name leads to its own addresses and to
    those of all names that its links reach; ``hops`` is the fewest links.
    """
    rounds = Rounds(links.sparkSession, "addresses")
    found = carried_back(rounds, links, addresses.withColumnRenamed("ip", "mark"))
    return rounds.finish(found.select("name", F.col("mark").alias("ip"), "hops"))


def chain_fan_out(links: DataFrame) -> DataFrame:
    """``name, targets, resolutions`` for each name whose chain of links branches.

    A chain branches if its name, or any name it leads to, has several targets.
    ``targets`` counts the name's own. ``resolutions`` counts the names without
    links that it leads to; loops have none of their own.

    Names on one loop lead to the same ends, so ends are carried back between
    components only, and a large tangle of loops costs no more than one name.
    """
    rounds = Rounds(links.sparkSession, "fan-out")
    own = rounds.settle(links.select("name", "rdata").distinct())
    component = rounds.settle(strong_components(rounds, own.toDF("cur", "nxt")))
    target = component.select(F.col("name").alias("rdata"), F.col("component").alias("target"))
    parts = rounds.settle(
        own.join(component, "name", "left").join(target, "rdata", "left").select(
            "name", F.coalesce("component", "name").alias("part"), F.coalesce("target", "rdata").alias("onward")
        )
    )
    per_name = rounds.settle(parts.groupBy("name", "part").agg(F.count(F.lit(1)).alias("targets")))
    between = parts.where("part <> onward").select(F.col("part").alias("name"), F.col("onward").alias("rdata"))
    ends = between.select(F.col("rdata").alias("name")).distinct().join(
        per_name.select(F.col("part").alias("name")), "name", "left_anti"
    )
    marks = ends.select("name", F.col("name").alias("mark")).union(
        per_name.where("targets > 1").select("part", F.lit(BRANCHES))
    )
    found = carried_back(rounds, between, marks)
    per_part = rounds.settle(
        found.groupBy(F.col("name").alias("part")).agg(
            F.count(F.when(F.col("mark") != BRANCHES, 1)).alias("resolutions"),
            F.max(F.col("mark") == BRANCHES).alias("branches"),
        ).where("branches")
    )
    return rounds.finish(per_name.join(per_part, "part").select("name", "targets", "resolutions"))
