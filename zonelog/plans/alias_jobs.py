"""Alias chain jobs over ``dns_records`` and raw ``dns_lines``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.operators import aliases as ops
from zonelog.plans.sql_text import trim_sql
from zonelog.sources.dns import with_fields
from zonelog.sources.sinks import write_lines
from zonelog.sources.tables import load_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "dns_records")


def line_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, name, rdata, record`` of wide lines with a name and rdata."""
    lines = load_table(spark, data_dir, "dns_lines").select("line_id", "line")
    return (
        with_fields(lines, "line", "f")
        .select(
            "line_id",
            F.get("f", 1).alias("name"),
            F.get("f", 5).alias("rdata"),
            F.array_join("f", ";").alias("record"),
        )
        .filter(
            F.col("name").isNotNull() & (F.col("name") != "")
            & F.col("rdata").isNotNull() & (F.col("rdata") != "")
        )
    )


_LINKABLE = "name IS NOT NULL AND name <> '' AND rdata IS NOT NULL AND rdata <> ''"


def alias_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record pair per name that is both a target and an owner."""
    return ops.alias_target_pairs(_records(spark, data_dir))


ALIAS_TARGET_PAIRS_SQL = f"""
WITH r AS (SELECT * FROM dns_records WHERE {_LINKABLE}),
l AS (SELECT rdata AS key, record_id AS left_id FROM r QUALIFY row_number() OVER (PARTITION BY rdata
  ORDER BY name DESC, rtype DESC NULLS LAST, rclass DESC NULLS LAST, ttl DESC NULLS LAST, rdata DESC, record_id DESC) = 1),
g AS (SELECT name AS key, record_id AS right_id FROM r QUALIFY row_number() OVER (PARTITION BY name
  ORDER BY name, rtype NULLS FIRST, rclass NULLS FIRST, ttl NULLS FIRST, rdata, record_id) = 1)
SELECT l.key, left_id, right_id FROM l JOIN g ON l.key = g.key"""


def alias_target_join_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record pair joined on target = owner name."""
    return ops.alias_target_join_all(_records(spark, data_dir))


ALIAS_TARGET_JOIN_ALL_SQL = f"""
WITH r AS (SELECT * FROM dns_records WHERE {_LINKABLE})
SELECT a.rdata AS key, a.record_id AS left_id, b.record_id AS right_id FROM r a JOIN r b ON a.rdata = b.name"""


def linked_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """First alias stage: one edge A to B for each B that also owns a record."""
    return ops.linked_aliases(_records(spark, data_dir))


LINKED_ALIASES_SQL = f"""
WITH r AS (SELECT * FROM dns_records WHERE {_LINKABLE})
SELECT max(name) AS n0, rdata AS n1 FROM r WHERE rdata IN (SELECT name FROM r) GROUP BY rdata"""


def alias_chains_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-hop alias path through records, with the record ids."""
    return ops.alias_chains_all(_records(spark, data_dir))


ALIAS_CHAINS_ALL_SQL = f"""
WITH r AS (SELECT * FROM dns_records WHERE {_LINKABLE})
SELECT a.name AS n0, b.name AS n1, c.name AS n2, c.rdata AS n3,
  a.record_id AS r1_id, b.record_id AS r2_id, c.record_id AS r3_id
FROM r a JOIN r b ON a.rdata = b.name JOIN r c ON b.rdata = c.name"""


def alias_chain_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hops: int = 3,
    mode: str = "pair",
) -> DataFrame:
    """Alias paths A, B, C, D from raw dump lines by repeated pairing joins.

    Returns the last stage (``n0..n<hops>``). With ``output_dir``, each
    stage is written as ';'-joined lines to ``part1``, ``part2``, ...
    """
    edges = line_edges(spark, data_dir).select("name", "rdata")
    stages = ops.chain_stages(edges, hops=hops, mode=mode)
    if output_dir:
        for i, stage in enumerate(stages, 1):
            text = stage.select(F.concat_ws(";", *stage.columns).alias("path"))
            write_lines(text, os.path.join(output_dir, f"part{i}"), "path")
    return stages[-1]


_FIELD1 = trim_sql("string_split(line, chr(59))[2]")
_FIELD5 = trim_sql("string_split(line, chr(59))[6]")
_LINE_EDGES = f"""SELECT * FROM (SELECT line_id, {_FIELD1} AS name, {_FIELD5} AS rdata FROM dns_lines) e
  WHERE {_LINKABLE}"""

ALIAS_CHAIN_REPORT_SQL = f"""
WITH e AS ({_LINE_EDGES}),
s1 AS (SELECT max(name) AS n0, rdata AS n1 FROM e WHERE rdata IN (SELECT name FROM e) GROUP BY rdata),
nx AS (SELECT name AS k, min(rdata) AS nxt FROM e GROUP BY name),
b2 AS (SELECT n0, n1 FROM s1 QUALIFY row_number() OVER (PARTITION BY n1 ORDER BY n0 || chr(59) || n1 DESC) = 1),
s2 AS (SELECT n0, n1, nxt AS n2 FROM b2 JOIN nx ON n1 = k),
b3 AS (SELECT * FROM s2 QUALIFY row_number() OVER (PARTITION BY n2 ORDER BY n0 || chr(59) || n1 || chr(59) || n2 DESC) = 1)
SELECT n0, n1, n2, nxt AS n3 FROM b3 JOIN nx ON n2 = k"""


def unpaired_alias_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Records the name-to-target self-join leaves unpaired.

    With ``output_dir`` the records are written one per line.
    """
    edges = line_edges(spark, data_dir)
    sides = F.explode(F.array(
        F.struct(F.lit(1).alias("side"), F.col("name").alias("key")),
        F.struct(F.lit(2).alias("side"), F.col("rdata").alias("key")),
    ))
    keyed = edges.select(sides.alias("s"), "record").select("s.side", "s.key", "record")
    out = ops.unpaired_records(keyed)
    if output_dir:
        write_lines(out, output_dir, "record")
    return out


UNPAIRED_ALIAS_REPORT_SQL = f"""
WITH e AS (SELECT line_id, name, rdata,
    array_to_string(list_transform(string_split(line, chr(59)), lambda x: {trim_sql('x')}), chr(59)) AS record
  FROM (SELECT line_id, line, {_FIELD1} AS name, {_FIELD5} AS rdata FROM dns_lines) t WHERE {_LINKABLE}),
k AS (SELECT 1 AS side, name AS key, record FROM e UNION ALL SELECT 2, rdata, record FROM e),
both_keys AS (SELECT key FROM k GROUP BY key HAVING count(DISTINCT side) = 2),
ranked AS (SELECT side, key, record,
  row_number() OVER (PARTITION BY side, key ORDER BY CASE WHEN side = 1 THEN record END DESC,
                                                    CASE WHEN side = 2 THEN record END ASC) AS rn
  FROM k)
SELECT side, key, record FROM ranked
WHERE NOT (rn = 1 AND key IN (SELECT key FROM both_keys))"""


def extend_chain(spark: SparkSession, data_dir: str, mode: str = "pair") -> DataFrame:
    """Two-hop alias paths ``n0, n1, n2`` over typed records: stage 1 extended once."""
    edges = _records(spark, data_dir).transform(_typed_edges)
    return ops.chain_stages(edges, hops=2, mode=mode)[-1]


def alias_chains(spark: SparkSession, data_dir: str, hops: int = 3, mode: str = "pair") -> DataFrame:
    """Three-hop alias paths ``n0..n3`` over typed records, one per joining name."""
    edges = _records(spark, data_dir).transform(_typed_edges)
    return ops.chain_stages(edges, hops=hops, mode=mode)[-1]


def _typed_edges(records: DataFrame) -> DataFrame:
    from zonelog.operators.dns import linkable

    return linkable(records).select("name", "rdata")


_TYPED_EDGES = f"SELECT name, rdata FROM dns_records WHERE {_LINKABLE}"

EXTEND_CHAIN_SQL = f"""
WITH e AS ({_TYPED_EDGES})
SELECT max(name) AS n0, rdata AS n1, (SELECT min(x.rdata) FROM e x WHERE x.name = e.rdata) AS n2
FROM e WHERE rdata IN (SELECT name FROM e) GROUP BY rdata"""

ALIAS_CHAINS_SQL = f"""
WITH e AS ({_TYPED_EDGES}),
nx AS (SELECT name AS k, min(rdata) AS nxt FROM e GROUP BY name),
s2 AS (SELECT max(name) AS n0, rdata AS n1 FROM e WHERE rdata IN (SELECT name FROM e) GROUP BY rdata),
b3 AS (SELECT n0, n1, nxt AS n2 FROM s2 JOIN nx ON n1 = k
  QUALIFY row_number() OVER (PARTITION BY nxt ORDER BY n0 || chr(59) || n1 || chr(59) || nxt DESC) = 1)
SELECT n0, n1, n2, nxt AS n3 FROM b3 JOIN nx ON n2 = k"""
