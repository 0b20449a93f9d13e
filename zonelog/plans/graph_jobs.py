"""Alias graph jobs: resolution walks, cycles, components and paths.

The CNAME graph has an edge name -> rdata for every record with rtype exactly
'CNAME' and a non-empty name and rdata; strings compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.operators import graph
from zonelog.operators.dns import CNAME, linkable
from zonelog.sources.dns import parse_dns_lines, wide_line_is_malformed
from zonelog.sources.tables import load_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "dns_records")


def cname_edges(records: DataFrame) -> DataFrame:
    """``name, rdata`` of every linkable CNAME record (repeats kept)."""
    return linkable(records.filter(F.col("rtype") == CNAME)).select("name", "rdata")


def _owners(records: DataFrame) -> DataFrame:
    return records.select("name").filter(F.col("name").isNotNull())


def alias_resolution(spark: SparkSession, data_dir: str, max_hops: int = 32) -> DataFrame:
    """Where each alias's chain of least targets ends, and why."""
    records = _records(spark, data_dir)
    return graph.resolve_aliases(cname_edges(records), _owners(records), max_hops)


_CNAME_EDGES = (
    "SELECT name, rdata FROM dns_records WHERE rtype = 'CNAME' AND name IS NOT NULL AND name <> '' "
    "AND rdata IS NOT NULL AND rdata <> ''"
)

ALIAS_RESOLUTION_SQL = f"""
WITH RECURSIVE e AS (SELECT name, min(rdata) AS nxt FROM ({_CNAME_EDGES}) c GROUP BY name),
w(start, cur, hops, seen, state) AS (
  SELECT name, name, 0, [name], 'go' FROM e
  UNION ALL
  SELECT w.start,
    CASE WHEN e.nxt IS NULL OR w.hops >= 32 THEN w.cur ELSE e.nxt END,
    CASE WHEN e.nxt IS NULL OR w.hops >= 32 THEN w.hops ELSE w.hops + 1 END,
    list_append(w.seen, e.nxt),
    CASE WHEN e.nxt IS NULL THEN 'end' WHEN w.hops >= 32 THEN 'too_long'
         WHEN list_contains(w.seen, e.nxt) THEN 'cycle' ELSE 'go' END
  FROM w LEFT JOIN e ON w.cur = e.name WHERE w.state = 'go')
SELECT start AS name, CASE WHEN state = 'end' THEN cur END AS terminal, hops::INTEGER AS hops,
  CASE WHEN state <> 'end' THEN state
       WHEN EXISTS (SELECT 1 FROM dns_records r WHERE r.name = w.cur) THEN 'resolved'
       ELSE 'dangling' END AS status
FROM w WHERE state <> 'go'"""


def alias_depth_histogram(spark: SparkSession, data_dir: str, max_hops: int = 32) -> DataFrame:
    """Starting names per walk outcome and number of hops."""
    return graph.depth_histogram(alias_resolution(spark, data_dir, max_hops))


ALIAS_DEPTH_HISTOGRAM_SQL = f"""
SELECT status, hops, count(*) AS names FROM ({ALIAS_RESOLUTION_SQL}) r GROUP BY status, hops"""


def alias_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on a cycle of CNAME aliases, with the shortest cycle length."""
    return graph.shortest_cycles(cname_edges(_records(spark, data_dir)))


ALIAS_CYCLES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT name, rdata FROM ({_CNAME_EDGES}) c),
r(src, cur, d, path) AS (
  SELECT name, rdata, 1, [name, rdata] FROM e
  UNION ALL
  SELECT r.src, e.rdata, r.d + 1, list_append(r.path, e.rdata) FROM r JOIN e ON r.cur = e.name
  WHERE r.cur <> r.src AND (NOT list_contains(r.path, e.rdata) OR e.rdata = r.src))
SELECT src AS name, min(d)::INTEGER AS shortest_cycle FROM r WHERE cur = src GROUP BY src"""


def alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the undirected alias graph, named by least name."""
    return graph.connected_components(cname_edges(_records(spark, data_dir)))


ALIAS_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT name, rdata FROM ({_CNAME_EDGES}) c),
nb AS (SELECT name AS u, rdata AS v FROM e UNION SELECT rdata, name FROM e),
vx AS (SELECT DISTINCT u AS v FROM nb),
r(v, c) AS (SELECT v, v FROM vx UNION SELECT r.v, nb.v FROM r JOIN nb ON r.c = nb.u),
lab AS (SELECT v, min(c) AS component FROM r GROUP BY v)
SELECT v AS vertex, component, count(*) OVER (PARTITION BY component) AS size FROM lab"""


def alias_chains_any_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal simple alias path through the dump, of any length.

    Edges come from every record with a non-empty name and rdata, as in the
    three-hop chains. A path ends at a name that owns no record, or where the
    next name is already on it.
    """
    edges = linkable(_records(spark, data_dir)).select("name", "rdata")
    return graph.maximal_paths(edges)


def alias_chain_records(
    spark: SparkSession, data_dir: str, length: int = 4, mode: str = "pair"
) -> DataFrame:
    """Chains of four whole dump records, each keyed on the previous record's target.

    Records come from the well-formed wide dump lines with a non-empty name
    and rdata. In pair mode one chain survives per joining name (greatest
    chain so far, least next record); the fourth record must own its name.
    """
    parsed = parse_dns_lines(load_table(spark, data_dir, "dns_lines"), layout="wide")
    good = linkable(parsed.filter(~wide_line_is_malformed(parsed))).select(
        "name", "rtype", "rclass", "ttl", "rdata", "line_id"
    )
    return graph.record_chains(good, length=length, mode=mode)
