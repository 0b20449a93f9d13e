"""Jobs that bring DNS records of several sources together, or follow them over time.

Typed records come from ``dns_records``, raw lines from ``dns_lines`` and
``dns_short_lines``, and resolver answers from ``dns_answers``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.operators import catalogue, history, reach
from zonelog.operators.dns import CNAME, filter_ip_rdata, linkable
from zonelog.plans.graph_jobs import cname_edges
from zonelog.plans.sql_text import field_sql, int64_sql, ip_literal_sql, trim_sql
from zonelog.sources.dns import parse_dns_lines
from zonelog.sources.sinks import write_table
from zonelog.sources.tables import load_table


def final_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IP addresses each name leads to, directly or through aliases of any length."""
    records = load_table(spark, data_dir, "dns_records")
    owners = filter_ip_rdata(linkable(records.filter(F.col("rtype").isin(catalogue.ADDRESS_TYPES))))
    return reach.final_addresses(cname_edges(records), owners.select("name", F.col("rdata").alias("ip")))


FINAL_ADDRESSES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT name, rdata FROM dns_records
  WHERE rtype = 'CNAME' AND name <> '' AND rdata <> ''),
a AS (SELECT DISTINCT name, rdata AS ip FROM dns_records
  WHERE rtype IN ('A', 'AAAA') AND name <> '' AND {ip_literal_sql('rdata')}),
w(name, cur, path) AS (
  SELECT name, rdata, [name, rdata] FROM e
  UNION ALL
  SELECT w.name, e.rdata, list_append(w.path, e.rdata) FROM w JOIN e ON w.cur = e.name
  WHERE NOT list_contains(w.path, e.rdata))
SELECT name, ip, min(hops)::INTEGER AS hops FROM (
  SELECT name, ip, 0 AS hops FROM a
  UNION ALL SELECT w.name, a.ip, len(w.path) - 1 FROM w JOIN a ON w.cur = a.name) t
GROUP BY name, ip"""


def _alias_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = load_table(spark, data_dir, "dns_answers")
    return linkable(answers.filter(F.col("rtype") == CNAME))


_ALIAS_ANSWERS = "SELECT * FROM dns_answers WHERE rtype = 'CNAME' AND name <> '' AND rdata <> ''"


def cname_chain_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose alias chains branch, with the number of distinct ends they can resolve to."""
    return reach.chain_fan_out(_alias_answers(spark, data_dir).select("name", "rdata"))


CNAME_CHAIN_FAN_OUT_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT name, rdata FROM ({_ALIAS_ANSWERS}) c),
n AS (SELECT name, count(*) AS targets FROM e GROUP BY name),
r(name, v) AS (SELECT name, name FROM n UNION SELECT r.name, e.rdata FROM r JOIN e ON r.v = e.name)
SELECT r.name, any_value(own.targets) AS targets, count(*) FILTER (WHERE n.name IS NULL) AS resolutions
FROM r JOIN n own ON own.name = r.name LEFT JOIN n ON n.name = r.v
GROUP BY r.name HAVING max(n.targets) > 1"""


def alias_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each alias pointed, from when until when, by the answers of all resolvers."""
    return history.target_periods(_alias_answers(spark, data_dir))


ALIAS_TARGET_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seen_at NULLS FIRST, answer_id, rdata) AS i
  FROM ({_ALIAS_ANSWERS}) c),
s AS (SELECT *, CASE WHEN rdata = lag(rdata) OVER (PARTITION BY name ORDER BY i) THEN 0 ELSE 1 END AS new FROM o),
p AS (SELECT *, sum(new) OVER (PARTITION BY name ORDER BY i ROWS UNBOUNDED PRECEDING) AS period FROM s)
SELECT name, period::INTEGER AS period, min(rdata) AS target, min(seen_at) AS first_seen,
  max(seen_at) AS last_seen, count(*) AS answers
FROM p GROUP BY name, period"""


def merged_dns_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every DNS record of the typed table and both raw layouts once, in one spelling.

    With ``output_dir``, the records are written to ``output_dir/records``, and
    rows without a name, type or data to ``output_dir/rejected`` with their source
    table and its id. Both replace earlier output.
    """
    columns = ["source", "source_id", "name", "rtype", "rclass", "ttl", "rdata"]
    typed = load_table(spark, data_dir, "dns_records").withColumnRenamed("record_id", "source_id")
    rows = typed.withColumn("source", F.lit("dns_records")).select(columns)
    for table, layout in (("dns_lines", "wide"), ("dns_short_lines", "short")):
        parsed = parse_dns_lines(load_table(spark, data_dir, table), layout=layout)
        rows = rows.unionByName(
            parsed.withColumnRenamed("line_id", "source_id").withColumn("source", F.lit(table)).select(columns)
        )
    records = catalogue.canonical_records(rows)
    merged = catalogue.merged_records(records)
    if not output_dir:
        return merged
    write_table(merged, os.path.join(output_dir, "records"))
    write_table(records.filter(~catalogue.is_usable()), os.path.join(output_dir, "rejected"))
    return spark.read.schema(merged.schema).parquet(os.path.join(output_dir, "records"))


_LOWER = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_UPPER = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def _dotted(x: str) -> str:
    low = _LOWER.format(x=x)
    return f"(CASE WHEN {x} LIKE '%.' THEN {low} ELSE {low} || '.' END)"


def _layout_sql(table: str, base: int) -> str:
    name, rtype, rclass, ttl, rdata = (field_sql("line", base + i) for i in range(5))
    return f"SELECT {name} AS name, {rtype} AS rtype, {rclass} AS rclass, {int64_sql(ttl)} AS ttl, {rdata} AS rdata FROM {table}"


MERGED_DNS_RECORDS_SQL = f"""
WITH r AS (SELECT name, rtype, rclass, ttl, rdata FROM dns_records
  UNION ALL {_layout_sql('dns_lines', 1)} UNION ALL {_layout_sql('dns_short_lines', 0)}),
t AS (SELECT nullif({trim_sql('name')}, '') AS name, {_UPPER.format(x=f"nullif({trim_sql('rtype')}, '')")} AS rtype,
  {_UPPER.format(x=f"nullif({trim_sql('rclass')}, '')")} AS rclass, ttl, nullif({trim_sql('rdata')}, '') AS rdata FROM r)
SELECT {_dotted('name')} AS name, rtype, rclass,
  CASE WHEN rtype IN ('CNAME', 'NS', 'PTR') THEN {_dotted('rdata')} ELSE rdata END AS rdata,
  min(ttl) AS ttl, count(*) AS copies
FROM t WHERE name IS NOT NULL AND rtype IS NOT NULL AND rdata IS NOT NULL GROUP BY 1, 2, 3, 4"""


def service_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each name server, mail and service record points at a host with an address, not at an alias."""
    return catalogue.service_targets(load_table(spark, data_dir, "dns_records"))


SERVICE_TARGET_AUDIT_SQL = f"""
WITH s AS (SELECT record_id, name, rtype, list_filter(string_split(rdata, ' '), lambda w: w <> '')[-1] AS target
  FROM dns_records WHERE rtype IN ('NS', 'MX', 'SRV')),
own AS (SELECT DISTINCT {_dotted('name')} AS host, rtype FROM dns_records WHERE name <> '')
SELECT record_id, name, rtype, target,
  CASE WHEN target IS NULL THEN 'no_target'
       WHEN {_dotted('target')} IN (SELECT host FROM own WHERE rtype = 'CNAME') THEN 'alias'
       WHEN {_dotted('target')} IN (SELECT host FROM own WHERE rtype IN ('A', 'AAAA')) THEN 'ok'
       ELSE 'no_address' END AS verdict
FROM s"""
