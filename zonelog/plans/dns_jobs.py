"""Jobs over the typed DNS record table ``dns_records``.

Each job reads ``dns_records`` (record_id, dump_file, name, rtype, rclass,
ttl, rdata) under ``data_dir``. Constants ending in ``_SQL`` state the same
result in DuckDB SQL over the stored tables; the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.functions.names import address_kind
from zonelog.operators import dns as ops
from zonelog.plans.sql_text import ip_literal_sql, level_sql
from zonelog.sources.sinks import write_counts, write_records
from zonelog.sources.tables import load_table

RECORD_COLS = ops.RECORD_COLUMNS


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "dns_records")


_IP_RDATA = ip_literal_sql("rdata")
_IP_NAME = ip_literal_sql("name")
_LEVEL = level_sql("name")


# ------------------------------------------------------------------ per record


def domain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the depth of its owner name."""
    return ops.with_domain_level(_records(spark, data_dir).select("record_id", "name"))


DOMAIN_LEVELS_SQL = f"SELECT record_id, name, {_LEVEL} AS level FROM dns_records"


def address_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its name and rdata labelled 'IP' or 'URL'."""
    return _records(spark, data_dir).select(
        "record_id",
        address_kind(F.col("name")).alias("name_kind"),
        address_kind(F.col("rdata")).alias("rdata_kind"),
    )


ADDRESS_KINDS_SQL = f"""
SELECT record_id,
  CASE WHEN name IS NULL THEN NULL WHEN {_IP_NAME} THEN 'IP' ELSE 'URL' END AS name_kind,
  CASE WHEN rdata IS NULL THEN NULL WHEN {_IP_RDATA} THEN 'IP' ELSE 'URL' END AS rdata_kind
FROM dns_records"""


def screen_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record tagged with why it lacks a name or target."""
    return ops.screen_missing_fields(_records(spark, data_dir)).select(
        "record_id", "reject_reason"
    )


SCREEN_MISSING_FIELDS_SQL = """
SELECT record_id,
  CASE WHEN name IS NULL AND rdata IS NULL THEN 'MISSING_NAME_AND_RNAME'
       WHEN name IS NULL THEN 'MISSING_NAME'
       WHEN rdata IS NULL THEN 'MISSING_RNAME' END AS reject_reason
FROM dns_records"""


# ------------------------------------------------------------------ filters


def cname_records(spark: SparkSession, data_dir: str, rtype: str = "CNAME") -> DataFrame:
    """Records of one type, CNAME by default, compared exactly."""
    return ops.filter_record_type(_records(spark, data_dir).select(*RECORD_COLS), rtype)


CNAME_RECORDS_SQL = """
SELECT record_id, name, rtype, rclass, ttl, rdata FROM dns_records WHERE rtype = 'CNAME'"""


def ip_rdata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of any type whose rdata is an IP address literal."""
    return ops.filter_ip_rdata(_records(spark, data_dir).select("record_id", "name", "rtype", "rdata"))


IP_RDATA_RECORDS_SQL = f"""
SELECT record_id, name, rtype, rdata FROM dns_records WHERE rdata IS NOT NULL AND {_IP_RDATA}"""


# ------------------------------------------------------------------ counters


def name_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by whether the owner name is an IP literal, other text or missing."""
    return ops.name_kind_counts(_records(spark, data_dir))


NAME_KIND_COUNTS_SQL = f"""
SELECT 'ADDR_TYPE' AS counter_group,
  CASE WHEN name IS NULL THEN 'MISSING' WHEN {_IP_NAME} THEN 'IP' ELSE 'URL' END AS counter,
  count(*) AS n
FROM dns_records GROUP BY 1, 2"""


def rdata_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by whether the rdata is an IP literal, other text or missing."""
    return ops.rdata_kind_counts(_records(spark, data_dir))


RDATA_KIND_COUNTS_SQL = f"""
SELECT 'ADDR_TYPE' AS counter_group,
  CASE WHEN rdata IS NULL THEN 'MISSING' WHEN {_IP_RDATA} THEN 'IP' ELSE 'URL' END AS counter,
  count(*) AS n
FROM dns_records GROUP BY 1, 2"""


def self_cname_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per bucket of the self-referencing CNAME check."""
    return ops.self_cname_audit(_records(spark, data_dir))


SELF_CNAME_AUDIT_SQL = """
SELECT counter_group, counter, count(*) AS n FROM (
  SELECT
    CASE WHEN rtype IS DISTINCT FROM 'CNAME' OR name IS NULL OR rdata IS NULL
         THEN 'RECORD_INVALID' ELSE 'SIMILAR' END AS counter_group,
    CASE WHEN rtype IS DISTINCT FROM 'CNAME' THEN 'NOT_CNAME'
         WHEN name IS NULL AND rdata IS NULL THEN 'MISSING_NAME_AND_RNAME'
         WHEN name IS NULL THEN 'MISSING_NAME'
         WHEN rdata IS NULL THEN 'MISSING_RNAME'
         WHEN name = rdata THEN 'YES' ELSE 'NO' END AS counter
  FROM dns_records) t
GROUP BY 1, 2"""


_IP_AS_NAME = ip_literal_sql("left(rdata, length(rdata) - 1)")


def cname_ip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per bucket of the CNAME-to-IP check."""
    return ops.cname_ip_audit(_records(spark, data_dir))


CNAME_IP_AUDIT_SQL = f"""
SELECT counter_group, counter, count(*) AS n FROM (
  SELECT
    CASE WHEN rtype IS DISTINCT FROM 'CNAME' OR rdata IS NULL
         THEN 'RECORD_INVALID' ELSE 'HAS_IP_ADDR' END AS counter_group,
    CASE WHEN rtype IS DISTINCT FROM 'CNAME' THEN 'NOT_CNAME'
         WHEN rdata IS NULL THEN 'MISSING_RNAME'
         WHEN rdata LIKE '%.' AND {_IP_AS_NAME} THEN 'YES' ELSE 'NO' END AS counter
  FROM dns_records) t
GROUP BY 1, 2"""


# ------------------------------------------------------------------ reports


def dns_name_depth_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Records per owner-name depth.

    With ``output_dir``, writes ``level<TAB>n`` lines in ascending level to
    ``output_dir/levels`` and the name kind counters to
    ``output_dir/name_kinds``, replacing both.
    """
    records = _records(spark, data_dir)
    levels = ops.domain_level_histogram(records)
    if output_dir:
        write_counts(levels, os.path.join(output_dir, "levels"), "level", "n")
        kinds = ops.name_kind_counts(records)
        write_records(kinds, os.path.join(output_dir, "name_kinds"), ["counter_group", "counter", "n"], sep="\t")
    return levels


DNS_NAME_DEPTH_REPORT_SQL = f"""
SELECT {_LEVEL} AS level, count(*) AS n FROM dns_records WHERE name IS NOT NULL GROUP BY 1"""


def ip_address_record_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Records per IP-literal rdata spelling, of any record type.

    With ``output_dir``, writes ``ip<TAB>n`` lines to ``output_dir/addresses``
    and the rdata kind counters to ``output_dir/rdata_kinds``.
    """
    records = _records(spark, data_dir)
    counts = ops.records_per_ip(records)
    if output_dir:
        write_counts(counts, os.path.join(output_dir, "addresses"), "ip", "n")
        kinds = ops.rdata_kind_counts(records)
        write_records(kinds, os.path.join(output_dir, "rdata_kinds"), ["counter_group", "counter", "n"], sep="\t")
    return counts


IP_ADDRESS_RECORD_REPORT_SQL = f"""
SELECT rdata AS ip, count(*) AS n FROM dns_records
WHERE rdata IS NOT NULL AND {_IP_RDATA} GROUP BY rdata"""


def self_referencing_cname_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """CNAME records whose owner name equals their target.

    With ``output_dir``, writes the records as ';'-joined lines to
    ``output_dir/records`` and the audit counters to ``output_dir/audit``.
    """
    records = _records(spark, data_dir).select(*RECORD_COLS)
    found = ops.self_referencing_cnames(records)
    if output_dir:
        write_records(found, os.path.join(output_dir, "records"), RECORD_COLS)
        write_records(ops.self_cname_audit(records), os.path.join(output_dir, "audit"),
                      ["counter_group", "counter", "n"], sep="\t")
    return found


SELF_REFERENCING_CNAME_REPORT_SQL = """
SELECT record_id, name, rtype, rclass, ttl, rdata FROM dns_records
WHERE rtype = 'CNAME' AND name IS NOT NULL AND rdata IS NOT NULL AND name = rdata"""


def cname_to_ip_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """CNAME records whose target is an IP literal followed by exactly one dot.

    With ``output_dir``, writes the records to ``output_dir/records`` and the
    audit counters to ``output_dir/audit``.
    """
    records = _records(spark, data_dir).select(*RECORD_COLS)
    found = ops.cnames_to_ip(records)
    if output_dir:
        write_records(found, os.path.join(output_dir, "records"), RECORD_COLS)
        write_records(ops.cname_ip_audit(records), os.path.join(output_dir, "audit"),
                      ["counter_group", "counter", "n"], sep="\t")
    return found


CNAME_TO_IP_REPORT_SQL = f"""
SELECT record_id, name, rtype, rclass, ttl, rdata FROM dns_records
WHERE rtype = 'CNAME' AND rdata IS NOT NULL AND rdata LIKE '%.' AND {_IP_AS_NAME}"""


# ------------------------------------------------------------------ aggregates


def addresses_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's A and AAAA addresses, sorted, each followed by ';'."""
    return ops.addresses_per_name(_records(spark, data_dir))


ADDRESSES_PER_NAME_SQL = """
SELECT name, string_agg(rdata || chr(59), '' ORDER BY rdata) AS joined FROM dns_records
WHERE rtype IN ('A', 'AAAA') AND name IS NOT NULL AND rdata IS NOT NULL GROUP BY name"""


def distinct_names_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owner names and records per name depth."""
    return ops.distinct_names_per_level(_records(spark, data_dir))


DISTINCT_NAMES_PER_LEVEL_SQL = f"""
SELECT {_LEVEL} AS level, count(DISTINCT name) AS names, count(*) AS records
FROM dns_records WHERE name IS NOT NULL GROUP BY 1"""


def records_per_ip_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per IP-literal rdata, split by record type."""
    return ops.records_per_ip_by_type(_records(spark, data_dir))


RECORDS_PER_IP_BY_TYPE_SQL = f"""
SELECT rtype, rdata AS ip, count(*) AS n FROM dns_records
WHERE rdata IS NOT NULL AND {_IP_RDATA} GROUP BY rtype, rdata"""


def top_ip_addresses(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k IP literals that the most records point at."""
    return ops.top_ip_addresses(_records(spark, data_dir), k)


TOP_IP_ADDRESSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip) AS INTEGER) AS rank, ip, n FROM (
  SELECT rdata AS ip, count(*) AS n FROM dns_records
  WHERE rdata IS NOT NULL AND {_IP_RDATA} GROUP BY rdata) t
ORDER BY n DESC, ip LIMIT 100"""


def names_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owner names and records per IP-literal rdata."""
    return ops.names_per_address(_records(spark, data_dir))


NAMES_PER_ADDRESS_SQL = f"""
SELECT rdata AS ip, count(DISTINCT name) AS names, count(*) AS records FROM dns_records
WHERE name IS NOT NULL AND rdata IS NOT NULL AND {_IP_RDATA} GROUP BY rdata"""


def record_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct owner names per record type."""
    return ops.record_type_counts(_records(spark, data_dir))


RECORD_TYPE_COUNTS_SQL = """
SELECT rtype, count(*) AS records, count(DISTINCT name) AS names FROM dns_records GROUP BY rtype"""


def ttl_summary_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest and mean time-to-live per record type."""
    return ops.ttl_summary_per_type(_records(spark, data_dir))


TTL_SUMMARY_PER_TYPE_SQL = """
SELECT rtype, count(*) AS records, min(ttl) AS min_ttl, max(ttl) AS max_ttl,
  avg(ttl)::DOUBLE AS mean_ttl
FROM dns_records WHERE ttl IS NOT NULL GROUP BY rtype"""


def cname_fan_in(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k CNAME targets with the most aliases."""
    return ops.cname_fan_in(_records(spark, data_dir), k)


CNAME_FAN_IN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY aliases DESC, target) AS INTEGER) AS rank,
  target, aliases, names FROM (
  SELECT rdata AS target, count(*) AS aliases, count(DISTINCT name) AS names
  FROM dns_records WHERE rtype = 'CNAME' AND rdata IS NOT NULL AND rdata <> ''
  GROUP BY rdata) t
ORDER BY aliases DESC, target LIMIT 100"""


def cname_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with a CNAME record and also records of another type."""
    return ops.cname_conflicts(_records(spark, data_dir))


CNAME_CONFLICTS_SQL = """
SELECT name, count(*) FILTER (WHERE rtype = 'CNAME') AS cname_records,
  count(*) FILTER (WHERE rtype <> 'CNAME') AS other_records
FROM dns_records WHERE name IS NOT NULL AND rtype IS NOT NULL GROUP BY name
HAVING count(*) FILTER (WHERE rtype = 'CNAME') > 0
   AND count(*) FILTER (WHERE rtype <> 'CNAME') > 0"""


def dangling_cnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """CNAME records whose target owns no record."""
    return ops.dangling_cnames(_records(spark, data_dir))


DANGLING_CNAMES_SQL = """
SELECT record_id, name, rdata FROM dns_records c
WHERE rtype = 'CNAME' AND name IS NOT NULL AND name <> '' AND rdata IS NOT NULL AND rdata <> ''
  AND NOT EXISTS (SELECT 1 FROM dns_records o WHERE o.name = c.rdata)"""


def duplicate_dns_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents that occur under more than one record id."""
    return ops.duplicate_records(_records(spark, data_dir))


DUPLICATE_DNS_RECORDS_SQL = """
SELECT name, rtype, rclass, ttl, rdata, count(*) AS copies, min(record_id) AS first_id
FROM dns_records GROUP BY name, rtype, rclass, ttl, rdata HAVING count(*) >= 2"""


def dns_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty, padded and out-of-range counts per record field."""
    return ops.dns_quality_report(_records(spark, data_dir))


def _quality_sql() -> str:
    pad = "regexp_matches({c}, '^[\\x00-\\x20]|[\\x00-\\x20]$')"
    rng = {
        "name": "length(name) > 253",
        "rtype": "NOT regexp_full_match(rtype, '[A-Z0-9]*')",
        "ttl": "ttl < 0 OR ttl > 2147483647",
    }
    parts = []
    for c in ("name", "rtype", "rclass", "ttl", "rdata"):
        empty = "0" if c == "ttl" else f"count(*) FILTER (WHERE {c} = '')"
        padded = "0" if c == "ttl" else f"count(*) FILTER (WHERE {pad.format(c=c)})"
        out = f"count(*) FILTER (WHERE {rng[c]})" if c in rng else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"{empty} AS empty, {padded} AS padded, {out} AS out_of_range FROM dns_records"
        )
    return "\nUNION ALL\n".join(parts)


DNS_QUALITY_REPORT_SQL = _quality_sql()


# ------------------------------------------------------------------ approximate


def approx_distinct_names_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct owner names per IP-literal rdata."""
    from zonelog.operators.approx import approx_distinct_per_key

    rows = ops.filter_ip_rdata(
        _records(spark, data_dir).select("name", "rdata").filter(F.col("name").isNotNull())
    ).withColumnRenamed("rdata", "ip")
    return approx_distinct_per_key(rows, "ip", "name", "names_estimate")


def sampled_level_histogram(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int | None = 17
) -> DataFrame:
    """Records per name depth estimated from a 1% Bernoulli sample."""
    from zonelog.operators.approx import sampled_level_histogram as sample_levels

    return sample_levels(_records(spark, data_dir), fraction, seed)
