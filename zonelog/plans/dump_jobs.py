"""Jobs over raw DNS dump lines: ``dns_lines`` (wide layout) and
``dns_short_lines`` (short layout), each ``line_id, dump_file, line``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonelog.operators import dns as ops
from zonelog.operators.relational import select_key_payload as pick_key_payload
from zonelog.operators.relational import counted, payload_of, sort_by_key, tagged_union
from zonelog.plans.sql_text import field_sql, int64_sql, level_sql, trim_sql
from zonelog.sources.dns import parse_dns_lines, read_delimited, wide_line_is_malformed
from zonelog.sources.sinks import write_lines, write_table
from zonelog.sources.tables import load_table

TYPED_COLUMNS = ["line_id", "name", "rtype", "rclass", "ttl", "rdata", "raw"]


def _lines(spark: SparkSession, data_dir: str, table: str = "dns_lines") -> DataFrame:
    return load_table(spark, data_dir, table)


def _typed_sql(table: str, base: int) -> str:
    return (
        f"SELECT line_id, {field_sql('line', base)} AS name, {field_sql('line', base + 1)} AS rtype, "
        f"{field_sql('line', base + 2)} AS rclass, {int64_sql(field_sql('line', base + 3))} AS ttl, "
        f"{field_sql('line', base + 4)} AS rdata, line AS raw FROM {table}"
    )


def read_dns_records_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-layout dump lines (name first) as typed records, one per line."""
    return parse_dns_lines(_lines(spark, data_dir, "dns_short_lines"), layout="short").select(
        *TYPED_COLUMNS
    )


READ_DNS_RECORDS_SHORT_SQL = _typed_sql("dns_short_lines", 0)


def dns_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, counts: Observation | str = "dns_dump_ingest"
) -> DataFrame:
    """Wide-layout dump lines as typed records, malformed lines left out.

    A line is malformed with fewer than 6 fields or with neither name nor
    rtype. With ``output_dir``, one pass over the input writes a Parquet
    table partitioned by ``quality``: ``quality=good`` holds the typed
    records and ``quality=malformed`` the quarantined lines (line_id, raw).
    The previous output is replaced. ``counts`` receives the numbers of ``good``
    and ``malformed`` lines, taken in the same pass.
    """
    parsed = parse_dns_lines(_lines(spark, data_dir), layout="wide")
    malformed = wide_line_is_malformed(parsed)
    parsed = counted(parsed, counts, good=~malformed, malformed=malformed)
    good = parsed.filter(~wide_line_is_malformed(parsed)).select(*TYPED_COLUMNS)
    if output_dir:
        labelled = parsed.select(
            *TYPED_COLUMNS,
            F.when(wide_line_is_malformed(parsed), F.lit("malformed")).otherwise(F.lit("good")).alias(
                "quality"
            ),
        )
        write_table(labelled, output_dir, partition_by=["quality"])
        written = spark.read.schema(labelled.schema).parquet(output_dir)
        return written.filter(F.col("quality") == "good").select(*TYPED_COLUMNS)
    return good


def ingest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``quality, lines``: good and malformed line counts of a written ingest."""
    return spark.read.parquet(output_dir).groupBy("quality").agg(F.count(F.lit(1)).alias("lines"))


DNS_DUMP_INGEST_SQL = f"""
SELECT * FROM ({_typed_sql('dns_lines', 1)}) t
WHERE len(string_split(raw, chr(59))) >= 6 AND NOT (name IS NULL AND rtype IS NULL)"""


def read_delimited_fields(spark: SparkSession, data_dir: str, sep: str = ";") -> DataFrame:
    """Wide dump lines split on a literal separator into trimmed fields."""
    return read_delimited(_lines(spark, data_dir), sep=sep)


READ_DELIMITED_FIELDS_SQL = f"""
SELECT line_id, line AS raw, list_transform(string_split(line, chr(59)), lambda x: {trim_sql('x')}) AS fields
FROM dns_lines"""


def select_key_payload(
    spark: SparkSession,
    data_dir: str,
    key_index: int = 5,
    payload: int | str = 1,
    counts: Observation | str = "select_key_payload",
) -> DataFrame:
    """Join key (rdata) and payload (name) by field position.

    Lines too short to hold the key are dropped; ``counts`` receives their
    number as ``dropped``, taken in the same pass.
    """
    fields = counted(read_delimited(_lines(spark, data_dir)), counts, dropped=F.size("fields") <= key_index)
    return pick_key_payload(fields, key_index, payload)


SELECT_KEY_PAYLOAD_SQL = f"""
SELECT line_id, {trim_sql('string_split(line, chr(59))[6]')} AS key,
  {trim_sql('string_split(line, chr(59))[2]')} AS payload
FROM dns_lines WHERE len(string_split(line, chr(59))) >= 6"""


def keyed_record_payloads(
    spark: SparkSession, data_dir: str, key_index: int = 5, counts: Observation | str = "keyed_record_payloads"
) -> DataFrame:
    """Join key (rdata) with the whole record, and with all its other fields.

    Short lines are dropped and counted as in ``select_key_payload``.
    """
    fields = counted(read_delimited(_lines(spark, data_dir)), counts, dropped=F.size("fields") <= key_index)
    return fields.filter(F.size("fields") > key_index).select(
        "line_id",
        F.get("fields", F.lit(key_index)).alias("key"),
        payload_of(F.col("fields"), "fields", key_index).alias("record"),
        payload_of(F.col("fields"), "rest", key_index).alias("other_fields"),
    )


KEYED_RECORD_PAYLOADS_SQL = f"""
SELECT line_id, f[6] AS key, array_to_string(f, ';') AS record,
  array_to_string(f[:5] || f[7:], ';') AS other_fields
FROM (SELECT line_id, list_transform(string_split(line, chr(59)), lambda x: {trim_sql('x')}) AS f FROM dns_lines) t
WHERE len(f) >= 6"""


def a_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the rdata of every type-A match in raw short-layout lines."""
    return ops.a_record_counts(_lines(spark, data_dir, "dns_short_lines"))


A_RECORD_COUNTS_SQL = """
SELECT rdata, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(line, ';A;([^;]+);([^;]+);([^;]+);?', 3)) AS rdata
  FROM dns_short_lines) t
GROUP BY rdata"""


def first_field_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-layout lines per depth of their first field, depth as text."""
    return ops.first_field_level_histogram(_lines(spark, data_dir, "dns_short_lines"))


FIRST_FIELD_LEVEL_HISTOGRAM_SQL = f"""
SELECT CAST({level_sql("f")} AS VARCHAR) AS level, count(*) AS n FROM (
  SELECT split_part(line, chr(59), 1) AS f FROM dns_short_lines WHERE strpos(line, chr(59)) > 0) t
WHERE f <> '' GROUP BY 1"""


def grep_self_cnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide lines with a self-referencing CNAME match, once per match."""
    return ops.grep_self_cnames(_lines(spark, data_dir), keep=("line_id",))


GREP_SELF_CNAMES_SQL = """
SELECT line_id, line FROM (
  SELECT line_id, line,
    unnest(regexp_extract_all(line, ';([^;]+);CNAME;([^;]+);([^;]+);([^;]+);', 1)) AS n,
    unnest(regexp_extract_all(line, ';([^;]+);CNAME;([^;]+);([^;]+);([^;]+);', 4)) AS r
  FROM dns_lines) t
WHERE n = r"""


def tagged_dns_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of wide lines (tag 1) and short lines (tag 2) in one bag."""
    cols = ["line_id", "name", "rtype", "rclass", "ttl", "rdata"]
    wide = parse_dns_lines(_lines(spark, data_dir), layout="wide").select(*cols)
    short = parse_dns_lines(_lines(spark, data_dir, "dns_short_lines"), layout="short").select(*cols)
    return tagged_union(wide, short)


TAGGED_DNS_UNION_SQL = f"""
SELECT 1 AS source_tag, line_id, name, rtype, rclass, ttl, rdata FROM ({_typed_sql('dns_lines', 1)}) a
UNION ALL
SELECT 2 AS source_tag, line_id, name, rtype, rclass, ttl, rdata FROM ({_typed_sql('dns_short_lines', 0)}) b"""


def cname_lines_sorted(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Wide lines whose trimmed field 2 is 'CNAME', in total order of line, line_id.

    The order is a range-partitioned global sort. With ``output_dir`` the
    lines are written in that order, one per line, replacing the folder.
    """
    lines = _lines(spark, data_dir).select("line_id", "line")
    fields = read_delimited(lines)
    kept = fields.filter(F.get(F.col("fields"), 2) == "CNAME").select(
        "line_id", F.col("raw").alias("line")
    )
    ordered = sort_by_key(kept, ["line", "line_id"])
    if output_dir:
        write_lines(ordered, output_dir, "line")
    return ordered


CNAME_LINES_SORTED_SQL = f"""
SELECT line_id, line FROM dns_lines WHERE {field_sql('line', 2)} = 'CNAME' ORDER BY line, line_id"""
