"""Jobs over access logs: raw lines in ``access_log_lines`` (log_file,
byte_offset, line, received_at) and the typed ``access_archive``.

"Delivered" records are the ok lines after keeping one row per
(log_file, byte_offset), which is what ``access_log_ingest`` archives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonelog.functions.names import url_host
from zonelog.operators import approx
from zonelog.operators import weblogs as ops
from zonelog.operators.relational import counted
from zonelog.sources.access_log import (
    ACCESS_RECORD_COLUMNS,
    fail_on_bad_lines,
    parse_access_lines,
    typed_access_records,
)
from zonelog.sources.archive import append_batch, batches_holding, read_archive
from zonelog.sources.sinks import write_counts
from zonelog.sources.tables import load_table

KEYED_COLUMNS = ["log_file", "byte_offset", *ACCESS_RECORD_COLUMNS]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_log_lines")


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_archive")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_lines(_lines(spark, data_dir))


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delivered_records(_lines(spark, data_dir))


# DuckDB form of the log grammar: '.' becomes a class without the five line
# terminators Java excludes, and \s becomes Java's six whitespace characters.
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_DUCK_PATTERN = (
    rf'^([^ ]*?) ([^ ]*?) ([^ ]*?) \[({_ANY}*?)\] "({_ANY}*?)" ([^ ]*?)'
    rf'( ([^ ]*?))?( "({_ANY}*?)")?( "({_ANY}*?)")?[ \t\n\x0B\f\r]*\z'
)
_GROUPS = "['host','logname','usr','time_text','request','status_text','o7','size_text','o9','ref','o11','agent']"
_INT = "(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END)"
_MONTH_FIXED = (
    "substr(g.time_text, 1, 3) || upper(substr(g.time_text, 4, 1)) || "
    "lower(substr(g.time_text, 5, 2)) || substr(g.time_text, 7)"
)

PARSED_LINES = f"""
SELECT log_file, byte_offset, line, received_at, matched,
  CASE WHEN NOT matched THEN 'no_match'
       WHEN len(string_split(rtrim(g.request, ' '), ' ')) < 2 THEN 'bad_request'
       ELSE 'ok' END AS outcome,
  CASE WHEN matched THEN g.host END AS ip,
  CASE WHEN matched THEN g.usr END AS username,
  CASE WHEN matched THEN g.time_text END AS time_text,
  CASE WHEN matched AND regexp_full_match(g.time_text, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
       THEN try_strptime({_MONTH_FIXED}, '%d/%b/%Y:%H:%M:%S %z') END AS ts,
  CASE WHEN matched THEN g.request END AS request,
  CASE WHEN matched THEN string_split(rtrim(g.request, ' '), ' ')[1] END AS method,
  CASE WHEN matched THEN string_split(rtrim(g.request, ' '), ' ')[2] END AS uri,
  CASE WHEN matched THEN coalesce({_INT.format(x='g.status_text', t='INTEGER')}, -1) END AS status,
  CASE WHEN matched THEN (CASE WHEN g.o7 <> '' THEN coalesce({_INT.format(x='g.size_text', t='BIGINT')}, -1) ELSE -1 END) END AS size,
  CASE WHEN matched AND g.o9 <> '' THEN g.ref END AS referer,
  CASE WHEN matched AND g.o11 <> '' THEN g.agent END AS user_agent
FROM (
  SELECT *, regexp_matches(line, '{_DUCK_PATTERN}') AS matched,
    regexp_extract(line, '{_DUCK_PATTERN}', {_GROUPS}) AS g
  FROM access_log_lines) t"""

# ------------------------------------------------------------ line checks


def access_log_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Lines by parse outcome: 'ok', 'no_match' or 'bad_request'.

    With ``strict=True`` the job fails on the first bad line, with the line
    in the error message.
    """
    lines = _lines(spark, data_dir)
    if strict:
        checked = fail_on_bad_lines(parse_access_lines(lines))
        return checked.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    return ops.outcome_counts(lines)


ACCESS_LOG_CHECK_SQL = f"SELECT outcome, count(*) AS n FROM ({PARSED_LINES}) p GROUP BY outcome"


def parse_access_log(
    spark: SparkSession, data_dir: str, counts: Observation | str = "parse_access_log"
) -> DataFrame:
    """Typed records of every ok line, repeats included.

    ``counts`` receives the numbers of dropped lines by outcome, ``no_match``
    and ``bad_request``, taken in the same pass.
    """
    dropped = {o: F.col("outcome") == o for o in ("no_match", "bad_request")}
    parsed = counted(_parsed(spark, data_dir), counts, **dropped)
    return typed_access_records(parsed, keep=("log_file", "byte_offset"))


PARSE_ACCESS_LOG_SQL = f"""
SELECT log_file, byte_offset, ip, username, ts, method, uri, status, size, referer, user_agent
FROM ({PARSED_LINES}) p WHERE outcome = 'ok'"""


def dropped_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``outcome, n`` of the lines that parsing drops."""
    return ops.outcome_counts(_lines(spark, data_dir)).filter(F.col("outcome") != "ok")


def request_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method and URI of each ok line's request."""
    return _parsed(spark, data_dir).filter(F.col("outcome") == "ok").select(
        "log_file", "byte_offset", "request", "method", "uri"
    )


REQUEST_PARTS_SQL = f"""
SELECT log_file, byte_offset, request, method, uri FROM ({PARSED_LINES}) p WHERE outcome = 'ok'"""


def request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed time text and its strict parse for every matched line."""
    return _parsed(spark, data_dir).filter(F.col("outcome") != "no_match").select(
        "log_file", "byte_offset", "time_text", "ts"
    )


REQUEST_TIMES_SQL = f"""
SELECT log_file, byte_offset, time_text, ts FROM ({PARSED_LINES}) p WHERE outcome <> 'no_match'"""


def status_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and size of every matched line; -1 when absent or malformed."""
    return _parsed(spark, data_dir).filter(F.col("outcome") != "no_match").select(
        "log_file", "byte_offset", "status", "size"
    )


STATUS_AND_SIZE_SQL = f"""
SELECT log_file, byte_offset, status, size FROM ({PARSED_LINES}) p WHERE outcome <> 'no_match'"""


def referer_count_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Requests per referer exactly as written, over all ok lines.

    With ``output_dir``, writes ``referer<TAB>n`` lines in referer order to
    ``output_dir/referers`` and the dropped line counts to
    ``output_dir/dropped``.
    """
    counts = ops.referer_counts(typed_access_records(_parsed(spark, data_dir)))
    if output_dir:
        write_counts(counts, os.path.join(output_dir, "referers"), "referer", "n")
        write_counts(dropped_line_counts(spark, data_dir), os.path.join(output_dir, "dropped"), "outcome", "n")
    return counts


REFERER_COUNT_REPORT_SQL = f"""
SELECT referer, count(*) AS n FROM ({PARSED_LINES}) p
WHERE outcome = 'ok' AND referer IS NOT NULL GROUP BY referer"""


def access_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse outcomes, unreadable fields, repeated rows and late rows."""
    return ops.access_log_quality_report(_lines(spark, data_dir))


ACCESS_LOG_QUALITY_REPORT_SQL = f"""
WITH p AS ({PARSED_LINES}),
a AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE outcome = 'no_match') AS no_match,
  count(*) FILTER (WHERE outcome = 'bad_request') AS bad_request,
  count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'ok' AND ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE outcome = 'ok' AND status = -1) AS bad_status,
  count(*) FILTER (WHERE outcome = 'ok' AND size = -1) AS no_size,
  count(*) FILTER (WHERE outcome = 'ok' AND referer IS NULL) AS no_referer,
  count(*) FILTER (WHERE outcome = 'ok' AND user_agent IS NULL) AS no_agent,
  count(*) - count(DISTINCT (log_file, byte_offset)) AS repeated_rows,
  count(*) FILTER (WHERE outcome = 'ok' AND ts IS NOT NULL
    AND epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_rows
  FROM p)
UNPIVOT a ON rows, no_match, bad_request, ok, bad_time, bad_status, no_size, no_referer,
  no_agent, repeated_rows, late_rows INTO NAME metric VALUE n"""


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: stored rows, distinct lines and repeated deliveries."""
    return ops.redelivered_lines(_lines(spark, data_dir))


REDELIVERED_LINES_SQL = """
SELECT log_file, count(*) AS stored_rows, count(DISTINCT byte_offset) AS lines,
  count(*) - count(DISTINCT byte_offset) AS repeated
FROM access_log_lines GROUP BY log_file"""


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, timed lines, lines over an hour late, worst delay."""
    return ops.late_line_report(_lines(spark, data_dir))


LATE_LINE_REPORT_SQL = f"""
WITH d AS (SELECT * FROM ({PARSED_LINES}) p
  QUALIFY row_number() OVER (PARTITION BY log_file, byte_offset ORDER BY received_at, line) = 1)
SELECT log_file, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'ok' AND ts IS NOT NULL) AS timed,
  count(*) FILTER (WHERE outcome = 'ok' AND ts IS NOT NULL
    AND epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
  max(CASE WHEN outcome = 'ok' AND ts IS NOT NULL
    THEN (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 END)::DOUBLE AS max_delay_seconds
FROM d GROUP BY log_file"""


# ------------------------------------------------------------ ingest


def access_log_ingest(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Delivered ok lines as typed records keyed by (log_file, byte_offset).

    With ``archive_dir``, lines already in the archive are skipped; to find
    them, only batches that share a log file with this run are read. The
    new lines are written as one archive batch, partitioned into
    ``kind=record`` (typed rows) and ``kind=quarantine`` (bad lines with their
    outcome). A batch becomes visible only when its write commits, so a run
    stopped halfway is simply run again. Returns the whole archive.
    """
    lines = _lines(spark, data_dir)
    delivered = ops.delivered_lines(lines)
    if archive_dir is None:
        parsed = parse_access_lines(delivered)
        return typed_access_records(parsed, keep=("log_file", "byte_offset"))
    touched = batches_holding(spark, archive_dir, lines.select("log_file"))
    done = read_archive(spark, archive_dir, schema="log_file string, byte_offset bigint", batches=touched)
    if done is not None:
        done = done.select(*[F.col(c).alias(f"done_{c}") for c in ops.LINE_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in ops.LINE_KEY]
        delivered = delivered.join(done, same, "left_anti")
    parsed = parse_access_lines(delivered)
    batch = parsed.select(
        *KEYED_COLUMNS,
        F.when(F.col("outcome") == "ok", F.lit(None).cast("string")).otherwise(F.col("line")).alias("line"),
        "outcome",
        F.when(F.col("outcome") == "ok", F.lit("record")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    append_batch(batch, archive_dir, partition_by=("kind",))
    archived = read_archive(spark, archive_dir, schema=batch.schema)
    return archived.filter(F.col("kind") == "record").select(*KEYED_COLUMNS)


ACCESS_LOG_INGEST_SQL = f"""
SELECT DISTINCT log_file, byte_offset, ip, username, ts, method, uri, status, size, referer, user_agent
FROM ({PARSED_LINES}) p WHERE outcome = 'ok'"""


# ------------------------------------------------------------ delivered records


def requests_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and first and last request time per client host."""
    return ops.requests_per_client(_delivered(spark, data_dir))


_DELIVERED = f"SELECT DISTINCT log_file, byte_offset, ip, username, ts, method, uri, status, size, referer, user_agent FROM ({PARSED_LINES}) p WHERE outcome = 'ok'"
_BYTES = "coalesce(sum(CASE WHEN size >= 0 THEN size ELSE 0 END), 0)::BIGINT"

REQUESTS_PER_CLIENT_SQL = f"""
SELECT ip, count(*) AS requests, {_BYTES} AS bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_DELIVERED}) d GROUP BY ip"""


def top_clients_by_bytes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k client hosts that received the most bytes."""
    return ops.top_clients_by_bytes(_delivered(spark, data_dir), k)


TOP_CLIENTS_BY_BYTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, ip) AS INTEGER) AS rank, ip, bytes, requests FROM (
  SELECT ip, {_BYTES} AS bytes, count(*) AS requests FROM ({_DELIVERED}) d GROUP BY ip) t
ORDER BY bytes DESC, ip LIMIT 20"""


def referer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per referring host, lower-cased; no host is a group."""
    return ops.referer_host_counts(_delivered(spark, data_dir))


_HOST = (
    "CASE WHEN strpos(referer, '://') > 0 AND "
    "regexp_extract(substr(referer, strpos(referer, '://') + 3), '^[^/?#:]*') <> '' "
    "THEN lower(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^[^/?#:]*')) END"
)

REFERER_HOST_COUNTS_SQL = f"""
SELECT {_HOST} AS host, count(*) AS requests FROM ({_DELIVERED}) d GROUP BY 1"""


def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per user agent string."""
    return ops.user_agent_counts(_delivered(spark, data_dir))


USER_AGENT_COUNTS_SQL = f"""
SELECT user_agent, count(*) AS requests, count(DISTINCT ip) AS clients
FROM ({_DELIVERED}) d GROUP BY user_agent"""


def client_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's requests cut into sessions at gaps over 30 minutes."""
    return ops.client_sessions(_delivered(spark, data_dir), gap_seconds)


CLIENT_SESSIONS_SQL = f"""
WITH d AS (SELECT ip, ts FROM ({_DELIVERED}) x WHERE ts IS NOT NULL),
g AS (SELECT ip, ts, CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
    OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800000000
    THEN 1 ELSE 0 END AS new FROM d),
s AS (SELECT ip, ts, sum(new) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM s GROUP BY ip, sid"""


def visit_source_report(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Which referers bring visits, how long those are, and how many end after one request."""
    return ops.visit_sources(_delivered(spark, data_dir), gap_seconds)


VISIT_SOURCE_REPORT_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY ts, log_file, byte_offset) AS i
  FROM ({_DELIVERED}) x WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY i)) <= 1800000000
    THEN 0 ELSE 1 END AS new FROM d),
s AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY i ROWS UNBOUNDED PRECEDING) AS sid FROM g),
v AS (SELECT ip, count(*) AS requests, max(CASE WHEN new = 1 THEN referer END) AS referer FROM s GROUP BY ip, sid)
SELECT referer, count(*) AS visits, sum(requests)::BIGINT AS requests,
  count(*) FILTER (WHERE requests = 1) AS single_request_visits, count(DISTINCT ip) AS clients
FROM v WHERE referer IS NOT NULL GROUP BY referer"""


def broken_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that send visitors to missing pages: referer and URI of requests with status 404."""
    cols = ["ip", "ts", "uri", "status", "referer"]
    both = _archive(spark, data_dir).select(*cols).unionByName(_delivered(spark, data_dir).select(*cols))
    return ops.broken_links(both)


BROKEN_LINK_REPORT_SQL = f"""
SELECT referer, uri, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS not_found,
  count(DISTINCT ip) FILTER (WHERE status = 404) AS clients, max(ts) FILTER (WHERE status = 404) AS last_not_found
FROM (SELECT ip, ts, uri, status, referer FROM access_archive
  UNION ALL SELECT ip, ts, uri, status, referer FROM ({_DELIVERED}) d) b
WHERE referer NOT IN ('', '-') GROUP BY referer, uri HAVING count(*) FILTER (WHERE status = 404) > 0"""


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors and bytes per UTC hour, archive and new lines."""
    cols = ["ip", "ts", "status", "size"]
    both = _archive(spark, data_dir).select(*cols).unionByName(_delivered(spark, data_dir).select(*cols))
    return ops.hourly_request_counts(both)


_BOTH = f"SELECT ip, ts, status, size FROM access_archive UNION ALL SELECT ip, ts, status, size FROM ({_DELIVERED}) d"

HOURLY_REQUEST_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, {_BYTES} AS bytes
FROM ({_BOTH}) b WHERE ts IS NOT NULL GROUP BY 1"""


def daily_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client hosts and requests per UTC day, archive and new lines."""
    cols = ["ip", "ts"]
    both = _archive(spark, data_dir).select(*cols).unionByName(_delivered(spark, data_dir).select(*cols))
    return ops.daily_unique_clients(both)


DAILY_UNIQUE_CLIENTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT ip) AS clients, count(*) AS requests
FROM ({_BOTH}) b WHERE ts IS NOT NULL GROUP BY 1"""


# ------------------------------------------------------------ archive


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived requests and bytes per HTTP status class."""
    return ops.status_class_counts(_archive(spark, data_dir))


STATUS_CLASS_COUNTS_SQL = f"""
SELECT CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
  ELSE 'invalid' END AS status_class, count(*) AS requests, {_BYTES} AS bytes
FROM access_archive GROUP BY 1"""


def top_referers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k referers with the most archived requests."""
    return ops.top_referers(_archive(spark, data_dir), k)


TOP_REFERERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, referer) AS INTEGER) AS rank, referer, n FROM (
  SELECT referer, count(*) AS n FROM access_archive WHERE referer IS NOT NULL GROUP BY referer) t
ORDER BY n DESC, referer LIMIT 20"""


def bytes_per_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived requests, bytes and largest response per URI."""
    return ops.bytes_per_uri(_archive(spark, data_dir))


BYTES_PER_URI_SQL = f"""
SELECT uri, count(*) AS requests, {_BYTES} AS bytes, max(CASE WHEN size >= 0 THEN size END) AS max_size
FROM access_archive GROUP BY uri"""


def error_rate_per_uri(spark: SparkSession, data_dir: str, min_requests: int = 100) -> DataFrame:
    """Share of client and server errors per URI with enough requests."""
    return ops.error_rate_per_uri(_archive(spark, data_dir), min_requests)


ERROR_RATE_PER_URI_SQL = """
SELECT uri, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
  (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM access_archive WHERE status BETWEEN 100 AND 599 GROUP BY uri HAVING count(*) >= 100"""


def referer_counts_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per referer over the archive and all ok lines together."""
    archived = _archive(spark, data_dir).select("referer", F.lit(1).alias("from_archive"))
    fresh = typed_access_records(_parsed(spark, data_dir)).select(
        "referer", F.lit(0).alias("from_archive")
    )
    return (
        archived.unionByName(fresh)
        .filter(F.col("referer").isNotNull())
        .groupBy("referer")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("from_archive").cast("long").alias("archived"))
    )


REFERER_COUNTS_ALL_SOURCES_SQL = f"""
SELECT referer, count(*) AS n, sum(a)::BIGINT AS archived FROM (
  SELECT referer, 1 AS a FROM access_archive
  UNION ALL SELECT referer, 0 AS a FROM ({PARSED_LINES}) p WHERE outcome = 'ok') t
WHERE referer IS NOT NULL GROUP BY referer"""


def referer_host_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referring host: requests naming it and DNS records its name owns.

    Hosts are counted first. The host table (one row per host) then meets the
    DNS names, so only records of referring hosts reach the second count;
    adaptive execution broadcasts the host table when it is small and shuffles
    both sides otherwise. Both readings of the host table use the same
    columns, so Spark computes it once.
    """
    hosts = (
        typed_access_records(_parsed(spark, data_dir))
        .select(url_host(F.col("referer")).alias("host"))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    names = load_table(spark, data_dir, "dns_records").select("name").filter(F.col("name").endswith("."))
    keyed = hosts.withColumn("owner", F.concat("host", F.lit(".")))
    # A null-safe condition keeps the optimizer from adding a filter to this
    # reading of the host table only, which would stop the two readings
    # from sharing one computation.
    owned = (
        names.join(keyed, names["name"].eqNullSafe(keyed["owner"]))
        .groupBy("host", "requests")
        .agg(F.count(F.lit(1)).alias("owned_records"))
    )
    return hosts.join(owned, ["host", "requests"], "left").select(
        "host", "requests", F.coalesce(F.col("owned_records"), F.lit(0).cast("long")).alias("owned_records")
    )


REFERER_HOST_RECORDS_SQL = f"""
WITH h AS (SELECT {_HOST} AS host, count(*) AS requests FROM ({PARSED_LINES}) p
  WHERE outcome = 'ok' GROUP BY 1 HAVING {_HOST} IS NOT NULL)
SELECT h.host, h.requests,
  (SELECT count(*) FROM dns_records r WHERE r.name = h.host || '.') AS owned_records
FROM h"""


# ------------------------------------------------------------ approximate


def approx_unique_clients_per_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct client hosts per archived referer."""
    rows = _archive(spark, data_dir).filter(F.col("referer").isNotNull())
    return approx.approx_distinct_per_key(rows, "referer", "ip", "clients_estimate")


def approx_top_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referers carrying at least 1% of archived requests, found in bounded memory."""
    return approx.heavy_hitters(_archive(spark, data_dir), "referer", share=0.01, support=0.005).select(
        "referer", "n_estimate"
    )


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of archived response size."""
    sizes = _archive(spark, data_dir).filter(F.col("size") >= 0)
    return approx.approx_quantiles(sizes, "size").select(
        "q", F.col("value").cast("bigint").alias("size_value")
    )
