"""Operators over access log lines and typed request records.

Typed records have ``ip, username, ts, method, uri, status, size, referer,
user_agent``. Sizes below 0 mean unknown and add nothing to byte totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelog.functions import logline as L
from zonelog.functions.names import url_host
from zonelog.operators.relational import top_k
from zonelog.sources.access_log import parse_access_lines, typed_access_records, with_log_groups

LINE_KEY = ["log_file", "byte_offset"]


def known_bytes(size: Column) -> Column:
    """Size when at least 0, else 0."""
    return F.when(size >= 0, size).otherwise(F.lit(0).cast("bigint"))


def byte_total(size: Column) -> Column:
    """Sum of sizes of at least 0; 0 when there are none."""
    return F.coalesce(F.sum(known_bytes(size)), F.lit(0).cast("bigint")).cast("bigint")


def delay_seconds(received_at: Column, ts: Column) -> Column:
    """``received_at - ts`` in seconds, with microsecond precision."""
    return (F.unix_micros(received_at) - F.unix_micros(ts)) / F.lit(1_000_000.0)


# ------------------------------------------------------------ line checks


def with_request_parts(df: DataFrame, col: str = "request") -> DataFrame:
    """Add ``method`` and ``uri``: the first two pieces of a request line."""
    return df.withColumn("method", L.request_method(F.col(col))).withColumn(
        "uri", L.request_uri(F.col(col))
    )


def with_request_time(df: DataFrame, col: str = "time_text") -> DataFrame:
    """Add ``ts``: the strict parse of a 'dd/MMM/yyyy:HH:mm:ss Z' time text."""
    return df.withColumn("ts", L.request_time(F.col(col)))


def with_status_and_size(df: DataFrame, status_col: str, size_col: str) -> DataFrame:
    """Add ``status`` (32-bit) and ``size`` (64-bit); -1 when absent or malformed."""
    return df.withColumn("status", L.status_code(F.col(status_col))).withColumn(
        "size", L.response_size(F.col(size_col))
    )


def filter_has_referer(records: DataFrame) -> DataFrame:
    """Requests with a referer; '-' and the empty string count as referers."""
    return records.filter(F.col("referer").isNotNull())


def validate_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``outcome, n``: how many lines parse, fail the grammar, or lack a URI."""
    return outcome_counts(lines, line_col)


def outcome_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``outcome, n``: lines by parse outcome."""
    return (
        with_log_groups(lines.select(line_col), line_col)
        .select(L.outcome_of(F.col("_groups")).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def delivered_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line, identified by (log_file, byte_offset)."""
    return lines.dropDuplicates(LINE_KEY)


def delivered_records(lines: DataFrame) -> DataFrame:
    """Typed records of the distinct ok lines, keyed by (log_file, byte_offset).

    Repeated deliveries are identical lines, so lines are parsed first and
    repeats dropped afterwards: the shuffle that drops them then carries only
    the parsed fields a report reads, not the raw line text.
    """
    parsed = parse_access_lines(lines)
    records = typed_access_records(parsed, keep=("log_file", "byte_offset", "received_at"))
    return records.dropDuplicates(LINE_KEY)


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """``log_file, stored_rows, lines, repeated`` per log file."""
    per_line = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy("log_file")
        .agg(F.sum("copies").cast("long").alias("stored_rows"), F.count(F.lit(1)).alias("lines"))
        .withColumn("repeated", F.col("stored_rows") - F.col("lines"))
    )


def late_line_report(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per log file: distinct lines, timed ok lines, late lines, worst delay."""
    parsed = parse_access_lines(lines)
    timed = (F.col("outcome") == L.OUTCOME_OK) & F.col("ts").isNotNull()
    # Repeats are identical lines; reducing each line to a flag and a delay
    # before dropping them keeps the shuffle to fixed-width fields.
    per_line = parsed.select(
        *LINE_KEY,
        timed.alias("timed"),
        F.when(timed, delay_seconds(F.col("received_at"), F.col("ts"))).alias("delay"),
    ).dropDuplicates(LINE_KEY)
    return per_line.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("timed"), 1)).alias("timed"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def access_log_quality_report(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``metric, n``: outcomes, unreadable fields, repeats and late rows.

    One aggregate over the parsed lines computes every metric, including the
    number of distinct (log_file, byte_offset) pairs behind the repeat count.
    """
    parsed = parse_access_lines(lines)
    ok = F.col("outcome") == L.OUTCOME_OK

    def n_if(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    totals = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        n_if(F.col("outcome") == L.OUTCOME_NO_MATCH).alias("no_match"),
        n_if(F.col("outcome") == L.OUTCOME_BAD_REQUEST).alias("bad_request"),
        n_if(ok).alias("ok"),
        n_if(ok & F.col("ts").isNull()).alias("bad_time"),
        n_if(ok & (F.col("status") == -1)).alias("bad_status"),
        n_if(ok & (F.col("size") == -1)).alias("no_size"),
        n_if(ok & F.col("referer").isNull()).alias("no_referer"),
        n_if(ok & F.col("user_agent").isNull()).alias("no_agent"),
        n_if(
            ok & F.col("ts").isNotNull()
            & (delay_seconds(F.col("received_at"), F.col("ts")) > late_after_seconds)
        ).alias("late_rows"),
        F.count_distinct("log_file", "byte_offset").alias("lines"),
    )
    metrics = [
        "rows", "no_match", "bad_request", "ok", "bad_time", "bad_status", "no_size",
        "no_referer", "no_agent", "repeated_rows", "late_rows",
    ]
    both = totals.withColumn("repeated_rows", F.col("rows") - F.col("lines"))
    stack = ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in metrics)
    return both.selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, n)")


# ------------------------------------------------------------ request aggregates


def referer_counts(records: DataFrame) -> DataFrame:
    """``referer, n``: requests per referer exactly as written; null skipped."""
    return filter_has_referer(records).groupBy("referer").agg(F.count(F.lit(1)).alias("n"))


def requests_per_client(records: DataFrame) -> DataFrame:
    """``ip, requests, bytes, first_ts, last_ts`` per client host."""
    return records.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        byte_total(F.col("size")).alias("bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_clients_by_bytes(records: DataFrame, k: int = 20) -> DataFrame:
    """``rank, ip, bytes, requests``: the k clients that received most bytes."""
    per_client = records.groupBy("ip").agg(
        byte_total(F.col("size")).alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return top_k(per_client, k, [F.col("bytes").desc(), F.col("ip").asc()])


def top_referers(records: DataFrame, k: int = 20) -> DataFrame:
    """``rank, referer, n``: the k referers with the most requests."""
    return top_k(referer_counts(records), k, [F.col("n").desc(), F.col("referer").asc()])


def referer_host_counts(records: DataFrame) -> DataFrame:
    """``host, requests``: requests per referring host (null host is a group)."""
    return (
        records.select(url_host(F.col("referer")).alias("host"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def user_agent_counts(records: DataFrame) -> DataFrame:
    """``user_agent, requests, clients`` per agent string (null is a group)."""
    return records.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients")
    )


def status_class(status: Column) -> Column:
    """'1xx' to '5xx' for 100 to 599, else 'invalid'."""
    return F.when(
        status.between(100, 599),
        F.concat(F.floor(status / 100).cast("string"), F.lit("xx")),
    ).otherwise(F.lit("invalid"))


def status_class_counts(records: DataFrame) -> DataFrame:
    """``status_class, requests, bytes``."""
    return records.groupBy(status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), byte_total(F.col("size")).alias("bytes")
    )


def bytes_per_uri(records: DataFrame) -> DataFrame:
    """``uri, requests, bytes, max_size`` per URI as written."""
    return records.groupBy("uri").agg(
        F.count(F.lit(1)).alias("requests"),
        byte_total(F.col("size")).alias("bytes"),
        F.max(F.when(F.col("size") >= 0, F.col("size"))).alias("max_size"),
    )


def error_rate_per_uri(records: DataFrame, min_requests: int = 100) -> DataFrame:
    """``uri, requests, errors, error_rate`` for URIs with enough requests."""
    valid = records.filter(F.col("status").between(100, 599))
    return (
        valid.groupBy("uri")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status").between(400, 599), 1)).alias("errors"),
        )
        .filter(F.col("requests") >= min_requests)
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def hourly_request_counts(records: DataFrame) -> DataFrame:
    """``hour, requests, server_errors, bytes`` per UTC hour of ts."""
    return (
        records.filter(F.col("ts").isNotNull())
        .groupBy(utc_hour(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
            byte_total(F.col("size")).alias("bytes"),
        )
    )


def daily_unique_clients(records: DataFrame) -> DataFrame:
    """``day, clients, requests`` per UTC calendar day of ts."""
    return (
        records.filter(F.col("ts").isNotNull())
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(F.count_distinct("ip").alias("clients"), F.count(F.lit(1)).alias("requests"))
    )


# ------------------------------------------------------------ sessions


def client_sessions(
    records: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 60, opening: Sequence[str] = ()
) -> DataFrame:
    """``ip, session_start, session_end, requests``, and ``opening`` if asked for.

    ``opening`` names columns that are carried, as a struct, from a session's
    first request: the one with the least ``ts``, then the least such columns.

    A new session starts at a request more than ``gap_seconds`` after the
    client's previous one. Requests are first cut into sessions within
    (ip, time slice) groups of ``slice_seconds``, so a group holds one
    client's requests of one minute: its size is bounded by a request rate,
    not by the data size, and a very busy client is spread over as many
    tasks as it has active minutes. The pieces are then stitched across
    slice edges with a window over the pieces only (at most one per active
    slice and session).
    """
    rows = records.filter(F.col("ts").isNotNull()).select(
        "ip", "ts", *opening, F.floor(F.unix_micros(F.col("ts")) / (slice_seconds * 1_000_000)).alias("slice")
    )
    first = [F.min(F.struct("ts", *opening)).alias("opening")] if opening else []
    first_of_pieces = [F.min("opening").alias("opening")] if opening else []
    w = Window.partitionBy("ip", "slice").orderBy("ts")
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.lag("ts").over(w))
    local = rows.withColumn(
        "new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    ).withColumn("piece", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("ip", "slice", "piece").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("requests"), *first
    )
    w2 = Window.partitionBy("ip").orderBy("start")
    between = F.unix_micros(F.col("start")) - F.unix_micros(F.lag("end").over(w2))
    stitched = pieces.withColumn(
        "new", F.when(between.isNull() | (between > gap_seconds * 1_000_000), 1).otherwise(0)
    ).withColumn("session", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("ip", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("requests").cast("long").alias("requests"),
        *first_of_pieces,
    ).drop("session")


def visit_sources(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``referer, visits, requests, single_request_visits, clients`` per referer that sessions began with."""
    visits = client_sessions(records, gap_seconds, opening=[*LINE_KEY, "referer"])
    return (
        visits.select("ip", "requests", F.col("opening.referer").alias("referer"))
        .filter(F.col("referer").isNotNull())
        .groupBy("referer")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("requests").alias("requests"),
            F.count(F.when(F.col("requests") == 1, 1)).alias("single_request_visits"),
            F.count_distinct("ip").alias("clients"),
        )
    )


def broken_links(records: DataFrame) -> DataFrame:
    """``referer, uri, requests, not_found, clients, last_not_found`` per link with a request of status 404."""
    missing = F.col("status") == 404
    return (
        records.filter(~F.col("referer").isin("", "-"))
        .groupBy("referer", "uri")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(missing, 1)).alias("not_found"),
            F.count_distinct(F.when(missing, F.col("ip"))).alias("clients"),
            F.max(F.when(missing, F.col("ts"))).alias("last_not_found"),
        )
        .filter(F.col("not_found") > 0)
    )
