"""Streaming jobs run over a stored table until all of it has arrived.

Each function streams the table's files into sinks under the session's
shared checkpoint folder (``spark.checkpoint.dir``), with an ``availableNow``
trigger, and returns the sink's final content as a batch DataFrame. Running
the same job again on the same input resumes from the saved progress: rows
already processed are neither lost nor counted twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelog.session import work_dir
from zonelog.sources.tables import table_path
from zonelog.streaming import jobs
from zonelog.streaming.sources import stream_table


# Version of the streaming queries' state and output layout. Raise it when a
# stateful query's plan changes, so that a job starts from fresh state rather
# than resuming a checkpoint the new plan cannot read.
STATE_VERSION = 3


def _folders(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    base = work_dir(spark, f"streams/{job}/v{STATE_VERSION}/{key}")
    return base + "/out", base + "/checkpoint"


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from None


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table))


def streaming_referer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests per referer; final counts once the table has arrived."""
    out, ckpt = _folders(spark, "referer_counts", data_dir)
    _finish(jobs.start_referer_counts(_lines(spark, data_dir, "access_log_lines"), out, ckpt))
    return jobs.read_running_counts(spark, out, ["referer"]).select("referer", "n")


def streaming_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of arriving lines; bad lines go to a quarantine sink."""
    out, ckpt = _folders(spark, "log_validation", data_dir)
    _finish(jobs.start_log_validation(
        _lines(spark, data_dir, "access_log_lines"), out + "/counts", out + "/quarantine", ckpt
    ))
    return jobs.read_outcome_counts(spark, out + "/counts")


def streaming_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines set aside by ``streaming_log_validation``."""
    out, _ = _folders(spark, "log_validation", data_dir)
    streaming_log_validation(spark, data_dir)
    return jobs.read_quarantine(spark, out + "/quarantine")


def streaming_dns_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the good wide dump lines, ingested as a stream."""
    out, ckpt = _folders(spark, "dns_ingest", data_dir)
    lines = _lines(spark, data_dir, "dns_lines")
    _finish(jobs.start_dns_ingest(lines, out, ckpt))
    return spark.read.schema(jobs.dump_rows(lines).schema).parquet(out).filter(F.col("quality") == "good").drop("quality")


def streaming_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of ok delivered lines, one row per (log_file, byte_offset)."""
    out, ckpt = _folders(spark, "log_archive", data_dir)
    lines = _lines(spark, data_dir, "access_log_lines")
    _finish(jobs.start_log_archive(lines, out, ckpt))
    return spark.read.schema(jobs.archive_rows(lines).schema).parquet(out).filter(F.col("kind") == "record").select(*jobs.ARCHIVE_COLUMNS)


def windowed_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and server errors per five-minute window, late lines included."""
    out, ckpt = _folders(spark, "windowed_counts", data_dir)
    _finish(jobs.start_windowed_counts(_lines(spark, data_dir, "access_log_lines"), out, ckpt))
    return jobs.read_running_counts(spark, out, ["window_start"]).select(
        "window_start", "requests", "server_errors"
    )


def watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute counts of windows closed behind a 10-minute watermark."""
    out, ckpt = _folders(spark, "watermarked_counts", data_dir)
    _finish(jobs.start_watermarked_counts(_lines(spark, data_dir, "access_log_lines"), out, ckpt))
    return spark.read.parquet(out)


def streaming_self_cname_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per arriving self-referencing CNAME line."""
    out, ckpt = _folders(spark, "self_cname_alerts", data_dir)
    _finish(jobs.start_self_cname_alerts(_lines(spark, data_dir, "dns_lines"), out, ckpt))
    return spark.read.parquet(out)


def _window_sql() -> str:
    from zonelog.plans.log_jobs import PARSED_LINES

    return f"""
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM (SELECT DISTINCT log_file, byte_offset, ts, status FROM ({PARSED_LINES}) p
      WHERE outcome = 'ok' AND ts IS NOT NULL) d
GROUP BY 1"""


def _quarantine_sql() -> str:
    from zonelog.plans.log_jobs import PARSED_LINES

    return f"SELECT log_file, byte_offset, line, outcome FROM ({PARSED_LINES}) p WHERE outcome <> 'ok'"


def _alerts_sql() -> str:
    from zonelog.plans.sql_text import field_sql

    return f"""
SELECT line_id, name, raw FROM (
  SELECT line_id, {field_sql('line', 1)} AS name, {field_sql('line', 2)} AS rtype,
    {field_sql('line', 5)} AS rdata, line AS raw FROM dns_lines) t
WHERE rtype = 'CNAME' AND name IS NOT NULL AND rdata IS NOT NULL AND name = rdata"""


WINDOWED_REQUEST_COUNTS_SQL = _window_sql()
STREAMING_SELF_CNAME_ALERTS_SQL = _alerts_sql()
STREAMING_LOG_QUARANTINE_SQL = _quarantine_sql()
