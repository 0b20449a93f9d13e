"""Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame of raw lines, an
output folder and a checkpoint folder, and starts a query. Restarting with
the same checkpoint folder resumes from the saved progress:

- sinks of rows (ingested records, alerts, quarantined lines, archived
  requests) are Parquet file sinks, whose commit log makes every row appear
  exactly once even when a batch is replayed after a failure;
- running counts keep their totals in the state store and write the rows
  that changed in each micro-batch to ``<out>/batch_id=<n>``, replacing that
  folder if the batch runs again, so a replay cannot count twice.
  ``read_running_counts`` takes the latest row per key;
- log validation needs no state: each micro-batch writes its own outcome
  counts and quarantined lines under its batch id, and the counts are added
  up when read.

Every ``MERGE_EVERY`` micro-batches, the counts so far are also written merged
to ``<out>/_merged/batch_id=<n>``. Readers take the newest merged counts and
the batches after it, so what they read does not grow with the age of a query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelog.functions import logline as L
from zonelog.operators.dns import CNAME
from zonelog.operators.weblogs import LINE_KEY
from zonelog.sources.access_log import ACCESS_RECORD_COLUMNS, parse_access_lines, with_log_groups
from zonelog.sources.archive import committed_batches, read_archive
from zonelog.sources.dns import parse_dns_lines, wide_line_is_malformed

ARCHIVE_COLUMNS = [*LINE_KEY, *ACCESS_RECORD_COLUMNS]

#: Micro-batches between two merged copies of running counts.
MERGE_EVERY = 100


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _file_sink(
    df: DataFrame, out: str, checkpoint: str, trigger: dict | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w.outputMode("append"), trigger).start()


def _changes(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame | None:
    """The newest merged counts and the batches after them, with their ``batch_id``.

    With ``upto``, batches after that one are left out, and so are merged
    counts that hold it.
    """
    merged = f"{out.rstrip('/')}/_merged"
    done = [n for n in committed_batches(spark, merged, "batch_id") if upto is None or n < upto]
    newest = done[-1] if done else -1
    later = committed_batches(spark, out, "batch_id", after=newest)
    later = [n for n in later if upto is None or n <= upto]
    parts = [
        read_archive(spark, merged, column="batch_id", batches=done[-1:]),
        read_archive(spark, out, column="batch_id", batches=later),
    ]
    parts = [x for x in parts if x is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def _merge_changes(
    spark: SparkSession, out: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """After every ``MERGE_EVERY``-th batch, write the counts so far as one table.

    A batch that runs again builds on earlier merged counts only, so it
    replaces its own with the same rows.
    """
    if (batch_id + 1) % MERGE_EVERY == 0:
        so_far = combine(_changes(spark, out, upto=batch_id))
        so_far.write.mode("overwrite").parquet(f"{out.rstrip('/')}/_merged/batch_id={batch_id}")


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _running_counts(
    df: DataFrame, out: str, checkpoint: str, trigger: dict | None, keys: Sequence[str]
) -> StreamingQuery:
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id; readers get it as a column.
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
        _merge_changes(batch.sparkSession, out, batch_id, lambda x: _latest(x, keys))

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_changes
    )
    return _trigger(w, trigger).start()


def read_running_counts(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Latest value of each key written by a running-count query.

    Only batch folders whose write committed are read, so a batch that was
    cut short (and will be written again when the query restarts) is not
    seen half-written.
    """
    changes = _changes(spark, out)
    if changes is None:
        raise RuntimeError(f"no committed batches under {out}")
    return _latest(changes, keys)


# ------------------------------------------------------------------ access logs


def start_referer_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running request counts per referer over the ok lines, repeats included."""
    parsed = parse_access_lines(lines)
    counts = (
        parsed.filter((F.col("outcome") == L.OUTCOME_OK) & F.col("referer").isNotNull())
        .groupBy("referer")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _running_counts(counts, out, checkpoint, trigger, keys=["referer"])


def start_log_validation(
    lines: DataFrame, counts_out: str, quarantine_out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Outcome counts of arriving lines, and bad lines set aside as they arrive.

    One query reads the source. Each micro-batch writes its no_match and
    bad_request lines to ``quarantine_out/batch_id=<n>`` and its count per
    outcome to ``counts_out/batch_id=<n>``, replacing both folders if the
    batch runs again. ``read_outcome_counts`` adds the batch counts up.
    """
    parsed = with_log_groups(lines.select(*LINE_KEY, "line")).select(
        *LINE_KEY, "line", L.outcome_of(F.col("_groups")).alias("outcome")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.filter(F.col("outcome") != L.OUTCOME_OK).write.mode("overwrite").parquet(
                f"{quarantine_out.rstrip('/')}/batch_id={batch_id}"
            )
            batch.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
                f"{counts_out.rstrip('/')}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()
        _merge_changes(batch.sparkSession, counts_out, batch_id, _summed)

    w = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(w, trigger).start()


def _summed(batches: DataFrame) -> DataFrame:
    return batches.groupBy("outcome").agg(F.sum("n").cast("long").alias("n"))


def read_outcome_counts(spark: SparkSession, counts_out: str) -> DataFrame:
    """``outcome, n`` summed over the committed batches of ``start_log_validation``."""
    batches = _changes(spark, counts_out)
    if batches is None:
        raise RuntimeError(f"no committed batches under {counts_out}")
    return _summed(batches)


def read_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    """Lines set aside by ``start_log_validation`` in committed batches."""
    batches = read_archive(spark, quarantine_out, column="batch_id")
    if batches is None:
        raise RuntimeError(f"no committed batches under {quarantine_out}")
    return batches.drop("batch_id")


def archive_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of ok lines (``kind`` record) and the other lines (quarantine)."""
    return parse_access_lines(lines).select(
        *ARCHIVE_COLUMNS,
        F.when(F.col("outcome") == L.OUTCOME_OK, F.lit(None).cast("string")).otherwise(F.col("line")).alias("line"),
        "outcome",
        F.when(F.col("outcome") == L.OUTCOME_OK, F.lit("record")).otherwise(F.lit("quarantine")).alias("kind"),
    )


def start_log_archive(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive each delivered line once, however late a repeat arrives.

    Repeats are dropped by (log_file, byte_offset) with state kept for every
    line seen; ok lines go to ``kind=record`` and the rest, with their
    outcome, to ``kind=quarantine``.
    """
    rows = archive_rows(lines.dropDuplicates(LINE_KEY))
    return _file_sink(rows, out, checkpoint, trigger, partition_by=["kind"])


def _timed_requests(lines: DataFrame) -> DataFrame:
    parsed = parse_access_lines(lines)
    return parsed.filter((F.col("outcome") == L.OUTCOME_OK) & F.col("ts").isNotNull())


def _server_error() -> F.Column:
    return F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors")


def start_windowed_counts(
    lines: DataFrame, out: str, checkpoint: str, window: str = "5 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Requests and server errors per window of request time, late lines included.

    Every window stays open, so a line counts however late it arrives; the
    cost is state for every window seen.
    """
    requests = _timed_requests(lines.dropDuplicates(LINE_KEY))
    counts = requests.groupBy(F.window("ts", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), _server_error()
    )
    return _running_counts(counts, out, checkpoint, trigger, keys=["window_start"])


def _dated_ahead(tolerance: str) -> F.Column:
    """Whether a line bears a time after it reached the collector."""
    return F.coalesce(F.col("ts") > F.col("received_at") + F.expr(f"INTERVAL {tolerance}"), F.lit(False))


def start_ahead_lines(
    lines: DataFrame, out: str, checkpoint: str, tolerance: str = "1 minute", trigger: dict | None = None
) -> StreamingQuery:
    """The requests that ``start_watermarked_counts`` leaves out for a clock that runs ahead."""
    ahead = _timed_requests(lines).filter(_dated_ahead(tolerance))
    return _file_sink(ahead.select(*LINE_KEY, "ts", "received_at", "line"), out, checkpoint, trigger)


def start_watermarked_counts(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    window: str = "5 minutes",
    delay: str = "10 minutes",
    tolerance: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Window counts that close behind an event-time watermark.

    The watermark trails the latest request time seen by ``delay``. Requests
    dated more than ``tolerance`` after their arrival come from a wrong clock;
    they would close all windows up to their time, so they are left out here
    and ``start_ahead_lines`` collects them. A window
    is written once, when the watermark passes its end; lines for a closed
    window are dropped, and so is state for it. Repeated deliveries are
    dropped while the watermark still covers them.
    """
    requests = (
        _timed_requests(lines)
        .filter(~_dated_ahead(tolerance))
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(LINE_KEY)
    )
    counts = requests.groupBy(F.window("ts", window)).agg(
        F.count(F.lit(1)).alias("requests"), _server_error()
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "requests",
        "server_errors",
    )
    return _file_sink(counts, out, checkpoint, trigger)


# ------------------------------------------------------------------ DNS dumps


def dump_rows(lines: DataFrame) -> DataFrame:
    """Typed fields of wide dump lines with their ``quality``, good or malformed."""
    parsed = parse_dns_lines(lines, layout="wide")
    return parsed.select(
        "line_id", "name", "rtype", "rclass", "ttl", "rdata", "raw",
        F.when(wide_line_is_malformed(parsed), F.lit("malformed")).otherwise(F.lit("good")).alias("quality"),
    )


def start_dns_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed records of wide dump lines as they arrive, malformed lines apart.

    Rows land in ``quality=good`` (typed records) or ``quality=malformed``.
    """
    return _file_sink(dump_rows(lines), out, checkpoint, trigger, partition_by=["quality"])


def start_self_cname_alerts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """An alert row for each arriving CNAME line whose name equals its target."""
    parsed = parse_dns_lines(lines, layout="wide")
    alerts = parsed.filter(
        (F.col("rtype") == CNAME)
        & F.col("name").isNotNull()
        & F.col("rdata").isNotNull()
        & (F.col("name") == F.col("rdata"))
    ).select("line_id", "name", "raw")
    return _file_sink(alerts, out, checkpoint, trigger)
