"""Streams resume from their checkpoints without losing or repeating rows."""

import os

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from table_sets import data_root
from zonelog.plans import dump_jobs, log_jobs
from zonelog.streaming import jobs
from zonelog.streaming.sources import stream_table


def _split_table(table, out_dir, parts, order):
    """Write a table as ``parts`` files in arrival order, to land one by one."""
    t = pq.read_table(os.path.join(data_root(), "sf0.001", f"{table}.parquet")).sort_by(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-t.num_rows // parts)
    chunks = [t.slice(i * step, step) for i in range(parts)]
    return chunks


def _land(chunks, out_dir, upto, start=0):
    for i in range(start, upto):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def log_chunks(scratch_dir):
    src = os.path.join(scratch_dir, "in")
    return src, _split_table("access_log_lines", src, 4, [("received_at", "ascending")])


def _run(q):
    for one in q if isinstance(q, tuple) else (q,):
        one.awaitTermination()
        assert one.exception() is None


def test_referer_counts_resume(spark, scratch_dir, log_chunks):
    src, chunks = log_chunks
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _land(chunks, src, 2)
    _run(jobs.start_referer_counts(stream_table(spark, src), out, ckpt))
    _land(chunks, src, 4, start=2)
    _run(jobs.start_referer_counts(stream_table(spark, src, max_files_per_trigger=1), out, ckpt))
    _run(jobs.start_referer_counts(stream_table(spark, src), out, ckpt))
    got = spark_rows(jobs.read_running_counts(spark, out, ["referer"]).select("referer", "n"))
    want = spark_rows(log_jobs.referer_count_report(spark, os.path.join(data_root(), "sf0.001")))
    assert got == want


def test_log_archive_and_validation_resume(spark, scratch_dir, log_chunks):
    src, chunks = log_chunks
    out, ckpt = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "ckpt")
    counts, quarantine = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "q")
    landed = 0
    for upto in (1, 3, 4):
        _land(chunks, src, upto, start=landed)
        landed = upto
        _run(jobs.start_log_archive(stream_table(spark, src), out, ckpt + "/a"))
        _run(jobs.start_log_validation(stream_table(spark, src, max_files_per_trigger=1), counts, quarantine, ckpt + "/v"))
    sf = os.path.join(data_root(), "sf0.001")
    archived = spark.read.parquet(out).filter("kind = 'record'").select(*jobs.ARCHIVE_COLUMNS)
    assert spark_rows(archived) == spark_rows(log_jobs.access_log_ingest(spark, sf))
    got = spark_rows(jobs.read_outcome_counts(spark, counts))
    assert got == spark_rows(log_jobs.access_log_check(spark, sf))
    bad = jobs.read_quarantine(spark, quarantine)
    assert bad.count() == sum(n for o, n in got if o != "ok")


def test_dns_ingest_stream_resume(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    chunks = _split_table("dns_lines", src, 3, [("line_id", "ascending")])
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i in range(3):
        _land(chunks, src, i + 1, start=i)
        _run(jobs.start_dns_ingest(stream_table(spark, src), out, ckpt))
    got = spark.read.parquet(out).filter("quality = 'good'").drop("quality")
    sf = os.path.join(data_root(), "sf0.001")
    assert spark_rows(got.select(*dump_jobs.TYPED_COLUMNS)) == spark_rows(dump_jobs.dns_dump_ingest(spark, sf))


def test_watermark_drops_lines_for_closed_windows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    base = "192.0.2.1 - - [{t} +0000] \"GET /a HTTP/1.1\" 200 1"
    # Lines made up for the test: the third arrives after its window closed.
    batches = [
        [("f", 1, base.format(t="01/Oct/2026:00:01:00"))],
        [("f", 2, base.format(t="01/Oct/2026:01:00:00"))],
        [("f", 3, base.format(t="01/Oct/2026:00:02:00"))],
        [("f", 4, base.format(t="01/Oct/2026:02:00:00"))],
    ]
    import pyarrow as pa
    import datetime as dt

    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i, rows in enumerate(batches):
        tbl = pa.table({
            "log_file": [r[0] for r in rows], "byte_offset": [r[1] for r in rows],
            "line": [r[2] for r in rows],
            "received_at": pa.array([dt.datetime(2026, 10, 1, 3, i)] * len(rows), pa.timestamp("us", tz="UTC")),
        })
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(tbl, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        _run(jobs.start_watermarked_counts(stream_table(spark, src), out, ckpt))
    got = {(str(r.window_start), r.requests) for r in spark.read.parquet(out).collect()}
    assert ("2026-10-01 00:00:00", 1) in got
    assert ("2026-10-01 01:00:00", 1) in got


def test_windowed_counts_and_alerts_resume(spark, scratch_dir):
    from compare import assert_same, duck
    from zonelog.plans import stream_jobs

    sf = os.path.join(data_root(), "sf0.001")
    con = duck(sf)
    src = os.path.join(scratch_dir, "logs")
    chunks = _split_table("access_log_lines", src, 3, [("received_at", "ascending")])
    out, ckpt = os.path.join(scratch_dir, "windows"), os.path.join(scratch_dir, "ckpt-w")
    for i in range(3):
        _land(chunks, src, i + 1, start=i)
        _run(jobs.start_windowed_counts(stream_table(spark, src), out, ckpt))
    got = jobs.read_running_counts(spark, out, ["window_start"]).select("window_start", "requests", "server_errors")
    assert_same(got, con, stream_jobs.WINDOWED_REQUEST_COUNTS_SQL)

    dsrc = os.path.join(scratch_dir, "dump")
    dchunks = _split_table("dns_lines", dsrc, 3, [("line_id", "ascending")])
    aout, ackpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt-a")
    for i in range(3):
        _land(dchunks, dsrc, i + 1, start=i)
        _run(jobs.start_self_cname_alerts(stream_table(spark, dsrc), aout, ackpt))
        _run(jobs.start_self_cname_alerts(stream_table(spark, dsrc), aout, ackpt))
    alerts = spark.read.parquet(aout)
    assert_same(alerts, con, stream_jobs.STREAMING_SELF_CNAME_ALERTS_SQL)
    assert alerts.count() == alerts.select("line_id").distinct().count()


@pytest.mark.parametrize("merge_every", [1, 2])
def test_running_counts_are_merged_on_the_way(spark, scratch_dir, log_chunks, monkeypatch, merge_every):
    monkeypatch.setattr(jobs, "MERGE_EVERY", merge_every)
    src, chunks = log_chunks
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    outcomes, bad = os.path.join(scratch_dir, "outcomes"), os.path.join(scratch_dir, "bad")
    for i in range(3):
        _land(chunks, src, i + 1, start=i)
        lines = stream_table(spark, src)
        _run(jobs.start_referer_counts(lines, out, ckpt + "/r"))
        _run(jobs.start_log_validation(lines, outcomes, bad, ckpt + "/v"))
    assert os.path.isdir(os.path.join(out, "_merged", "batch_id=1"))
    data = os.path.join(scratch_dir, "whole")
    spark.read.parquet(src).write.parquet(os.path.join(data, "access_log_lines.parquet"))
    got = jobs.read_running_counts(spark, out, ["referer"])
    assert spark_rows(got) == spark_rows(log_jobs.referer_count_report(spark, data))
    got = jobs.read_outcome_counts(spark, outcomes)
    assert spark_rows(got) == spark_rows(log_jobs.access_log_check(spark, data))
    # A batch that runs again reads no merged counts of its own.
    jobs._merge_changes(spark, outcomes, 1, jobs._summed)
    assert spark_rows(jobs.read_outcome_counts(spark, outcomes)) == spark_rows(got)
