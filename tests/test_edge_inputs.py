"""Empty tables, wrong clocks and strict dates."""

import os

from pyspark.sql import functions as F

from zonelog.functions.logline import request_time
from zonelog.operators import dns
from zonelog.plans import dump_jobs, log_jobs, stream_jobs
from zonelog.streaming import jobs


def _empty_tables(spark, sf_dir, folder):
    for name in ("dns_lines", "access_log_lines", "dns_records"):
        table = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        table.where("false").write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_ingests_of_empty_tables_are_empty(spark, sf_dir, scratch_dir):
    data = _empty_tables(spark, sf_dir, os.path.join(scratch_dir, "data"))
    assert stream_jobs.streaming_dns_ingest(spark, data).isEmpty()
    assert stream_jobs.streaming_log_archive(spark, data).isEmpty()
    assert dump_jobs.dns_dump_ingest(spark, data, os.path.join(scratch_dir, "dump")).isEmpty()
    archive = os.path.join(scratch_dir, "archive")
    assert log_jobs.access_log_ingest(spark, data, archive).isEmpty()
    assert log_jobs.access_log_ingest(spark, data, archive).isEmpty()


def test_quality_report_of_an_empty_table_counts_zero(spark):
    none = spark.createDataFrame([], "record_id long, name string, rtype string, rclass string, ttl long, rdata string")
    rows = dns.dns_quality_report(none).collect()
    assert len(rows) == 5 and all(v == 0 for r in rows for v in tuple(r)[1:])


def test_years_have_four_digits(spark):
    texts = ["01/Oct/2026:10:00:00 +0000", "01/Oct/+12026:10:00:00 +0000", "01/Oct/-2026:10:00:00 +0000", "1/Oct/2026:10:00:00 +0000"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in frame.select(request_time(F.col("t"))).collect()] == [True, False, False, False]


def test_one_wrong_clock_closes_no_window(spark, scratch_dir):
    """Made-up lines in three arrivals; the first has one dated a year ahead."""
    made = lambda when: f'192.0.2.1 - - [{when} +0000] "GET / HTTP/1.1" 200 5 "-" "agent"'
    arrivals = [
        [("01/Oct/2026:10:00:00", "2026-10-01 10:00:05"), ("01/Oct/2027:10:00:00", "2026-10-01 10:00:06")],
        [("01/Oct/2026:10:07:00", "2026-10-01 10:07:05")],
        [("01/Oct/2026:11:00:00", "2026-10-01 11:00:05")],
        [("01/Oct/2026:12:00:00", "2026-10-01 12:00:05")],
    ]
    source, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    for n, lines in enumerate(arrivals):
        rows = [("web", 100 * n + i, made(when), at) for i, (when, at) in enumerate(lines)]
        frame = spark.createDataFrame(rows, "log_file string, byte_offset long, line string, received_at string")
        frame = frame.withColumn("received_at", F.col("received_at").cast("timestamp"))
        frame.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(frame.schema).parquet(source)
        jobs.start_watermarked_counts(stream, out, ckpt).awaitTermination()
    found = spark.read.parquet(out).select(F.date_format("window_start", "HH:mm"), "requests").collect()
    assert {("10:00", 1), ("10:05", 1), ("11:00", 1)} <= set(map(tuple, found))
    jobs.start_ahead_lines(stream, out + "-ahead", ckpt + "-ahead").awaitTermination()
    assert spark.read.parquet(out + "-ahead").count() == 1
