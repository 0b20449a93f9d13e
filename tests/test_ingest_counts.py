"""Ingest jobs count what they drop while they read it."""

from pyspark.sql import Observation

from zonelog.plans import dump_jobs, log_jobs


def _store(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def test_dump_jobs_count_lines_they_leave_out(spark, scratch_dir):
    lines = ["1;a.example.;A;IN;60;192.0.2.1;;;;;", "2;b.example.;A;IN;60;;;;;;", "3;c.example.;A", "", "4;;;IN;60;x"]
    _store(spark, scratch_dir, "dns_lines", [(i, "d", x) for i, x in enumerate(lines)], "line_id long, dump_file string, line string")
    counts = Observation()
    assert dump_jobs.dns_dump_ingest(spark, scratch_dir, counts=counts).count() == 2
    assert counts.get == {"good": 2, "malformed": 3}
    counts = Observation()
    written = dump_jobs.dns_dump_ingest(spark, scratch_dir, scratch_dir + "/out", counts)
    assert (written.count(), counts.get) == (2, {"good": 2, "malformed": 3})
    for job in (dump_jobs.select_key_payload, dump_jobs.keyed_record_payloads):
        counts = Observation()
        assert len(job(spark, scratch_dir, counts=counts).collect()) == 3
        assert counts.get == {"dropped": 2}
    row = dump_jobs.keyed_record_payloads(spark, scratch_dir).where("line_id = 1").first()
    assert tuple(row) == (1, "", "2;b.example.;A;IN;60;;;;;;", "2;b.example.;A;IN;60;;;;;")


def test_access_log_job_counts_dropped_lines_by_outcome(spark, scratch_dir):
    good = '192.0.2.1 - - [01/Oct/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x"'
    lines = [good, good.replace("GET / HTTP/1.1", "-"), "junk", "", good]
    _store(
        spark, scratch_dir, "access_log_lines", [("f", i, x) for i, x in enumerate(lines)],
        "log_file string, byte_offset long, line string",
    )
    table = spark.read.parquet(scratch_dir + "/access_log_lines.parquet").selectExpr("*", "timestamp_seconds(0) AS received_at")
    table.write.parquet(scratch_dir + "/timed/access_log_lines.parquet")
    counts = Observation()
    assert log_jobs.parse_access_log(spark, scratch_dir + "/timed", counts).count() == 2
    assert counts.get == {"no_match": 2, "bad_request": 1}
