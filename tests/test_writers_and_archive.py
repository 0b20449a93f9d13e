import os

from pyspark.sql import functions as F

from table_sets import data_root
from zonelog.plans import alias_jobs, dns_jobs, dump_jobs, log_jobs
from zonelog.sources.archive import append_batch, batches_holding, committed_batches, read_archive
from zonelog.sources.sinks import write_counts, write_records

SF = os.path.join(data_root(), "sf0.001")


def _text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_write_counts_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(10, 1), (2, 5), (3, None)], "level int, n long")
    path = os.path.join(scratch_dir, "counts")
    write_counts(df, path, "level", "n")
    write_counts(df, path, "level", "n")
    assert sorted(_text(spark, path)) == sorted(["2\t5", "3\t", "10\t1"])


def test_write_records_keeps_text(spark, scratch_dir):
    df = spark.createDataFrame([("a,\"b\"", None, " c ")], "x string, y string, z string")
    path = os.path.join(scratch_dir, "records")
    write_records(df, path, ["x", "y", "z"])
    assert _text(spark, path) == ['a,"b"; ; c '.replace("; ;", ";;")]


def test_reports_write_their_folders(spark, scratch_dir):
    out = os.path.join(scratch_dir, "depth")
    levels = dns_jobs.dns_name_depth_report(spark, SF, output_dir=out)
    lines = _text(spark, os.path.join(out, "levels"))
    assert len(lines) == levels.count()
    assert lines == sorted(lines, key=lambda s: int(s.split("\t")[0]))
    assert os.path.isdir(os.path.join(out, "name_kinds"))
    chains = os.path.join(scratch_dir, "chains")
    last = alias_jobs.alias_chain_report(spark, SF, output_dir=chains)
    assert len(_text(spark, os.path.join(chains, "part3"))) == last.count()
    for part in ("part1", "part2"):
        assert all(line.count(";") == int(part[-1]) for line in _text(spark, os.path.join(chains, part)))


def test_sorted_cname_lines(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sorted")
    df = dump_jobs.cname_lines_sorted(spark, SF, output_dir=out)
    rows = [(r.line, r.line_id) for r in df.collect()]
    assert rows == sorted(rows, key=lambda t: (t[0].encode(), t[1]))
    assert spark.read.text(out).count() == len(rows)


def test_dns_ingest_writes_good_and_quarantine(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    good = dump_jobs.dns_dump_ingest(spark, SF, output_dir=out)
    counts = {r.quality: r.lines for r in dump_jobs.ingest_counts(spark, out).collect()}
    assert counts["good"] == good.count()
    assert counts["good"] + counts.get("malformed", 0) == spark.read.parquet(f"{SF}/dns_lines.parquet").count()


def test_access_log_ingest_runs_again_without_duplicates(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    first = log_jobs.access_log_ingest(spark, SF, archive_dir=root)
    n = first.count()
    assert n == log_jobs.access_log_ingest(spark, SF).count()
    # A batch folder without its commit marker is left over from a stop.
    spark.createDataFrame([("x",)], "junk string").write.parquet(os.path.join(root, "batch=7", "tmp"))
    again = log_jobs.access_log_ingest(spark, SF, archive_dir=root)
    assert again.count() == n
    assert again.select("log_file", "byte_offset").distinct().count() == n
    assert committed_batches(spark, root) == [0, 1]
    quarantined = read_archive(spark, root).filter(F.col("kind") == "quarantine")
    assert quarantined.filter(F.col("outcome") == "ok").count() == 0


def test_ingest_reads_only_batches_that_share_a_log_file(spark, scratch_dir):
    """Made-up lines: two days of one server, then a late repeat and a new line of the first."""
    root, schema = os.path.join(scratch_dir, "archive"), "log_file string, byte_offset long, line string, received_at timestamp"
    line = '192.0.2.1 - - [10/Oct/2000:13:55:36 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'

    def ingest(name, keys):
        data = os.path.join(scratch_dir, name)
        rows = spark.createDataFrame([(*key, line, None) for key in keys], schema)
        rows.coalesce(1).write.parquet(os.path.join(data, "access_log_lines.parquet"))
        return sorted((r.log_file or "", r.byte_offset) for r in log_jobs.access_log_ingest(spark, data, root).collect())

    def holding(*names):
        return batches_holding(spark, root, spark.createDataFrame([(x,) for x in names], "log_file string"))

    assert ingest("first", [("day1", 0), ("day1", 9), (None, 0)]) == [("", 0), ("day1", 0), ("day1", 9)]
    ingest("second", [("day2", 0)])
    assert holding("day1") == [0] and holding("day2") == [1] and holding(None) == [0]
    assert holding("day1", "day2", "day1") == [0, 1] and holding("day3") == []
    late = ingest("late", [("day1", 9), ("day1", 18), (None, 0)])
    assert late == [("", 0), ("day1", 0), ("day1", 9), ("day1", 18), ("day2", 0)]
    assert holding("day1") == [0, 2]


def test_append_batch_numbers(spark, scratch_dir):
    root = os.path.join(scratch_dir, "a")
    df = spark.createDataFrame([(1,)], "x int")
    assert append_batch(df, root) == 0 and append_batch(df, root) == 1
    assert read_archive(spark, root).count() == 2


def test_typed_archive_round_trip(spark, scratch_dir):
    from compare import spark_rows
    from zonelog.sources.access_log import ACCESS_RECORD_COLUMNS
    from zonelog.sources.sinks import archive_access_log, read_access_archive

    records = log_jobs.parse_access_log(spark, SF).select(*ACCESS_RECORD_COLUMNS)
    path = os.path.join(scratch_dir, "typed")
    archive_access_log(records, path)
    assert spark_rows(read_access_archive(spark, path)) == spark_rows(records)


def test_column_adders(spark):
    from zonelog.operators.weblogs import with_request_parts, with_request_time, with_status_and_size

    df = spark.createDataFrame([("GET /x HTTP/1.1", "10/Oct/2000:13:55:36 -0700", "200", "-")],
                               "request string, time_text string, s string, z string")
    row = with_status_and_size(with_request_time(with_request_parts(df)), "s", "z").first()
    assert (row.method, row.uri, row.status, row.size) == ("GET", "/x", 200, -1)
    assert row.ts is not None


def test_strict_check_names_a_bad_line(spark):
    import pytest

    with pytest.raises(Exception, match=r"unparseable access log line \((no_match|bad_request)\)"):
        log_jobs.access_log_check(spark, SF, strict=True).collect()
    counts = dict(log_jobs.access_log_check(spark, SF).collect())
    assert counts["ok"] > 0 and sum(counts.values()) == spark.read.parquet(f"{SF}/access_log_lines.parquet").count()
