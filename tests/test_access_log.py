import pytest
from pyspark.sql import functions as F

from zonelog.operators import weblogs
from zonelog.sources.access_log import (
    ACCESS_RECORD_COLUMNS,
    fail_on_bad_lines,
    parse_access_lines,
    read_access_log,
    typed_access_records,
)

PREFIX = "192.0.2.1 - u1 [10/Oct/2000:13:55:36 -0700] "

# Log lines made up for the test, one per grammar case.
GOOD = [
    ('"GET /a HTTP/1.1" 200 512 "http://r.example/" "ua/1"', "/a", 200, 512, "http://r.example/", "ua/1"),
    ('"GET /a HTTP/1.1" 304 - "-" "ua/1"', "/a", 304, -1, "-", "ua/1"),
    ('"GET /a HTTP/1.1" 200 512', "/a", 200, 512, None, None),
    ('"GET /a" 200', "/a", 200, -1, None, None),
    ('"GET /a HTTP/1.1" - 512 "" "ua/1"', "/a", -1, 512, "", "ua/1"),
    ('"GET /a HTTP/1.1" 200 512 "http://r.example/"', "/a", 200, 512, "http://r.example/", None),
    ('"GET /a HTTP/1.1" 200 "http://r.example/" "ua/1"', "/a", 200, -1, "ua/1", None),
    ('"GET /a HTTP/1.1" 200 512 "http://r.example/" "ua/1" 77', "/a", -1, 77, None, None),
    ('"GET  /a HTTP/1.1" 200 1 "r" "a \\"q\\""', "", 200, 1, "r", 'a \\"q\\"'),
    ('"GET /a HTTP/1.1" 200 99999999999 "r" "a"   ', "/a", 200, 99999999999, "r", "a"),
]

BAD = [
    (PREFIX + '"-" 408 -', "bad_request"),
    (PREFIX + '"GET " 400 0', "bad_request"),
    ("garbage", "no_match"),
    ("", "no_match"),
    ("\u0000\u0000", "no_match"),
    (PREFIX + '"GET /a HTTP/1.1" 200 1 \uffff', "no_match"),
]


def _lines(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, line string")


def test_grammar_cases(spark):
    df = _lines(spark, [PREFIX + g[0] for g in GOOD])
    got = parse_access_lines(df).orderBy("id").select(
        "outcome", "uri", "status", "size", "referer", "user_agent", "ip", "username", "method"
    ).collect()
    for row, case in zip(got, GOOD):
        assert row["outcome"] == "ok"
        assert (row["uri"], row["status"], row["size"], row["referer"], row["user_agent"]) == case[1:]
        assert (row["ip"], row["username"], row["method"]) == ("192.0.2.1", "u1", "GET")


def test_referer_counts_follow_grammar(spark):
    df = _lines(spark, [PREFIX + g[0] for g in GOOD[:8]])
    counts = dict(weblogs.referer_counts(typed_access_records(parse_access_lines(df))).collect())
    assert counts == {"http://r.example/": 2, "-": 1, "": 1, "ua/1": 1}


def test_bad_line_outcomes(spark):
    df = _lines(spark, [b[0] for b in BAD])
    got = [r[0] for r in parse_access_lines(df).orderBy("id").select("outcome").collect()]
    assert got == [b[1] for b in BAD]


def test_separator_character_takes_the_slow_path(spark):
    line = PREFIX + '"GET /a\uffffb HTTP/1.1" 200 5 "r\uffff" "ua"'
    row = parse_access_lines(_lines(spark, [line])).first()
    assert (row.outcome, row.uri, row.referer, row.user_agent) == ("ok", "/a\uffffb", "r\uffff", "ua")


@pytest.mark.parametrize("bad", [b[0] for b in BAD])
def test_strict_mode_fails_on_each_bad_line(spark, bad):
    df = _lines(spark, [PREFIX + GOOD[0][0], bad])
    checked = fail_on_bad_lines(parse_access_lines(df))
    with pytest.raises(Exception, match="unparseable access log line"):
        checked.count()
    with pytest.raises(Exception, match="unparseable access log line"):
        weblogs.referer_counts(typed_access_records(checked)).collect()


def test_read_access_log_from_text(spark, scratch_dir):
    path = f"{scratch_dir}/logs"
    _lines(spark, [PREFIX + GOOD[0][0], "garbage"]).select("line").write.text(path)
    with pytest.raises(Exception, match="unparseable"):
        read_access_log(spark, path).count()
    rows = read_access_log(spark, path, on_error="drop").collect()
    assert len(rows) == 1 and rows[0].uri == "/a"
    assert read_access_log(spark, path, on_error="drop").columns == ACCESS_RECORD_COLUMNS


def test_outcome_counts_sum(spark):
    df = _lines(spark, [PREFIX + g[0] for g in GOOD] + [b[0] for b in BAD])
    counts = dict(weblogs.outcome_counts(df).collect())
    assert counts == {"ok": len(GOOD), "bad_request": 2, "no_match": 4}


def test_sessions_split_hot_client_exactly(spark):
    # Requests made up for the test: one busy client crossing many slices.
    rows = []
    t = 1_700_000_000
    for i in range(500):
        t += 1800 if i % 7 else 1801
        rows.append(("hot", t))
    rows += [("a", 0), ("a", 1800), ("a", 3601), ("b", 5), ("b", 5)]
    df = spark.createDataFrame(rows, "ip string, s long").select(
        "ip", F.timestamp_seconds("s").alias("ts")
    )
    got = sorted(
        (r.ip, r.requests) for r in weblogs.client_sessions(df, slice_seconds=600).collect()
    )
    # Brute force: walk each client's sorted times.
    want = []
    by_ip = {}
    for ip, s in rows:
        by_ip.setdefault(ip, []).append(s)
    for ip, ts in by_ip.items():
        ts.sort()
        n = 1
        for a, b in zip(ts, ts[1:]):
            if b - a > 1800:
                want.append((ip, n))
                n = 0
            n += 1
        want.append((ip, n))
    assert got == sorted(want)


def test_hour_and_day_are_utc_whatever_the_session_zone(spark):
    # Times made up for the test: one instant shortly after midnight UTC.
    df = spark.createDataFrame([(1_700_006_400 + 60,)], "s long").select(
        F.timestamp_seconds("s").alias("ts"), F.lit("h").alias("ip"), F.lit(200).alias("status"),
        F.lit(1).cast("long").alias("size"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hour = weblogs.hourly_request_counts(df).select(F.unix_seconds("hour")).first()[0]
        day = weblogs.daily_unique_clients(df).select(F.unix_date("day")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == 1_700_006_400 and day == 1_700_006_400 // 86400
