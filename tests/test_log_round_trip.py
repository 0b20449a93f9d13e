"""Rendering fields as a log line and parsing it gives the fields back."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonelog.sources.access_log import parse_access_lines

_token = st.text("abcdefghijklmnopqrstuvwxyz0123456789.-_:/%?=&", min_size=1, max_size=12)
_quoted = st.text("abcdefghijklmnopqrstuvwxyz0123456789 ./:;()-_=", max_size=20)
_moment = st.integers(0, 2_000_000_000)
_zone = st.integers(-12 * 60, 14 * 60).map(lambda m: m - m % 15)
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _render_time(seconds, zone_minutes):
    local = datetime.fromtimestamp(seconds, timezone.utc) + timedelta(minutes=zone_minutes)
    sign = "+" if zone_minutes >= 0 else "-"
    z = abs(zone_minutes)
    return (f"{local.day:02d}/{_MONTHS[local.month - 1]}/{local.year:04d}:"
            f"{local.hour:02d}:{local.minute:02d}:{local.second:02d} {sign}{z // 60:02d}{z % 60:02d}")


_record = st.fixed_dictionaries({
    "ip": _token, "user": _token, "moment": _moment, "zone": _zone,
    "method": st.sampled_from(["GET", "POST", "HEAD", "PUT"]), "uri": _token.map(lambda t: "/" + t),
    "status": st.integers(100, 599), "size": st.one_of(st.none(), st.integers(0, 10**12)),
    "extra": st.sampled_from(["", "referer", "both"]),
    "referer": _quoted, "agent": _quoted, "tail": st.sampled_from(["", " ", "\t", "  \t"]),
})


def _render(r):
    size = "-" if r["size"] is None else str(r["size"])
    line = (f'{r["ip"]} - {r["user"]} [{_render_time(r["moment"], r["zone"])}] '
            f'"{r["method"]} {r["uri"]} HTTP/1.1" {r["status"]} {size}')
    if r["extra"] in ("referer", "both"):
        line += f' "{r["referer"]}"'
    if r["extra"] == "both":
        line += f' "{r["agent"]}"'
    return line + r["tail"]


@settings(max_examples=10, deadline=None)
@given(st.lists(_record, min_size=30, max_size=30))
def test_render_then_parse(spark, records):
    lines = spark.createDataFrame([(i, _render(r)) for i, r in enumerate(records)], "id long, line string")
    rows = parse_access_lines(lines).orderBy("id").select(
        "outcome", "ip", "username", F.unix_seconds("ts").alias("s"), "method", "uri", "status", "size",
        "referer", "user_agent",
    ).collect()
    for row, r in zip(rows, records):
        assert row.outcome == "ok"
        assert (row.ip, row.username, row.method, row.uri, row.status) == (r["ip"], r["user"], r["method"], r["uri"], r["status"])
        assert row.s == r["moment"]
        assert row.size == (-1 if r["size"] is None else r["size"])
        assert row.referer == (r["referer"] if r["extra"] in ("referer", "both") else None)
        assert row.user_agent == (r["agent"] if r["extra"] == "both" else None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=40, max_size=40))
def test_any_text_gets_an_outcome(spark, texts):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, line string")
    outcomes = [r.outcome for r in parse_access_lines(lines).select("outcome").collect()]
    assert len(outcomes) == len(texts) and set(outcomes) <= {"ok", "no_match", "bad_request"}
