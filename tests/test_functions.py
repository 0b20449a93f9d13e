import ipaddress
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonelog.functions import logline as L
from zonelog.functions.names import domain_level, is_ip_literal, is_ip_written_as_name, url_host
from zonelog.functions.numbers import parse_int32, parse_int64


def _eval(spark, col_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_domain_level_rules(spark):
    cases = {
        "www.example.com.": 3,
        "*.w.example.": 3,
        "1.2.3.4": 4,
        "a..b": 3,
        ".a": 2,
        ".": 0,
        "...": 0,
        "": 1,
        "a": 1,
        " a.b ": 2,
        "a.\n": 2,
        None: None,
    }
    got = _eval(spark, domain_level, list(cases))
    assert got == list(cases.values())


def test_domain_level_ignores_case_and_trailing_dots(spark):
    names = ["Www.Example.COM", "www.example.com..", "WWW.EXAMPLE.COM."]
    assert set(_eval(spark, domain_level, names)) == {3}


IP_CASES = {
    "192.0.2.1": True,
    "0.0.0.0": True,
    "255.255.255.255": True,
    "192.0.2.256": False,
    "010.1.2.3": False,
    "1.2.3": False,
    "1.2.3.4.": False,
    " 1.2.3.4": False,
    "1.2.3.4:80": False,
    "10.0.0.0/8": False,
    "2001:db8::1": True,
    "2001:DB8::1": True,
    "::": True,
    "::1": True,
    "1::": True,
    "::ffff:192.0.2.1": True,
    "1:2:3:4:5:6:7:8": True,
    "1:2:3:4:5:6:1.2.3.4": True,
    "1:2:3:4:5:6:7:1.2.3.4": False,
    "1:2:3:4:5:6:7::": True,
    "1:2:3:4:5:6:7:8::": False,
    "1::2::3": False,
    ":1::2": False,
    "1:::2": False,
    "12345::1": False,
    "[2001:db8::1]": False,
    "fe80::1%eth0": False,
    "2001:db8::/64": False,
    "2001:db8::1.": False,
    "::1.2.3.256": False,
    "abc": False,
    "": False,
}


def test_ip_literal_cases(spark):
    got = _eval(spark, is_ip_literal, list(IP_CASES))
    assert dict(zip(IP_CASES, got)) == IP_CASES
    assert _eval(spark, is_ip_literal, [None]) == [None]


def _python_is_ip(s: str) -> bool:
    if "%" in s or s.strip() != s or not s.isascii():
        return False
    try:
        ipaddress.ip_address(s)
        return True
    except ValueError:
        return False


def _candidate(rnd: random.Random) -> str:
    """A string near the IP literal grammar: valid and broken forms alike."""

    def octet():
        return rnd.choice([str(rnd.randint(0, 300)), "01", "00", "256", ""])

    def v4():
        return ".".join(octet() for _ in range(rnd.choice([3, 4, 4, 4, 5])))

    def v6():
        groups = [
            rnd.choice(["", "".join(rnd.choice("0123456789abcdefABCDEF") for _ in range(rnd.randint(1, 5)))])
            for _ in range(rnd.randint(1, 10))
        ]
        return ":".join(groups)

    kind = rnd.random()
    if kind < 0.3:
        return v4()
    if kind < 0.8:
        return v6()
    return v6() + ":" + v4()


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 2**32))
def test_ip_literal_agrees_with_python(spark, seed):
    rnd = random.Random(seed)
    values = [_candidate(rnd) for _ in range(2000)]
    got = _eval(spark, is_ip_literal, values)
    mismatches = [(v, g) for v, g in zip(values, got) if g != _python_is_ip(v)]
    assert not mismatches[:10]


def test_ip_written_as_name(spark):
    cases = {
        "10.1.2.3.": True,
        "2001:db8::7.": True,
        "10.1.2.3": False,
        "192.0.2.7..": False,
        "192.0.2.300.": False,
        ".": False,
        "": False,
    }
    assert _eval(spark, is_ip_written_as_name, list(cases)) == list(cases.values())


def test_url_host(spark):
    cases = {
        "https://WWW.Example.com/path": "www.example.com",
        "http://a.example:8080/x": "a.example",
        "http://a.example?q=1": "a.example",
        "http://a.example#f": "a.example",
        "https://a.example": "a.example",
        "https:///path": None,
        "-": None,
        "": None,
        "android-app://com.app.x": "com.app.x",
        "x://y://z/": "y",
        None: None,
    }
    assert _eval(spark, url_host, list(cases)) == list(cases.values())


def test_integer_parsing(spark):
    vals = ["200", "+5", "-0", "0007", " 5", "5 ", "", "-", "2147483648", "9223372036854775807", "1e3", None]
    assert _eval(spark, parse_int32, vals) == [200, 5, 0, 7, None, None, None, None, None, None, None, None]
    assert _eval(spark, parse_int64, vals)[8:10] == [2147483648, 9223372036854775807]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("10/Oct/2000:13:55:36 -0700", "2000-10-10 20:55:36"),
        ("01/JAN/2016:00:00:00 +0000", "2016-01-01 00:00:00"),
        ("01/oct/2026:06:34:41 +0530", "2026-10-01 01:04:41"),
        ("junk", None),
        ("32/Jan/2016:00:00:00 +0000", None),
        ("31/Feb/2016:00:00:00 +0000", None),
        ("1/Jan/2016:00:00:00 +0000", None),
        ("01/January/2016:00:00:00 +0000", None),
        ("2016-01-01T00:00:00Z", None),
        ("01/Jan/2016:00:00:00", None),
        ("01/Jan/2016:00:00:00 +0000 x", None),
    ],
)
def test_request_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(
        F.date_format(L.request_time(F.col("v")), "yyyy-MM-dd HH:mm:ss")
    ).first()[0]
    assert got == expected
