"""Expressions over DNS names, addresses and URLs.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 octet: 0 to 255 in decimal, without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"

_HEX_GROUP = r"[0-9A-Fa-f]{1,4}"
_HEX_RUN = rf"{_HEX_GROUP}(?::{_HEX_GROUP})*"
# Eight groups, or at most seven around a single '::'. The group limit of the
# compressed form is checked separately by counting groups.
IPV6_FULL_PATTERN = rf"^{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}\z"
IPV6_COMPRESSED_PATTERN = rf"^(?:{_HEX_RUN})?::(?:{_HEX_RUN})?\z"
IPV4_ANCHORED = rf"^{IPV4_PATTERN}\z"
# An IPv6 address may end in an IPv4 literal, which stands for two groups.
IPV4_TAIL = rf":{IPV4_PATTERN}\z"

# Characters removed by field trimming: U+0000 to U+0020, as Java's trim().
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_control(c: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends of a string."""
    return F.trim(c, F.lit(CONTROL_CHARS))


def domain_level(c: Column) -> Column:
    """Number of dot-separated labels in a name.

    An empty string has depth 1. Otherwise trailing dots are removed; what is
    left has depth 0 when empty, else the number of labels, counting empty
    leading or inner labels ('a..b' is 3, '.a' is 2). Null stays null.
    """
    stripped = F.rtrim(c, F.lit("."))
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, r"\.", -1)))
        .cast("int")
    )


def is_ip_literal(c: Column) -> Column:
    """True when the string is exactly an IPv4 or IPv6 address literal.

    IPv4 is four decimal octets 0 to 255 without leading zeros. IPv6 is eight
    groups of 1 to 4 hex digits, or at most seven around one '::', where the
    last two groups may be written as an IPv4 literal. Brackets, ports,
    prefix lengths, zone suffixes, whitespace and a trailing dot all fail.
    Null gives null.
    """
    v6 = F.regexp_replace(c, IPV4_TAIL, ":0:0")
    compressed_ok = v6.rlike(IPV6_COMPRESSED_PATTERN) & (
        F.regexp_count(v6, F.lit("[0-9A-Fa-f]+")) <= 7
    )
    return (
        c.rlike(IPV4_ANCHORED)
        | (c.contains(":") & (v6.rlike(IPV6_FULL_PATTERN) | compressed_ok))
    )


def address_kind(c: Column) -> Column:
    """'IP' for an address literal, 'URL' for any other text, null for null."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        is_ip_literal(c), F.lit("IP")
    ).otherwise(F.lit("URL"))


def is_ip_written_as_name(c: Column) -> Column:
    """True when the value is an IP literal followed by exactly one dot."""
    return c.endswith(".") & is_ip_literal(F.substring(c, F.lit(1), F.length(c) - 1))


def url_host(c: Column) -> Column:
    """Lower-cased host of a URL.

    The host is the text after the first '://' up to the next '/', '?', '#',
    ':' or the end. Null when there is no '://' or the host is empty.
    """
    start = F.instr(c, "://")
    tail = F.substr(c, start + F.lit(3))
    host = F.lower(F.regexp_extract(tail, r"^([^/?#:]*)", 1))
    return F.when((start > 0) & (host != ""), host)
