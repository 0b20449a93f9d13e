"""Strict integer parsing for text fields.

Spark's cast trims whitespace and ANSI mode throws on bad input, so the text
is first checked against a digit pattern and then converted with try_cast,
which turns an overflow into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _parse(c: Column, sql_type: str) -> Column:
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast(sql_type))


def parse_int32(c: Column) -> Column:
    """Optional sign and ASCII digits as a 32-bit integer; null otherwise."""
    return _parse(c, "int")


def parse_int64(c: Column) -> Column:
    """Optional sign and ASCII digits as a 64-bit integer; null otherwise."""
    return _parse(c, "bigint")
