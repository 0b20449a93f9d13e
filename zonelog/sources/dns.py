"""DNS dump readers.

A dump line holds ';'-separated fields with no quoting. The wide layout puts
a serial number first (serial, name, rtype, rclass, ttl, rdata, then five
trailing fields); the short layout starts with the name. Fields are trimmed
of characters U+0000 to U+0020 and an empty field means a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.functions.names import trim_control
from zonelog.functions.numbers import parse_int64

DNS_RECORD_COLUMNS = ["name", "rtype", "rclass", "ttl", "rdata"]

# 0-based position of the name in each layout; rtype, rclass, ttl and rdata
# follow it in that order.
LAYOUT_NAME_POSITION = {"wide": 1, "short": 0}


def _literal_pattern(sep: str) -> str:
    """Java regex that matches ``sep`` literally."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split at every separator, keep empty fields, trim each field."""
    return F.transform(F.split(line, _literal_pattern(sep), -1), trim_control)


def with_fields(lines: DataFrame, line_col: str = "line", out: str = "fields", sep: str = ";") -> DataFrame:
    """Add the line's trimmed fields as ``out``, split once per line.

    The fields come out of a one-element generator, so filters on them stay
    above it and the optimizer cannot copy the split into every predicate
    that reads a field.
    """
    return lines.select("*", F.explode(F.array(split_fields(F.col(line_col), sep))).alias(out))


def read_delimited(
    lines: DataFrame, sep: str = ";", id_col: str = "line_id", line_col: str = "line"
) -> DataFrame:
    """``id, raw, fields``: each line split on a literal separator and trimmed."""
    return with_fields(lines.select(id_col, line_col), line_col, "fields", sep).select(
        F.col(id_col), F.col(line_col).alias("raw"), "fields"
    )


def _field(fields: Column, pos: int) -> Column:
    """Field at a 0-based position; null when absent or empty."""
    return F.nullif(F.get(fields, pos), F.lit(""))


def parse_dns_lines(
    lines: DataFrame,
    layout: str = "wide",
    id_col: str = "line_id",
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed DNS records from raw dump lines, one row per line.

    Columns: ``id_col``, any ``keep`` columns, name, rtype, rclass, ttl,
    rdata, raw and ``field_count``. ttl is a 64-bit integer or null.
    """
    if layout not in LAYOUT_NAME_POSITION:
        raise ValueError(f"layout must be one of {sorted(LAYOUT_NAME_POSITION)}")
    base = LAYOUT_NAME_POSITION[layout]
    fields = with_fields(
        lines.select(F.col(id_col), *[F.col(k) for k in keep], F.col(line_col).alias("raw")),
        "raw",
        "_f",
    )
    f = F.col("_f")
    return fields.select(
        F.col(id_col),
        *[F.col(k) for k in keep],
        _field(f, base).alias("name"),
        _field(f, base + 1).alias("rtype"),
        _field(f, base + 2).alias("rclass"),
        parse_int64(_field(f, base + 3)).alias("ttl"),
        _field(f, base + 4).alias("rdata"),
        F.col("raw"),
        F.size(f).alias("field_count"),
    )


def wide_line_is_malformed(records: DataFrame) -> Column:
    """A wide line is malformed with fewer than 6 fields or no name and no rtype."""
    return (F.col("field_count") < 6) | (F.col("name").isNull() & F.col("rtype").isNull())


def read_dns_records(spark: SparkSession, path: str, layout: str = "wide") -> DataFrame:
    """Read dump text files into typed records.

    Lines are numbered by their position in the input (file by file), which
    gives ``line_id``; malformed lines are kept so callers can screen them.
    """
    text = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return parse_dns_lines(text, layout=layout)
