"""Access log reader: raw lines to typed request records.

Every line gets an ``outcome``: 'ok', 'no_match' (the line does not fit the
grammar) or 'bad_request' (the request has no URI). Only 'ok' lines become
records. Values keep their spelling; numbers that cannot be read become -1
and times that cannot be read become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.functions import logline as L

ACCESS_RECORD_COLUMNS = [
    "ip",
    "username",
    "ts",
    "method",
    "uri",
    "status",
    "size",
    "referer",
    "user_agent",
]


def with_log_groups(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_groups``, the line's grammar groups, computed once per line.

    The groups come out of a one-element generator. The optimizer neither
    copies a generator's output into the expressions above it nor pushes
    filters on that output below it, so the pattern runs once per line
    however many fields and filters use the groups.
    """
    return lines.select("*", F.explode(F.array(L.log_groups(F.col(line_col)))).alias("_groups"))


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``outcome``, ``time_text``, ``request`` and the typed fields.

    The line is matched against the grammar once; every field is then cut
    from the matched groups. Typed fields are filled for lines that match
    and are null for the rest. Other input columns are kept.
    """
    with_groups = with_log_groups(lines, line_col)
    g = F.col("_groups")
    request = L.group_at(g, 5)
    size = F.when(L.group_at(g, 7) != "", L.response_size(L.group_at(g, 8))).otherwise(
        F.lit(-1).cast("bigint")
    )
    parsed = with_groups.select(
        "*",
        L.outcome_of(g).alias("outcome"),
        L.group_at(g, 1).alias("ip"),
        L.group_at(g, 3).alias("username"),
        L.group_at(g, 4).alias("time_text"),
        request.alias("request"),
        L.request_method(request).alias("method"),
        L.request_uri(request).alias("uri"),
        F.when(L.groups_matched(g), L.status_code(L.group_at(g, 6))).alias("status"),
        F.when(L.groups_matched(g), size).alias("size"),
        L.optional_group_at(g, 9, 10).alias("referer"),
        L.optional_group_at(g, 11, 12).alias("user_agent"),
    )
    return parsed.withColumn("ts", L.request_time(F.col("time_text"))).drop("_groups")


def typed_access_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 'ok' rows of ``parse_access_lines`` as typed records."""
    return parsed.filter(F.col("outcome") == L.OUTCOME_OK).select(
        *keep, *ACCESS_RECORD_COLUMNS
    )


def fail_on_bad_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Raise an error naming the first bad line any task meets.

    The check sits in a filter so that the optimizer cannot prune it even
    when no output column depends on it.
    """
    bad = F.col("outcome") != L.OUTCOME_OK
    return parsed.filter(
        F.when(
            bad,
            F.raise_error(
                F.concat(F.lit("unparseable access log line ("), F.col("outcome"),
                         F.lit("): "), F.col(line_col))
            ),
        ).otherwise(F.lit(True))
    )


def read_access_log(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read access log text files into typed records.

    ``on_error="fail"`` stops the job at the first bad line; ``"drop"`` skips
    bad lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = parse_access_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    if on_error == "fail":
        parsed = fail_on_bad_lines(parsed)
    return typed_access_records(parsed)
