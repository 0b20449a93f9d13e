"""Writers for job results.

Text reports are written with Spark's text writer, which neither quotes nor
escapes, so a value is written exactly as it is. Every writer replaces its
output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text_of(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_counts(df: DataFrame, path: str, key: str, value: str, order: bool = True) -> None:
    """Write ``key<TAB>value`` lines, unquoted; ascending by key when ``order``."""
    out = df.orderBy(key) if order else df
    out.select(F.concat_ws("\t", _text_of(key), _text_of(value)).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_records(
    df: DataFrame, path: str, cols: Sequence[str], sep: str = ";", order_by: Sequence[str] = ()
) -> None:
    """Write one line per row: ``cols`` joined by ``sep``, null as empty text."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.concat_ws(sep, *[_text_of(c) for c in cols]).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_lines(df: DataFrame, path: str, col: str, order_by: Sequence[str] = ()) -> None:
    """Write one column as text lines."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a typed Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


ACCESS_ARCHIVE_SCHEMA = (
    "ip string, username string, ts timestamp, method string, uri string, "
    "status int, size bigint, referer string, user_agent string"
)


def archive_access_log(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store typed access records so they reload without parsing the lines again."""
    records.write.mode(mode).parquet(path)


def read_access_archive(spark, path: str) -> DataFrame:
    """Read records stored by ``archive_access_log`` with their typed schema."""
    return spark.read.schema(ACCESS_ARCHIVE_SCHEMA).parquet(path)
