"""An append-only archive of typed rows, written in numbered batches.

Each batch is one Spark write into ``<root>/batch=<n>``; a batch counts only
once its ``_SUCCESS`` marker exists, so a run stopped halfway leaves nothing
that readers see. The next run reuses that batch number and overwrites the
partial folder. Readers list committed batches and read only those.

An index beside the batches holds the distinct values of a column in each
batch, so a job that looks for a few values opens only the batches that have
one. It is brought up to date before it is read, so a run that stops after
writing a batch leaves nothing to mend.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _pattern(column: str) -> re.Pattern:
    return re.compile(rf"^{re.escape(column)}=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_batches(
    spark: SparkSession, root: str, column: str = "batch", after: int = -1
) -> list[int]:
    """Numbers above ``after`` of the ``<column>=<n>`` folders that finished writing."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    pattern = _pattern(column)
    out = []
    for status in fs.listStatus(path):
        m = pattern.match(status.getPath().getName())
        if m and int(m.group(1)) > after and status.isDirectory():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
    return sorted(out)


def read_archive(
    spark: SparkSession,
    root: str,
    schema: StructType | str | None = None,
    column: str = "batch",
    batches: list[int] | None = None,
) -> DataFrame | None:
    """Committed batches as one DataFrame (with a ``column`` column), or None.

    ``batches`` names the committed batches to read; without it, all are read.
    """
    if batches is None:
        batches = committed_batches(spark, root, column)
    if not batches:
        return None
    paths = [f"{root.rstrip('/')}/{column}={b}" for b in batches]
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def append_batch(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the next batch under ``root`` and return its number."""
    spark = df.sparkSession
    done = committed_batches(spark, root)
    n = (done[-1] + 1) if done else 0
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root.rstrip('/')}/batch={n}")
    return n


def _index_missing(spark: SparkSession, root: str, index: str, schema: StructType) -> None:
    """Store the distinct values of each committed batch that has none stored yet."""
    indexed = set(committed_batches(spark, index))
    for n in committed_batches(spark, root):
        if n not in indexed:
            held = read_archive(spark, root, schema, batches=[n]).select(*schema.names).distinct()
            held.write.mode("overwrite").parquet(f"{index}/batch={n}")


def batches_holding(spark: SparkSession, root: str, values: DataFrame) -> list[int]:
    """Committed batches with at least one of ``values``, a DataFrame of one column.

    Only the index is read, and the column itself in batches written since the
    last call. A null value finds the batches with a null there.
    """
    (name,) = values.columns
    index = f"{root.rstrip('/')}/_{name}_index"
    _index_missing(spark, root, index, values.schema)
    held = read_archive(spark, index, values.schema)
    if held is None:
        return []
    wanted = values.distinct().select(F.col(name).alias("wanted"))
    found = held.join(wanted, F.col(name).eqNullSafe(F.col("wanted")), "left_semi")
    return sorted(r.batch for r in found.select("batch").distinct().collect())
