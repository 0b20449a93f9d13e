"""Streaming sources over stored tables.

A table folder (or a single Parquet file) is read as an append-only stream
of files; each new file that lands is picked up once, and the query's
checkpoint records which files were done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the schema of the stored table.

    ``path`` may be a folder of files or one file; a single file is read
    through its folder with a file-name filter, since a stream source needs a
    folder to watch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
