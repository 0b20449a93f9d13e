"""Loading the stored tables a job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
