"""Spark session settings the jobs are tuned for, and the shared work folder.

Jobs only use the DataFrame API, so any session works; these settings make
the plans the jobs expect likely: adaptive execution with skew-join
splitting and partition coalescing, UTC session time, and the RocksDB state
store, which keeps large streaming state (such as every delivered line key
of the log archive) on local disk instead of the executor heap.

For very large inputs, also set ``spark.sql.shuffle.partitions`` high
enough that each shuffle partition stays near the advisory size (adaptive
execution merges partitions that come out small, never splits big ones
except for skewed joins).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Merge shuffle partitions up to the advisory size rather than keeping
    # one per core; on a cluster this avoids many tiny tasks after filters.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "zonelog", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder for job state under the cluster's shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir`` setting (or
    the context's checkpoint folder), which on a cluster names shared storage
    every executor can reach. Raises when neither is set.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not base:
        ckpt = sc.getCheckpointDir()
        if ckpt:
            base = os.path.dirname(ckpt.rstrip("/"))
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep their state there"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/") + "/zonelog/" + purpose


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by applying ``spark.checkpoint.dir``."""
    work_dir(spark, "checkpoints")
