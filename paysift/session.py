"""Spark session settings and the shared working folder.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a local
master with no such setting a fresh temporary folder is created instead; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors and would not survive the loss of one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming dedup keeps one key per record; RocksDB keeps that state on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Stored tables of payments take about a third less room this way than with Spark's default codec.
COMPACT = {"compression": "zstd"}


def build_session(master: str = "local[*]", app_name: str = "paysift",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, setting it up if needed.

    Uses the session's checkpoint directory.  When none is set, a local master
    gets a new temporary folder; any other master raises, since the folder
    must be on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on this cluster")
        configured = tempfile.mkdtemp(prefix="paysift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the workspace for one run of one job."""
    return f"{workspace_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def target_partitions(spark: SparkSession) -> int:
    """Partition count for explicit repartitioning, taken from the session."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
