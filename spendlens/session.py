"""Spark session defaults and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (timestamps are stored in
# UTC and month boundaries are UTC midnights), adaptive execution for runtime
# re-planning of joins and partition sizes, and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Suggested additions for runs over very large inputs (hundreds of terabytes on
# hundreds of executors): large input splits, a high initial shuffle width that
# adaptive execution coalesces, and partition sizes that fit executor memory.
LARGE_SCALE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "spendlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist state or cut lineage write below this folder, so every
    executor can see it.  When the setting is absent on a local master (unit
    tests, a laptop) a private temporary folder is created and registered;
    on a cluster an absent setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="spendlens-")
        spark.sparkContext.setCheckpointDir(path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), "spendlens", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables (the feature matrix) that several
    actions and model fits read; a lost executor re-reads the checkpoint
    instead of recomputing the fact-table aggregation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
