"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "daypulse", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write staging tables and stream state to.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, which is then recorded
    as its checkpoint directory.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jvm_dir.isDefined():
            configured = jvm_dir.get()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="daypulse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
