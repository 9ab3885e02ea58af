"""Session helpers: a configured SparkSession for scripts and tests, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "candlewick") -> SparkSession:
    """A session with the settings the operators assume: UTC session time zone and adaptive execution.

    Adaptive execution matters at scale: it coalesces small shuffle partitions, splits skewed join
    partitions and turns a sort-merge join into a broadcast join only after measuring the small side.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local session
    without one gets a fresh temporary folder, so that tests and scripts run out of the box.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running candlewick jobs")
        configured = tempfile.mkdtemp(prefix="candlewick-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job run writes, inside the shared folder."""
    return f"{shared_dir(spark)}/candlewick/{name}-{uuid.uuid4().hex[:12]}"
