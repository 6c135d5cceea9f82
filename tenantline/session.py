"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew
# handling, Arrow transfer for the few Python steps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tenantline") -> SparkSession:
    """A local session for tests and timing runs (UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the context if needed.

    The folder comes from the context or from ``spark.checkpoint.dir``.  Only a
    local-mode session (tests, a laptop) may fall back to a fresh temporary
    folder; a cluster must name a shared folder, since a machine-local one is
    lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tenantline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for a job's own intermediate table under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.replace("file:", "", 1) if base.startswith("file:") else base, name)


def materialize(df):
    """Write a DataFrame reused by several plans to the checkpoint folder once.

    Used for small derived tables (parsed requests) that several joins read:
    later plans read the written rows instead of re-running the parsing, and
    a lost executor does not force a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
