"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (coalescing
# small shuffles and splitting skewed join partitions at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A task writes that many partitions of a table side by side; it sorts its rows only for more.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
    # Parse each JSON payload once per row: without this, every field read from
    # ``from_json(...)`` becomes its own parse of the whole document.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session someone else created."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.sql.sources.partitionOverwriteMode":
            continue
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, for lineage cuts and stored tables.

    It is ``spark.checkpoint.dir``, or else the context's checkpoint folder. Only a
    local session may have neither: it gets a fresh temporary folder, since its
    executors run on this machine. Any other master must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    if not context.getCheckpointDir():
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one job run inside the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
