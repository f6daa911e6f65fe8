"""Session helpers: a tuned local session and the shared folder for durable state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablescope") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for.

    AQE stays on so shuffle partition counts, skewed joins and broadcast choices are
    re-planned from runtime sizes; timestamps are read without zone shifts.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stream progress and written result tables.

    The cluster names it in ``spark.checkpoint.dir``, and that very folder is returned:
    the subfolder that Spark makes in it for each session would hide earlier progress
    from a restarted job. Only a local session may run without the setting; then a fresh
    folder is made and registered so later calls agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
            "(it holds checkpoints, stream progress and written result tables)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablescope-"))
    return sc.getCheckpointDir().rstrip("/")


def path_join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out
