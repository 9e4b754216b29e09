"""Session helpers: a Spark session for command-line runs and shared scratch folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from vulnforge.operators.joins import ensure_checkpoint_dir


def build_session(master: str | None = None, app_name: str = "vulnforge") -> SparkSession:
    """A session with adaptive execution, UTC times and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, inside the shared folder the session names in ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
