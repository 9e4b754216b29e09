"""Joins against a side whose size is only known at run time.

A side derived from data (one row per product key, per URL, ...) grows with
the data, so it is broadcast only after it has been materialised and its
row count checked.  Beyond the limit the join is a shuffle join; adaptive
execution then splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and bytes a materialised side may have and still be broadcast.
# Override per session with ``vulnforge.broadcast.maxRows`` and
# ``vulnforge.broadcast.maxBytes``.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_ROWS_CONF = "vulnforge.broadcast.maxRows"
BROADCAST_BYTES_CONF = "vulnforge.broadcast.maxBytes"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _setting(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def broadcast_limit(df: DataFrame) -> int:
    return _setting(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)


def ensure_checkpoint_dir(spark) -> None:
    """Use the shared folder the session names in ``spark.checkpoint.dir`` for checkpoints."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(configured)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint directory, cutting its lineage.

    The checkpoint directory is the shared folder the cluster names in
    ``spark.checkpoint.dir``; executors lost later do not lose the result.
    Its shuffle files are deleted at once, so a job of many steps needs disk
    for its largest step and not for all of them together.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads the setting when a DataFrame is made, so the one given keeps its own shuffle files.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def checked_side(small: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise ``small`` and say whether it is small enough to broadcast.

    Both its row count and its size (the JSON text of its rows, a close
    upper estimate of the broadcast relation) are measured on the
    materialised rows in one aggregate.
    """
    done = materialize(small)
    size = F.length(F.to_json(F.struct(*[F.col(c) for c in done.columns])))
    rows, nbytes = done.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    fits = rows <= broadcast_limit(done) and nbytes <= _setting(done, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES)
    return done, fits


def null_safe_on(left: DataFrame, right: DataFrame, keys: tuple[str, ...] | list[str]) -> Column:
    """Equi-join condition on ``keys`` where NULL equals NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
