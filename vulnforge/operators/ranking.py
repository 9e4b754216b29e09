"""Dense ranks over a whole table without funnelling it into one task.

A window ordered over the whole table runs in a single partition.  Instead
the distinct keys are range-partitioned (sampled boundaries, so partitions
hold consecutive key ranges), numbered inside each partition, and each
partition's offset comes from the per-partition counts: one small row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnforge.operators.joins import materialize


def dense_rank_by(df: DataFrame, key: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with the 1-based dense rank of ``key`` (ascending, NULLs excluded)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    ranged = keys.repartitionByRange(n, key).select(key, F.spark_partition_id().alias("pid"))
    local = materialize(ranged.select(
        key, "pid", F.row_number().over(Window.partitionBy("pid").orderBy(key)).alias("local")))
    counts = local.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition: a table of at most ``n`` rows, ordered in one task.
    offsets = counts.select("pid", (F.sum("n").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1))).alias("off"))
    ranks = local.join(F.broadcast(offsets), "pid").select(key, (F.coalesce("off", F.lit(0)) + F.col("local")).alias(rank_col))
    return df.join(ranks, key, "left")
