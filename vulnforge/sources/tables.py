"""Landed tables, one Parquet dataset per table under a common directory.

``feed_snapshots``  landed feed files (url, kind, etag, landing time)
``cve_feed_items``  one row per CVE item of a landed CVE feed file
``cpe_dict_items``  one row per ``cpe-item`` of a landed dictionary file
``stored_cves``     the ``cves`` table of the previous pass
``fetch_log``       one row per fetch attempt of a feed URL
``source_state``    the feed ledger of the previous pass
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

TABLES = (
    "feed_snapshots",
    "cve_feed_items",
    "cpe_dict_items",
    "stored_cves",
    "fetch_log",
    "source_state",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table under ``tables_dir``: ``<name>.parquet`` file or directory."""
    return os.path.join(tables_dir, f"{name}.parquet")


def schema_without(kind: DataType, names: tuple[str, ...]) -> DataType:
    """A type without the fields named, at any depth."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, schema_without(f.dataType, names), f.nullable) for f in kind if f.name not in names])
    if isinstance(kind, ArrayType):
        return ArrayType(schema_without(kind.elementType, names), kind.containsNull)
    return kind


def load_table(spark: SparkSession, tables_dir: str, name: str, without: tuple[str, ...] = ()) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan.

    Fields named in ``without`` are not read, at any depth: Catalyst cannot
    prune the elements of an array that a higher-order function walks.
    """
    table = spark.read.parquet(table_path(tables_dir, name))
    return spark.read.schema(schema_without(table.schema, without)).parquet(table_path(tables_dir, name)) if without else table


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Landed files are often few and unsplittable (one row group), which
    would run the per-item parsing on a handful of tasks.  A large input
    already has enough splits and is returned unchanged, so the extra
    round-robin shuffle only ever applies to small inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
