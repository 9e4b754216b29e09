"""Streams equal the batch jobs whatever the batch boundaries and across restarts; passes are atomic."""

import json
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from vulnforge import jobs
from vulnforge.operators.ranges import expand_matches, vulnerable_ranges
from vulnforge.operators.revisions import cves_from_stored, merged_cves, revision_table
from vulnforge.streaming import ingest
from vulnforge.streaming.ingest import start_ingest_stream

FOLDER = "sf0.001"


def _land(df, landing, ranges):
    """Write each snapshot range as one file, in order."""
    for i, (lo, hi) in enumerate(ranges):
        df.filter((F.col("snapshot_id") >= lo) & (F.col("snapshot_id") <= hi)).coalesce(1).write.parquet(
            os.path.join(landing, f"chunk-{i:04d}"))


def _splits(df, n):
    ids = sorted(r[0] for r in df.select("snapshot_id").distinct().collect())
    size = -(-len(ids) // n)
    return [(ids[i], ids[min(i + size, len(ids)) - 1]) for i in range(0, len(ids), size)]


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_deals_the_items_of_one_file_to_many_tasks(spark, monkeypatch):
    items = spark.read.parquet(tables(FOLDER) + "/cve_feed_items.parquet")
    landing, root, batches = tempfile.mkdtemp(), tempfile.mkdtemp(), []
    items.coalesce(1).write.parquet(landing + "/a")

    def look(spark, batch, *_):
        batches.append(([r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect()], batch.schema.simpleString()))

    monkeypatch.setattr(ingest, "apply_batch", look)
    # Spark puts less than this into one task.
    small = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(small, "1k")
    try:
        start_ingest_stream(spark, landing + "/*", root, spark.read.parquet(tables(FOLDER) + "/stored_cves.parquet"), items.schema).awaitTermination()
    finally:
        spark.conf.unset(small)
    (sizes, columns), = batches
    assert sum(sizes) == items.count() and max(sizes) < sum(sizes) / 2
    # Texts that no table needs are not read.
    assert "description" in items.schema.simpleString() and "description" not in columns


def test_command_line_job(spark):
    from vulnforge.__main__ import main

    out = tempfile.mkdtemp() + "/ranges"
    main(["job", "vulnerable_cpes_from_stored", "--tables", tables(FOLDER), "--out", out])
    assert spark.read.parquet(out).count() == jobs.vulnerable_cpes_from_stored(spark, tables(FOLDER)).count()
