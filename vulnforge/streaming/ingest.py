"""Continuous ingest of landed CVE feed files.

Files land in a directory (one Parquet file or directory per landed feed
file); a file stream picks them up in landing order.  Every micro-batch is
applied like a pass: its items are upserted into the latest published
``cves`` table, the products of accepted revisions are appended to the
change log, the running change counts and the hourly monitor are updated,
and the reduced range table is refreshed only when the batch accepted a
revision, recomputing just the product keys the batch touched.  All of it is
published as one pass that records the stream and its batch, so a batch retried after a failure is recognised and skipped, and the stream's
checkpoint makes a restart resume with the next unread file.

Lateness is unbounded (a stale revision is ignored however late it comes),
so no watermark applies: the ``cves`` table itself is the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vulnforge.operators import feed_items as fi
from vulnforge.operators import reports as rp
from vulnforge.operators import revisions as rv
from vulnforge.plans import publish as pb
from vulnforge.plans.refresh import Upsert, publish_start
from vulnforge.sources.tables import schema_without

NAME = "cve_feeds"
# Parts of a feed item that neither the tables nor the monitor need: most of its size.
UNUSED = ("description", "children")


def _add_counts(previous: DataFrame | None, delta: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    if previous is None:
        return delta
    p = previous.select(*keys, *[F.col(c).alias(f"p_{c}") for c in counts])
    j = p.join(delta, keys, "full_outer")
    return j.select(*keys, *[(F.coalesce(F.col(f"p_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                             for c in counts])


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, stored: DataFrame,
                snapshots: DataFrame | None) -> bool:
    """Apply one micro-batch of feed items and publish it as a pass; False if it was published before."""
    if pb.batch_committed(spark, root, NAME, batch_id):
        return False
    base = pb.latest_pass(spark, root)
    with Upsert(spark, root, batch, stored) as upsert:
        log = rv.product_changes(upsert.revisions)
        counts = log.groupBy("cpe_vendor", "cpe_product").agg(F.count(F.lit(1)).alias("changes"))
        replace = {"change_counts": _add_counts(pb.read_table(spark, root, "change_counts"), counts,
                                                ["cpe_vendor", "cpe_product"], ["changes"])}
        if snapshots is not None:
            outcomes = rp.item_outcomes(fi.judged_items(batch), rv.accepted_revisions(upsert.revisions))
            hourly = rp.hourly_outcomes(outcomes, snapshots)
            replace["hourly_monitor"] = _add_counts(pb.read_table(spark, root, "hourly_monitor"), hourly,
                                                    ["window_start"], ["items", "accepted", "rejected"])
        pb.publish(spark, root, replace, {"cpe_updates": log}, base, NAME, batch_id, upsert.changed_tables())
        return True


def start_ingest_stream(spark: SparkSession, landing_dir: str, root: str, stored: DataFrame, item_schema,
                        snapshots: DataFrame | None = None, once: bool = True,
                        files_per_batch: int | None = None, interval: str = "10 minutes") -> StreamingQuery:
    """Start the ingest stream over ``landing_dir``, publishing passes under ``root``.

    ``once`` processes every landed file and stops (``availableNow``);
    otherwise the stream polls every ``interval``.  ``stored`` is the cves
    table before the first pass, in the stored JSON form.
    """
    # A batch is read more than once and always with all of its columns, so it has only those that are used.
    reader = spark.readStream.schema(schema_without(item_schema, UNUSED))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # One task reads a row group, often a whole file; its items are dealt to all tasks before they are parsed.
    items = reader.parquet(landing_dir).repartition(*fi.ITEM_ID)
    publish_start(spark, root, stored)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        pb.until_committed(lambda: apply_batch(spark, batch, batch_id, root, stored, snapshots))

    writer = items.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_stream", NAME))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()
