"""``cpe_dictionary`` kept current as dictionary files land.

Rows of the newest file seen so far make up the dictionary: a newer file
replaces it and its quarantine, further parts of the same file add to them,
older files change nothing.  The range table is never touched: dictionary
changes do not trigger its rebuild.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vulnforge.operators import dictionary as dc
from vulnforge.plans import publish as pb
from vulnforge.plans.refresh import publish_start

NAME = "dictionary"


def start_dictionary_stream(spark: SparkSession, landing_dir: str, root: str, item_schema,
                            once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(item_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    items = reader.parquet(landing_dir)
    publish_start(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if pb.batch_committed(spark, root, NAME, batch_id):
            return
        base = pb.latest_pass(spark, root)
        newest = batch.agg(F.max("snapshot_id")).first()[0]
        published = pb.read_table(spark, root, "dictionary_source")
        current = published.first()[0] if published is not None else None
        if newest is None or (current is not None and newest < current):
            return
        rows = batch.filter(F.col("snapshot_id") == F.lit(newest))
        tables = {"cpe_dictionary": dc.build_dictionary(rows), "dictionary_quarantine": dc.dictionary_rejects(rows)}
        if newest == current:
            tables = {name: pb.read_table(spark, root, name).unionByName(part).distinct() for name, part in tables.items()}
        tables["dictionary_source"] = spark.createDataFrame([(newest,)], "snapshot_id bigint")
        pb.publish(spark, root, tables, None, base, NAME, batch_id)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        pb.until_committed(lambda: apply(batch, batch_id))

    writer = items.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_stream", NAME))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 hour")
    return writer.start()
