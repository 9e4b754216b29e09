"""The feed ledger maintained from the fetch log as a stream.

Log rows may arrive in any order, late and repeated.  Each pass records the
attempts it applied, so neither a repeated row nor a pass over the same log
counts an attempt twice, and the stream itself keeps no state.  Each batch
is folded per URL into a running fold whose parts merge in any order: the
ETag of the greatest qualifying ``seq``, the latest fetch time, the summed
update counts and the type of the greatest ``seq``.  After each batch the
ledger, the stored ledger with the fold applied, is published as a pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vulnforge.plans import publish as pb
from vulnforge.plans.refresh import ledger_tables
from vulnforge.schemas import FETCH_LOG_SCHEMA

NAME = "fetch_log"


def start_ledger_stream(spark: SparkSession, log_dir: str, root: str, state: DataFrame,
                        once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the ledger from fetch-log files landing in ``log_dir``."""
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    attempts = reader.parquet(log_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if pb.batch_committed(spark, root, NAME, batch_id):
            return
        base = pb.latest_pass(spark, root)
        pb.publish(spark, root, *ledger_tables(spark, root, batch, state), base, NAME, batch_id)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        pb.until_committed(lambda: apply(batch, batch_id))

    writer = attempts.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_stream", NAME))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
