"""The whole updater as streams: feeds, dictionary and fetch log keep one set of tables current.

The streams share a folder of passes.  Each batch is applied to the tables
as they are when it is committed: a stream whose tables another writer has
replaced meanwhile (a ``refresh_pass`` on the same folder, for example)
applies its batch again to the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vulnforge.plans.refresh import publish_start
from vulnforge.streaming.dictionary import start_dictionary_stream
from vulnforge.streaming.ingest import start_ingest_stream
from vulnforge.streaming.ledger import start_ledger_stream


def start_refresh_streams(spark: SparkSession, feeds: str, dictionaries: str, log: str, root: str, stored: DataFrame, state: DataFrame,
                          feed_schema, dictionary_schema, once: bool = True) -> list[StreamingQuery]:
    """Start all three streams over the folders where their files land, publishing under ``root``.

    ``stored`` and ``state`` are the cves table and the feed ledger before the
    first pass; they are published at once, so every table can be read
    before anything has landed.
    """
    publish_start(spark, root, stored, state)
    return [start_ingest_stream(spark, feeds, root, stored, feed_schema, once=once),
            start_dictionary_stream(spark, dictionaries, root, dictionary_schema, once=once),
            start_ledger_stream(spark, log, root, state, once=once)]
