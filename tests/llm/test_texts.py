"""How texts reach Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from vulnforge.llm.texts import map_batches


def test_workers_get_long_texts_in_small_batches(documents):
    """A worker keeps the memory that its largest batch took."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    docs = documents([(k, "x") for k in range(400)]).coalesce(1).select(F.repeat("text", F.lit(100_000)).alias("text"))
    found = [r[0] for r in map_batches(docs, sizes, "size bigint").collect()]
    assert sum(found) >= 40_000_000
    assert max(found) < 5 << 20
