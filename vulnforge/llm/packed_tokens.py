"""Write documents as token ids in the fewest bits that hold the vocabulary, and read them back.

File format: a Parquet dataset, so that it can live in any store that Spark
writes to, with one row per block.  A block holds the ids of consecutive
whole documents, each ``width`` bits wide, least significant bit first,
without gaps, in ``packed``; the id at position i of a block starts at bit
i * width.  ``shard`` and ``first_token`` place the block in the id stream,
``doc_ids`` and ``doc_lengths`` index its documents.  Shards are in ascending
doc_id order, as are the documents in them.

A document is its text's ids plus the end id; a missing or empty text is the
end id alone.  Rows that repeat a doc_id are documents of their own, next to
each other.  An empty table gives an empty dataset.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnforge.llm.texts import arrow_fields, map_batches, read_table
from vulnforge.llm.token_cache import TokenCache, byte_level_parts, slices
from vulnforge.session import scratch_folder

BLOCK_TOKENS = 1 << 16
END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
BLOCKS = ("shard int, first_token bigint, n_tokens int, width int, packed binary, doc_ids array<bigint>, "
          "doc_lengths array<int>")


def pack(ids: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first``; only the bytes that hold them are read."""
    start, skip = divmod(first * width, 8)
    raw = np.frombuffer(packed, np.uint8, count=(skip + count * width + 7) // 8, offset=start)
    bits = np.unpackbits(raw, bitorder="little")[skip : skip + count * width].reshape(count, width)
    out = np.zeros((count, 32), np.uint8)
    out[:, :width] = bits
    return np.packbits(out, axis=1, bitorder="little").view("<u4").reshape(count)


@cache
def token_cache(tokenizer_file: str) -> tuple[TokenCache, int]:
    """One cache per worker process, kept from task to task until ids are read, and the size of its vocabulary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return TokenCache(byte_level_parts(tokenizer)), tokenizer.get_vocab_size()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every document of (doc_id, text) to ``path``."""
    fields = arrow_fields(BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokens, vocabulary), shard = token_cache(tokenizer_file), TaskContext.get().partitionId()
        width = max(vocabulary - 1, end_id).bit_length()
        first, ids, doc_ids, held = 0, [], [], 0

        def encoded(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            found, counts = tokens.encode(part.column(1).fill_null(""))
            ends = np.cumsum(counts)
            with_ends = np.insert(found, ends, end_id)
            return zip(part.column(0).to_pylist(), np.split(with_ends, ends[:-1] + np.arange(1, len(ends))), strict=True)

        def block() -> pa.RecordBatch:
            row = (shard, first, held, width, pack(np.concatenate(ids), width), doc_ids, [len(x) for x in ids])
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, fields, strict=True)],
                                              names=[f.name for f in fields])

        for doc_id, found in (row for batch in batches for part in slices(batch, 1) for row in encoded(part)):
            ids.append(found)
            doc_ids.append(doc_id)
            held += len(found)
            if held >= BLOCK_TOKENS:
                yield block()
                first, ids, doc_ids, held = first + held, [], [], 0
        if ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, run, BLOCKS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ``ids`` (little-endian 32-bit) per document."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row per written partition, so a single task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    columns = "shard int, doc_id bigint, place bigint, n_tokens bigint, ids binary"
    fields = arrow_fields(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers outlive a job, and whatever runs in them next needs the memory.
        token_cache.cache_clear()
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_tokens"]).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                n = len(ends)
                cut = [x.tobytes() for x in np.split(ids, ends[:-1])]
                made = ([row["shard"]] * n, row["doc_ids"], row["first_token"] + ends - row["doc_lengths"], row["doc_lengths"], cut)
                yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(made, fields, strict=True)],
                                                 names=[f.name for f in fields])

    documents = map_batches(blocks, run, columns)
    return documents.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' ids to a new shared folder, read them back and digest them."""
    spark = docs.sparkSession
    path = scratch_folder(spark, "packed-tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the packed files."""
    return token_digests(read_table(spark, tables_dir, "documents"))
