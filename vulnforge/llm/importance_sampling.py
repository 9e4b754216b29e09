"""Draw the documents that look most like a target corpus, with noise that keeps the draw varied.

Features are all runs of 1 to ``LONGEST_RUN`` words, counted in ``BUCKETS``
buckets by checksum.  A bucket gains what its share in the target exceeds
its share in the documents, as a logarithm in thousandths.  A document's
weight is the mean gain of its features; with Gumbel noise drawn from its id
added, the highest scores are a sample without replacement in proportion to
the likelihood ratio.

Every text becomes words with single spaces between them.  A pattern for the
longest run is then matched from every word on, overlaps included.  A run's
features are its first word and each longer beginning, as they stand in the
text, so one checksum is carried on from word to word.

Words are runs of letters and digits, A-Z in lower case, and of characters
beyond ASCII.  A missing text has none.  A document without features weighs
0.  Rows that repeat a doc_id are documents of their own and share their
noise.  An empty table gives an empty result, an empty target equal shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.texts import arrow_fields, map_batches, read_table
from vulnforge.operators.ranking import dense_rank_by
from vulnforge.session import scratch_folder

LONGEST_RUN = 2
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT_DRAWN = 25
SEED = 7
FEATURES = "task int, place bigint, doc_id bigint, n_words bigint, n_features bigint, buckets binary"
_TO_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_RUN = regex.compile(rb"(?<=^| )([^ ]++)" + rb"( [^ ]++)?+" * (LONGEST_RUN - 1))


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of every feature."""
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split())
    found = []
    for run in _RUN.finditer(words, overlapped=True):
        checksum = 0
        for word in run.groups():
            if word is None:
                break
            checksum = crc32(word, checksum)
            found.append(checksum)
    return words.count(b" ") + bool(words), (np.array(found, np.uint32) % BUCKETS).astype("<u2")


def write_features(docs: DataFrame, path: str) -> DataFrame:
    """Write the features of every document of (doc_id, text) to ``path`` once, as both passes below read them."""
    fields = arrow_fields(FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            found = [feature_buckets(t) for t in batch.column(1).to_pylist()]
            n = len(found)
            columns = [[task] * n, range(place, place + n), batch.column(0), [words for words, _ in found],
                       [len(b) for _, b in found], [b.tobytes() for _, b in found]]
            place += n
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)],
                                             names=[f.name for f in fields])

    picked = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    map_batches(picked, run, FEATURES).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(FEATURES).parquet(path)


def bucket_counts(features: DataFrame) -> DataFrame:
    """bucket, n: the features in every bucket; each task adds its own up first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    counts = map_batches(features.select("buckets"), run, "bucket int, n bigint")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def _dense(counts: DataFrame) -> np.ndarray:
    """All buckets as one array: ``BUCKETS`` numbers, whatever the size of the corpus."""
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, from the counts of both corpora."""
    more = (target + 1.0) * (documents.sum() + BUCKETS)
    less = (documents + 1.0) * (target.sum() + BUCKETS)
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def document_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the buckets of every document by ``weight``, the mean gain of its features, rounded down."""
    kept = [c for c in features.columns if c != "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b, "<u2") for b in batch.column(0).to_pylist()]
            weights = [int(gains[b].sum()) // max(len(b), 1) for b in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(weights, pa.int64())], names=[*kept, "weight"])

    schema = ", ".join(f"{c} {features.schema[c].dataType.simpleString()}" for c in kept)
    return map_batches(features.select("buckets", *kept), run, f"{schema}, weight bigint")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(F.lit(-1000) * F.log(-F.log(share)))


def rank_documents(docs: DataFrame, target: DataFrame, seed: int = SEED, percent: int = PERCENT_DRAWN,
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """Weight, score and, for the documents drawn, rank of every document of (doc_id, text).

    ``percent`` of the documents with at least ``least_words`` words are
    drawn, those with the highest scores; of equal ones the smaller doc_id.
    """
    features = write_features(docs, scratch_folder(docs.sparkSession, "features"))
    wanted = write_features(target.select(F.lit(0).alias("doc_id"), target["text"]), scratch_folder(docs.sparkSession, "target-features"))
    weighed = document_weights(features, bucket_gains(_dense(bucket_counts(features)), _dense(bucket_counts(wanted))))
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    order = F.struct((-F.col("score")).alias("less"), "doc_id", "task", "place")
    ranked = dense_rank_by(scored.withColumn("turn", F.when(F.col("n_words") >= least_words, order)), "turn")
    drawn = features.filter(F.col("n_words") >= least_words).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint")
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the documents that look most like the benchmark texts."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
