"""Align the tokens of two tokenizers over the same texts and count which ids meet.

Both tokenizers cut a text, with a space before it, into tokens that end at
certain bytes.  Places where tokens of both end cut the text into *groups*,
and the two tokens that end there are a *link*.  How often two ids are linked
in the whole corpus tells how well one stands for the other, for example to
carry embeddings over to a new vocabulary.

Shared ends are found by skipping along a diagonal: at the current shift
between both lists of ends, stretches of growing length are compared at once
and jumped while they are equal; where they differ, the shorter side advances
token by token to the next shared end, which sets the new shift.

Linked tokens end at the same byte, so the shorter one is the end of the
longer one.  The table of linked id pairs is therefore limited by the two
vocabularies, however large the corpus is.

A text that is missing or empty, or that a tokenizer does not give back byte
for byte, has no tokens: its counts are 0 and its groups are ''.  Rows that
repeat a doc_id are documents of their own.  An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.texts import arrow_fields, map_batches, read_table
from vulnforge.llm.token_cache import TokenCache, byte_level_parts, gather, piece_parts, slices
from vulnforge.operators.joins import checked_side
from vulnforge.session import scratch_folder

# A worker keeps two caches, and aligning takes about 100 times the bytes of the texts at hand.
KEPT_BYTES = 96 << 20
ALIGNED_TOGETHER = 2 << 20
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
ALIGNED = ("task int, place bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, links array<bigint>")


@dataclass
class Vocabulary:
    """A tokenizer's ids of texts, the bytes of its tokens, and its ids as they stand in a list of groups."""

    cache: TokenCache
    token_bytes: pa.Array
    token_sizes: np.ndarray
    listed: pa.Array  # every id with a comma after it, then every id with what follows the last one of a group

    @classmethod
    def of(cls, cache: TokenCache, token_bytes: list[bytes], group_end: str) -> Vocabulary:
        listed = [f"{i}{after}" for after in (",", group_end) for i in range(len(token_bytes))]
        return cls(cache, pa.array(token_bytes, pa.large_binary()), np.array(list(map(len, token_bytes))),
                   pa.array(listed, pa.large_string()))


@cache
def byte_level_vocabulary(path: str) -> Vocabulary:
    """One per worker process.  Strings of special tokens inside texts are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters spell their own byte, characters from U+0100 on the other bytes in order.
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    tokens = [bytes(map(byte_of.get, tokenizer.id_to_token(i))) for i in range(tokenizer.get_vocab_size())]
    return Vocabulary.of(TokenCache(byte_level_parts(tokenizer), KEPT_BYTES), tokens, "|")


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """One per worker process."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    tokens = [bytes.fromhex(p[3:5]) if is_byte else p.replace("\u2581", " ").encode() for p, is_byte in pieces]
    return Vocabulary.of(TokenCache(piece_parts(model), KEPT_BYTES), tokens, ";")


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All positions i, j with a[i] == b[j], for two rising lists with the same last element."""
    starts_a, starts_b, lengths = [], [], []
    i = j = 0
    n = len(a)
    while i < n:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        # From here on both lists agree at this shift: double the stretch while it does, then halve the last step.
        run, step = 1, 1
        while a[i + run : i + run + step] == b[j + run : j + run + step] and i + run < n:
            run += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i + run : i + run + step] == b[j + run : j + run + step]:
                run += step
        run = min(run, n - i)
        starts_a.append(i)
        starts_b.append(j)
        lengths.append(run)
        i += run
        j += run
    runs = np.array(lengths, np.int64)
    return gather(np.array(starts_a, np.int64), runs), gather(np.array(starts_b, np.int64), runs)


def _same_bytes(texts: pa.Array, sides: list[tuple[Vocabulary, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which texts both tokenizers give back, a space before each."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()), space)
    sizes = pc.binary_length(spaced).to_numpy()
    good = sizes > 1
    for side, ids, counts in sides:
        ends = np.cumsum(counts)
        total = np.concatenate(([0], np.cumsum(side.token_sizes[ids])))
        good &= total[ends] - total[ends - counts] == sizes
    want = _bytes_of(spaced.filter(pa.array(good)))
    text_ends = np.cumsum(sizes[good])
    numbers = np.flatnonzero(good)
    for side, ids, counts in sides:
        got = _bytes_of(side.token_bytes.take(pa.array(ids[np.repeat(good, counts)])))
        good[numbers[np.searchsorted(text_ends, np.flatnonzero(got != want), "right")]] = False
    return good


def _bytes_of(values: pa.Array) -> np.ndarray:
    """The contents of all values of a newly made large array, in a row."""
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[: _offsets(values)[-1]]


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1] or bytes(8), np.int64)[: len(values) + 1]


def align(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> tuple[list[np.ndarray], list[str], pa.Array]:
    """Per text its counts (tokens of a and b, groups), the hash of its groups, and its links as id_a * size_b + id_b."""
    texts = texts.fill_null("")
    (ids_a, counts_a), (ids_b, counts_b) = a.cache.encode(texts, spaced=True), b.cache.encode(texts, spaced=True)
    good = _same_bytes(texts, [(a, ids_a, counts_a), (b, ids_b, counts_b)])
    ids_a, ids_b = ids_a[np.repeat(good, counts_a)].astype(np.int64), ids_b[np.repeat(good, counts_b)].astype(np.int64)
    counts_a, counts_b = counts_a * good, counts_b * good
    last_a, last_b = shared_ends(np.cumsum(a.token_sizes[ids_a]).tolist(), np.cumsum(b.token_sizes[ids_b]).tolist())
    text_ends = np.cumsum(counts_a)
    n_groups = np.diff(np.searchsorted(last_a, text_ends), prepend=0)

    # The list of groups: a's tokens of a group, then b's, each id with the mark that follows it.
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    listed = np.empty(len(ids_a) + len(ids_b), np.int64)
    marked_a, marked_b = ids_a.copy(), ids_b + len(a.listed)
    marked_a[last_a] += len(a.token_sizes)
    marked_b[last_b] += len(b.token_sizes)
    listed[np.arange(len(ids_a)) + np.repeat(last_b + 1 - in_b, in_a)] = marked_a
    listed[np.arange(len(ids_b)) + np.repeat(last_a + 1, in_b)] = marked_b
    written = pa.concat_arrays([a.listed, b.listed]).take(pa.array(listed))
    ends = _offsets(written)[np.cumsum(counts_a + counts_b)]
    content = memoryview(_bytes_of(written))
    hashes = [hashlib.sha256(content[start : end - 1]).hexdigest() if end > start else ""
              for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    links = ids_a[last_a] * len(b.token_sizes) + ids_b[last_b]
    link_lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_groups))), pa.int32()), pa.array(links))
    return [counts_a, counts_b, n_groups], hashes, link_lists


def write_alignment(docs: DataFrame, path: str, byte_level_file: str, piece_file: str) -> None:
    """Write one row of ``ALIGNED`` per document of (doc_id, text) to ``path``."""
    fields = arrow_fields(ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_vocabulary(byte_level_file), piece_vocabulary(piece_file)
        task, place = TaskContext.get().partitionId(), 0
        for part in (part for batch in batches for part in slices(batch, 1, ALIGNED_TOGETHER)):
            (n_a, n_b, n_groups), hashes, links = align(part.column(1), a, b)
            n = len(part)
            columns = [np.full(n, task), np.arange(place, place + n), part.column(0), n_a, n_b, n_groups, n_groups, hashes, links]
            place += n
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) if not isinstance(v, pa.Array) else v.cast(f.type)
                                              for v, f in zip(columns, fields, strict=True)], names=[f.name for f in fields])

    picked = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    map_batches(picked, run, ALIGNED).write.option("compression", "zstd").parquet(path)


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How often each id pair is linked in the corpus, and whether its b id is linked with no other id more often.

    At most one row per pair of tokens of which one ends with the other.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    b_id = F.pmod("link", F.lit(size_b))
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    return counts.join(highest, b_id == F.col("b_id")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def alignment_scores(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in all of them."""
    spark = docs.sparkSession
    path = scratch_folder(spark, "token-alignment")
    write_alignment(docs, path, byte_level_file, piece_file)
    aligned = spark.read.schema(ALIGNED).parquet(path)
    counts, fits = checked_side(link_counts(aligned, len(piece_vocabulary(piece_file).token_sizes)))
    per_document = [c for c in aligned.columns if c != "links"]
    links = aligned.select(*per_document, F.explode_outer("links").alias("link"))
    scored = links.join(F.broadcast(counts) if fits else counts, "link", "left")
    sums = [F.count_if("best").alias("n_best"), F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum")]
    return scored.groupBy(*per_document).agg(*sums).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_scores(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
