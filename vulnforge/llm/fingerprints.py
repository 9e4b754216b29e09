"""Fingerprints of texts that can be added, subtracted and compared.

Every paragraph (a line with text) is hashed to a wide vector, and a text's
fingerprint is the sum of its paragraphs' vectors, each number modulo 2^20.
The sum does not depend on the order of the paragraphs, and a paragraph is
inserted or deleted by adding or subtracting its vector (``combine``).

A paragraph's vector is itself a sum: of the vectors of the whole paragraph
and of its runs of ``RUN_WORDS`` words.  A vector's ``LANES`` numbers are 1
or -1, one for each bit of its hashes.  Equal texts so have equal
fingerprints, and texts with runs in common have similar ones: their cosine
estimates the share of common runs.  Only a text that repeats one run more
than half a million times has numbers that wrap around, which blurs its
likeness to others.

Only Spark's own functions run here.  Vectors are summed by the aggregate of
the exploded runs, two lanes to a 64-bit sum, so no vector ever exists for a
single run.

A missing text counts as empty; an empty text has the zero fingerprint,
which is like itself and unlike all others.  Rows that repeat a doc_id are
documents of their own, in the order of their texts.  An empty table gives
an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnforge.llm.texts import read_table

RUN_WORDS = 3
LANES = 128
MODULUS = 1 << 20
# A hash shifted by 0 to 31 bits shows two of its bits at a time, one in each half of a 64-bit number.
_TWO_BITS = (1 << 32) + 1
_SUMS = [f"sum_{seed}_{shift}" for seed in range(LANES // 64) for shift in range(32)]
STRETCHES_PER_PARTITION = 8


def fingerprint_texts(texts: DataFrame, text: str) -> DataFrame:
    """Replace column ``text`` by ``lanes``, the fingerprint of the text.

    The other columns have to tell the rows apart.
    """
    keys = [c for c in texts.columns if c != text]
    paragraphs = F.filter(F.split(text, "\n"), lambda p: p.rlike(r"\S"))
    split = texts.select(*keys, F.explode_outer(paragraphs).alias("paragraph"))
    split = split.select("*", F.regexp_extract_all("paragraph", F.lit(r"\S+"), 0).alias("words"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - RUN_WORDS + 1), lambda k: F.array_join(F.slice("words", k, RUN_WORDS), " "))
    # A line end keeps a whole paragraph apart from a run of the same words.
    features = F.concat(F.array(F.concat("paragraph", F.lit("\n"))), F.when(F.size("words") >= RUN_WORDS, runs).otherwise(F.array()))
    hashed = split.select(*keys, F.explode_outer(features).alias("feature")).select(
        *keys, F.col("feature").isNotNull().cast("bigint").alias("present"),
        *[F.when(F.col("feature").isNotNull(), F.xxhash64("feature", F.lit(seed))).alias(f"hash_{seed}") for seed in range(LANES // 64)])
    sums = [F.sum(F.shiftrightunsigned(f"hash_{seed}", shift).bitwiseAND(F.lit(_TWO_BITS))) for seed in range(LANES // 64) for shift in range(32)]
    added = hashed.groupBy(*keys).agg(F.sum("present").alias("features"), *[s.alias(name) for s, name in zip(sums, _SUMS, strict=True)])
    both = F.array(*[F.coalesce(name, F.lit(0)) for name in _SUMS])

    def lane(ones: Column) -> Column:
        return F.pmod(ones * 2 - F.col("features"), F.lit(MODULUS)).cast("int")

    lanes = F.concat(F.transform(both, lambda s: lane(s.bitwiseAND(F.lit((1 << 32) - 1)))),
                     F.transform(both, lambda s: lane(F.shiftrightunsigned(s, 32))))
    return added.select(*keys, lanes.alias("lanes"))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of the paragraphs of ``a`` and ``b``, or with sign -1 of those of ``a`` without those of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y * sign, F.lit(MODULUS)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the cosine of two fingerprints, 1 for equal ones and 0 for less than nothing in common."""

    def product(x: Column, y: Column) -> Column:
        def signed(v: Column) -> Column:
            return F.when(v >= MODULUS // 2, v - MODULUS).otherwise(v).cast("double")

        return F.aggregate(F.zip_with(x, y, lambda v, w: signed(v) * signed(w)), F.lit(0.0), lambda total, v: total + v)

    lengths = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, F.lit(1.0)).when(lengths > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), product(a, b) / lengths))).otherwise(F.lit(0.0))


def as_text(lanes: Column) -> Column:
    """Five hexadecimal digits for every lane."""
    return F.array_join(F.transform(lanes, lambda v: F.lpad(F.hex(v), 5, "0")), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Every document of (doc_id, text) with the text of the next one in descending order of doc_id, and the first after the last.

    The ids are cut into stretches that end at ids of the table, so texts are
    shuffled once and each stretch is ordered by itself.  The document that
    ends a stretch is also a ``guest`` after the last one of the stretch above.
    Columns: stretch, place, guest, doc_id, text, next_text.
    """
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    n = STRETCHES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, last = rows.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 10 * n), F.max("doc_id")).first()
    ends = sorted({*(cuts or []), *([] if last is None else [last])})
    # Two short searches instead of one through all ends.
    width = math.isqrt(len(ends)) + 1
    blocks = [ends[k : k + width] for k in range(0, len(ends), width)] or [[]]

    def smaller(values: Column) -> Column:
        return F.size(F.filter(values, lambda end: end < F.col("doc_id")))

    def longs(values: list[int]) -> Column:
        return F.array(*map(F.lit, values)).cast("array<bigint>")

    found = rows.withColumn("block", smaller(longs([b[-1] for b in blocks[:-1]]))).withColumn("ends", F.get(F.array(*map(longs, blocks)), F.col("block")))
    found = found.withColumn("inside", smaller(F.col("ends")))
    stretch = F.col("block") * width + F.col("inside")
    own = F.struct(stretch.alias("stretch"), F.lit(False).alias("guest"))
    above = F.struct(F.pmod(stretch + 1, F.lit(max(len(ends), 1))).alias("stretch"), F.lit(True).alias("guest"))
    is_end = F.get("ends", F.col("inside")) == F.col("doc_id")
    placed = found.select("doc_id", "text", F.inline(F.when(is_end, F.array(own, above)).otherwise(F.array(own))))
    order = Window.partitionBy("stretch").orderBy("guest", F.col("doc_id").desc(), "text")
    return placed.select("stretch", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
                         F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How far the fingerprint of every document tells an edited copy from another document.

    The copy has the last third of its characters replaced by the beginning of
    the next document.  Everything after the one shuffle of the texts stays
    where it is: the sums and the comparison of neighbours go by stretch too.
    """
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    texts = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    texts = texts.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("body")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("body")))
    marked = fingerprint_texts(texts.select("stretch", "place", "guest", "doc_id", "n_chars", "edited_sha256", F.inline(versions)), "body")
    order = Window.partitionBy("stretch").orderBy("place", "version")
    pairs = marked.select("*", F.lead("lanes", 1).over(order).alias("edited_lanes"), F.lead("lanes", 2).over(order).alias("next_lanes"))
    return pairs.filter("version = 0 AND NOT guest").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("lanes")).alias("fingerprint"), as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"), likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them."""
    return edited_likeness(read_table(spark, tables_dir, "documents"))
