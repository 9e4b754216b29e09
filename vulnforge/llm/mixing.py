"""Mix documents so that every source contributes a target number of words.

Words are counted per source, each source gets a repetition rate
(target / words), and a document is taken floor(rate) times plus once more
with probability rate - floor(rate), drawn from a hash of its id and a seed.

Of ``SEEDS`` candidate seeds each source uses the one whose mix lands nearest
to its target, so small sources come close too; the choice depends on the
data alone and reruns agree.

A missing text has size 0.  A missing source is a source of its own, last in
order.  Rows that share a doc_id share their draw.  An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnforge.llm.texts import read_table
from vulnforge.operators.joins import checked_side, materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SEEDS = 16
_STEPS = 2**32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources weigh ``weights`` in turn, in code point order.  They divide
    ``share`` of all words by weight; a source stops at ``most_repeats`` times
    its size and the excess goes to the others by weight.  The level where
    this settles is found from running sums over the sources in the order in
    which they reach their stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("stop", F.col("source_size") * F.lit(float(most_repeats)))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    after = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    # The first source that its level does not fill sets the level for itself and all after it;
    # the levels of later ones are lower.
    levels = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("stop"), level))
    settled = F.max("level").over(everything)
    target = F.when(settled.isNull(), F.col("stop")).otherwise(F.least(F.col("stop"), settled * F.col("weight")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def copies(seed: Column | int) -> Column:
    """How often a document is taken at its source's ``rate`` when ``seed`` draws the last copy."""
    rate = F.col("rate")
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed) if isinstance(seed, int) else seed), F.lit(_STEPS)) / F.lit(float(_STEPS))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")


def _with_source(docs: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join one row per source to documents; a missing source equals a missing source.

    The per-source side is broadcast only when it was measured to be small.
    """
    side, fits = checked_side(per_source.withColumnRenamed("source", "of_source"))
    return docs.join(F.broadcast(side) if fits else side, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per source: its size, target, repetition ``rate`` and chosen ``seed``, from (doc_id, source, size)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sized = _with_source(sizes, targets.withColumn("rate", rate))
    taken = [F.sum(F.col("size") * copies(k)).alias(f"taken{k}") for k in range(SEEDS)]
    sums = sized.groupBy("source", "source_size", "target", "rate").agg(*taken)
    misses = [F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)]
    return sums.select("source", "source_size", "target", "rate", F.array_min(F.array(*misses))["seed"].alias("seed"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every document, computed once."""
    return materialize(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents: rows of ``docs``, left out, kept or repeated; texts are not shuffled."""
    rates = source_rates(sized_documents(docs), **settings)
    rows = _with_source(docs.select(F.struct("*").alias("row"), "doc_id", "source"), rates)
    repeated = rows.withColumn("copies", copies(F.col("seed"))).filter("copies > 0")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sizes = sized_documents(read_table(spark, tables_dir, "documents"))
    plan = _with_source(sizes, source_rates(sizes))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("seed"))).alias("taken"))
