"""Group documents whose sets of word 5-shingles have a Jaccard similarity of 0.75 or more.

Two sets that similar share a shingle among the first quarter (plus one) of
each, in whatever order all shingles are sorted, as long as both use the same
order.  Two orders are used; both put shingles seen often in one batch of
documents last, and break ties by different hashes.  Only pairs that share such a prefix
shingle under both orders are verified.

Equal sets are one class from the start.  A large group of near copies is
not compared pair by pair: each member is first verified against the most
central member of its shingles' lists, and then only lists that still hold
several components are searched for links between them.  So the components
are those of all links, though not every link is formed.

A text without words, or a missing one, is linked with nothing.  Every input
row gives one row, also where rows repeat; other columns are ignored.  Sets
are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnforge.llm.shingles import mix, shingle_hashes
from vulnforge.llm.texts import map_batches, map_texts, read_table
from vulnforge.operators.graphs import connected_components
from vulnforge.operators.joins import checked_side, materialize

# A shingle in this many different texts counted together is common; so many common ones are told apart at most.
COMMON_IN_BATCH = 3
# Texts are counted together until they have so many shingles.
COUNTED_TOGETHER = 1 << 22
MOST_COMMON = 1 << 19
# Where the ranges of shingles that are counted one after the other meet.
COUNTED_APART = np.arange(-3, 4) * (1 << 61)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found often in one batch, sorted, with how often they were counted.

    They only shape the order of shingles, so leaving out the rarer of them
    when there are more than ``MOST_COMMON`` changes no result.
    """
    def often(sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        # One range of shingles after the other, since counting needs several copies of what it counts.
        for part in zip(*(np.split(s, np.searchsorted(s, COUNTED_APART)) for s in sets), strict=True):
            found, n = np.unique(np.concatenate(part), return_counts=True)
            kept = n >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(found[kept]), pa.array(n[kept], pa.int64())], names=["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By the hash of the text, so that copies count once and no text is kept.
        sets: dict[int, np.ndarray] = {}
        held = 0
        for text in (t for batch in batches for t in batch.column(0).to_pylist()):
            if (key := hash(text)) not in sets:
                sets[key] = shingle_hashes(text)
                held += len(sets[key])
            if held >= COUNTED_TOGETHER:
                yield from often(list(sets.values()))
                sets, held = {}, 0
        yield from often(list(sets.values()))

    counts = materialize(map_batches(docs.select("text"), run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << 62, 0
    for power, size in sizes:
        total += size
        if total > MOST_COMMON:
            break
        least = 1 << power
    kept = counts.filter(F.col("n") >= least).orderBy("shingle").toPandas()
    return kept["shingle"].to_numpy(np.int64), kept["n"].to_numpy(np.int64)


def ordered(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], order: int) -> np.ndarray:
    """The shingles in one of the orders: common ones last, ties by a hash of the order's own."""
    n = len(shingles)
    values, counts = common
    rank = np.zeros(n, np.int64)
    if len(values) and n:
        at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        rank = np.where(values[at] == shingles, counts[at], 0)
    ties = mix(shingles.view(np.uint64) + np.uint64(order))
    return shingles[np.lexsort((ties, rank))]


def prefix_size(n: int) -> int:
    """How many shingles of an order a similar set cannot miss altogether."""
    return n - (75 * n + 99) // 100 + (n > 0)


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    codes = mix(shingles.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    return int(mix(np.array([codes.sum(dtype=np.uint64) + np.uint64(len(codes))])).view(np.int64)[0])


def possible(a: str, b: str) -> Column:
    """Whether two sets with a common prefix shingle can be similar, by their sizes and the shingle's places.

    Their first common shingle has all others after it in both sets.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    after = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    return (4 * F.least(n_a, n_b) >= 3 * F.greatest(n_a, n_b)) & (7 * after >= 3 * (n_a + n_b))


def enough_in_common(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Drop pairs whose prefixes share too few shingles.

    Of the common shingles, those outside both prefixes lie in the rest of the set whose prefix ends first.
    """
    def side(name: str) -> DataFrame:
        return prefixes.select(F.col("key").alias(name), F.col("n").alias(f"{name}_n"), F.col("listed.shingle").alias(f"{name}_listed"))

    rest = F.ceil(0.75 * F.greatest("u_n", "v_n")) - 1
    most = F.size(F.array_intersect("u_listed", "v_listed")) + rest
    both = pairs.join(side("u"), "u").join(side("v"), "v")
    return both.filter(7 * most >= 3 * (F.col("u_n") + F.col("v_n"))).select("u", "v")


def similar(pairs: DataFrame, texts: DataFrame, full: Callable[[str], tuple]) -> DataFrame:
    """Of the pairs (u, v), those that share a prefix shingle under the second order too and are similar enough.

    ``texts`` has a document for every key.  The set of u travels to v once per pair; v's own travels once.
    A pair can come back several times where rows of the table repeat.
    """
    pairs, fits = checked_side(pairs)

    def sets(name: str) -> DataFrame:
        named, few = checked_side(pairs.select(F.col(name).alias("named")).distinct())
        needed = texts.join(F.broadcast(named) if few else named, F.col("key") == F.col("named"), "left_semi")
        read = map_texts(needed, "key", "text", full, "shingles array<bigint>")
        return read.select(F.col("key").alias(name), F.col("shingles").alias(f"{name}_all"))

    both = sets("u").join(F.broadcast(pairs) if fits else pairs, "u").join(sets("v").hint("merge"), "v")
    shared = F.size(F.array_intersect("u_all", "v_all"))
    total = F.size("u_all") + F.size("v_all") - shared

    def second(name: str) -> Column:
        return F.slice(name, 1, F.size(name) - F.ceil(0.75 * F.size(name)).cast("int") + 1)

    meet = both.filter(F.arrays_overlap(second("u_all"), second("v_all")))
    # Not made distinct here: grouping by key would keep adaptive execution from splitting the join at a large group's hub.
    return materialize(meet.filter(100 * shared >= 75 * total).select("u", "v"))


def labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return materialize(connected_components(nodes, links).select(F.col("node").alias("key"), F.col("component")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, for every document."""
    common = common_shingles(docs)
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def sketch(text: str) -> tuple[int, int]:
        found = shingle_hashes(text)
        return len(found), set_key(found)

    def first(text: str) -> tuple[int, int, np.ndarray]:
        found = shingle_hashes(text)
        return len(found), set_key(found), ordered(found, sent.value, 0)[: prefix_size(len(found))]

    def full(text: str) -> tuple[np.ndarray]:
        return (ordered(shingle_hashes(text), sent.value, 1),)

    sketches = materialize(map_texts(docs, "doc_id", "text", sketch, "n int, key bigint"))
    prefixes = map_texts(docs, "doc_id", "text", first, "n int, key bigint, first array<bigint>")
    # Spread by shingle first, so that only these four columns travel and not what the window derives from them.
    listed = prefixes.filter("n > 0").select("key", "n", F.posexplode("first").alias("place", "shingle")).repartition("shingle")
    # The member with the fewest rarer shingles before this one is the most central of its list.
    here = Window.partitionBy("shingle")
    own = F.struct((F.col("place") / F.col("n")).alias("off"), "key", "n", "place")
    lists = listed.withColumn("own", own).select(
        "*", F.min("key").over(here).alias("least"), F.max("key").over(here).alias("most"), F.min("own").over(here).alias("central"))
    near_hub = (F.col("key") != F.col("central.key")) & possible("own", "central")
    listings = lists.filter("least < most").select("key", "n", "place", "shingle", F.when(near_hub, F.col("central")).alias("hub")).distinct()
    prefixes = materialize(listings.groupBy("key", "n").agg(
        F.collect_list(F.struct("place", "shingle")).alias("listed"), F.min("hub")["key"].alias("hub")))
    ids = prefixes.select(F.col("key").alias("node"))
    members, fits = checked_side(sketches.join(ids, F.col("key") == F.col("node"), "left_semi").groupBy("key").agg(
        F.min("doc_id").alias("member")))
    texts = docs.select("doc_id", "text").join(F.broadcast(members) if fits else members, F.col("doc_id") == F.col("member")).select("key", "text")

    to_hub = prefixes.filter("hub IS NOT NULL").select(F.col("key").alias("u"), F.col("hub").alias("v"))
    spokes = similar(enough_in_common(to_hub, prefixes), texts, full)
    grouped = labels(ids, spokes)

    placed = prefixes.join(grouped, "key").select("key", "n", "component", F.inline("listed"))
    open_lists = materialize(placed.select("*", F.min("component").over(here).alias("low"), F.max("component").over(here).alias("high"))
                             .filter("low < high").drop("low", "high"))
    a, b = open_lists.alias("a"), open_lists.alias("b")
    apart = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.key") < F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
    across = a.join(b, apart & possible("a", "b")).select(F.col("a.key").alias("u"), F.col("b.key").alias("v")).distinct()
    joined = labels(ids, spokes.unionByName(similar(enough_in_common(across, prefixes), texts, full)))

    keyed = sketches.select("doc_id", "n", "key").join(joined, "key", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "key").alias("component"))
    smallest = keyed.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return keyed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
