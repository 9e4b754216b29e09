"""Connected components of products linked through shared CVEs.

Each CVE row links the vendor:product strings of its ``cpe_pairs``.  Rather
than emitting every pair of a row (quadratic in its size), a row links each
of its strings to the row's least string: a star with the same connectivity.
Components then come from the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converge in O(log^2 n) rounds of one aggregate and one join each; every
round is checkpointed.  The result labels every node with the least string
of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnforge.operators.joins import materialize


def star_edges(cves: DataFrame, column: str = "cpe_pairs") -> tuple[DataFrame, DataFrame]:
    """Nodes (``node``) and undirected star edges (``u``, ``v``, u != v) from list rows."""
    rows = cves.select(F.array_distinct(column).alias("xs")).filter(F.size("xs") > 0)
    rows = rows.select("xs", F.array_min("xs").alias("hub"))
    nodes = rows.select(F.explode("xs").alias("node")).distinct()
    spokes = rows.select(F.col("hub").alias("u"), F.explode("xs").alias("v")).filter(F.col("u") != F.col("v"))
    return nodes, spokes.distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    j = e.join(m, "u").select("u", "v", F.least("m", "u").alias("m"))
    return j.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).filter(
        F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges).filter(F.col("v") <= F.col("u"))
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    j = e.join(m, "u")
    spokes = j.select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    return spokes.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the least node of its component: node, component, component_size."""
    e = materialize(edges.select("u", "v"))
    before = None
    for _ in range(max_rounds):
        e = materialize(_small_star(_large_star(e)))
        # Edges are distinct, so equal counts and hashes mean that a round changed nothing.
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # At convergence every edge joins a node to the least node of its component.
    label = _both_ways(e).groupBy("u").agg(F.min("v").alias("m"))
    lab = nodes.join(label, nodes["node"] == label["u"], "left").select(
        "node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component"))
    size = lab.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return lab.join(size, "component").select("node", "component", "component_size")
