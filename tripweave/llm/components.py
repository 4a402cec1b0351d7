"""Connected components of a large undirected graph of numbered nodes.

Alternates two rewrites of the edge list until it no longer changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones. What is left links each node straight
to the smallest node it can reach. Each rewrite is an aggregation and an equi-join, so a node with
very many edges is split like any skewed join key, and the number of rounds grows with the logarithm of the node count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1] or 0


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is the smallest node reachable.

    Repeated edges, edges in both directions and edges from a node to itself are fine. Null ends are ignored.
    """
    now = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "components")
    before, state = None, _state(now)
    while state != before:
        now = stored(_small_star(_large_star(now)), "components")
        before, state = state, _state(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def with_links(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """The components ``node, component`` after further edges ``a, b``. Only edges between different components are followed."""
    ends = [groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab"]
    between = edges.join(ends[0], "a", "left").join(ends[1], "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    merged = stored(components(between), "components-merged")
    moved = groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("now")), "component", "left").select("node", F.coalesce("now", "component").alias("component"))
    return stored(moved.unionByName(merged.join(groups, "node", "left_anti").select("node", "component")), "components")
