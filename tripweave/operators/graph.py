"""Connected clusters of districts joined by strong flows.

Districts are linked when the trips between them in either direction, over
the whole span, reach a threshold. Clusters are found by label propagation
as DataFrame joins: every district starts with its own name as label and
repeatedly takes the smallest label among itself and its neighbours, until
no label changes. Each round's labels are checkpointed to the shared
checkpoint folder, so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.session import materialize

START, END = "start_polygon_name", "end_polygon_name"


def strong_links(od: DataFrame, districts: DataFrame, threshold: float) -> DataFrame:
    """Undirected links ``city, a, b`` between known districts with flow >= threshold."""
    flows = od.where(F.col(START) != F.col(END)).groupBy("city", START, END).agg(F.sum("trips").alias("t"))
    strong = flows.where(F.col("t") >= threshold).select("city", F.col(START).alias("a"), F.col(END).alias("b"))
    both = strong.unionByName(strong.select("city", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    names = districts.select("city", F.col(START).alias("n")).distinct()
    return (
        both.join(names.withColumnRenamed("n", "a"), ["city", "a"], "left_semi")
        .join(names.withColumnRenamed("n", "b"), ["city", "b"], "left_semi")
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``city, node, component``: smallest node name reachable from each node."""
    links = materialize(links)
    labels = materialize(nodes.select("city", "node", F.col("node").alias("component")).distinct())
    while True:
        offered = links.join(labels.withColumnRenamed("node", "a"), ["city", "a"]).select(
            "city", F.col("b").alias("node"), "component"
        )
        updated = labels.unionByName(offered).groupBy("city", "node").agg(F.min("component").alias("component"))
        updated = materialize(updated)
        changed = updated.join(labels.withColumnRenamed("component", "old"), ["city", "node"]).where(
            F.col("component") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def strong_flow_components(od: DataFrame, districts: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Cluster of every district (``component`` = smallest district name reachable)."""
    nodes = districts.select("city", F.col(START).alias("node"))
    comps = connected_components(nodes, strong_links(od, districts, threshold))
    return comps.select("city", F.col("node").alias(START), "component")
