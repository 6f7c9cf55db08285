"""Connected components of an undirected graph held as DataFrames.

Edges are rewired until every component is a star around its smallest node. One round links each
node's larger neighbours to the smallest node next to it, then each node's smaller neighbours to the
smallest of them. Distances shrink by a factor in every round, so a chain of n nodes needs about
log(n) rounds. Each round is stored in the shared folder, which keeps the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starkpi.workspace import run_dir


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest node among ``a`` and its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    near = edges.where("b > a") if larger else edges
    moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved if larger else moved.unionByName(least.withColumnRenamed("m", "b"))).where("a <> b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """id, component_id (smallest id reachable) for every node that has an edge ``src``-``dst``."""
    spark, root = edges.sparkSession, run_dir(edges.sparkSession, "components")

    def stored(links: DataFrame, number: int) -> tuple[DataFrame, dict]:
        seen = Observation()
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("total")
        links.observe(seen, F.count(F.lit(1)).alias("n"), total).write.parquet(f"{root}/{number}")
        return spark.read.parquet(f"{root}/{number}"), seen.get

    ends = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    links, now = stored(ends.where("a <> b").distinct(), 0)
    before, number = None, 0
    while now["n"] and now != before:
        before, number = now, number + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links, now = stored(_relink(_relink(both, True), False), number)
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """node, component_id (smallest node id in the component), component_size."""
    ids = nodes.select(F.col(node).alias("id")).distinct()
    labels = ids.join(component_labels(edges), "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("id").alias(node), "component_id", "component_size")
