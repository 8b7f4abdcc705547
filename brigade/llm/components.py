"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.shared import stored


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with the lowest of u and its neighbours beside each."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return pairs.join(lowest, "u")


def component_roots(edges: DataFrame, folder: str) -> DataFrame:
    """The lowest node of each node's component: ``node``, ``root``.

    ``edges`` has two columns of whole numbers. Nodes without an edge to another node are left
    out. Each round links every node to the lowest of its neighbourhood, first among the higher
    neighbours and then among the lower ones, until nothing changes; rounds grow with the
    logarithm of the longest path, and each is written to ``folder``.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, state, step = stored(edges, folder, "edges-0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lower = _lowest_neighbour(higher)
        linked = lower.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = lower.select("u", F.col("low").alias("v")).unionByName(linked).distinct()
        edges = stored(edges, folder, f"edges-{step}")
