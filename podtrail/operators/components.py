"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.workspace import materialized


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.sum(F.xxhash64("root", "node") % 1_000_003)).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``); a component is named by its smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, so long chains shrink geometrically and the number of
    rounds grows with the logarithm of the longest chain. No adjacency list is
    built: minima are aggregated before the shuffle and joined back to the edges.
    Self-links and links with a null end add nothing.
    """
    linked = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    linked = materialized(linked.distinct())
    before, now = None, _signature(linked)
    while now != before:
        both = linked.union(linked.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        outward = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        outward = outward.distinct()
        nearest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = outward.join(nearest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        linked = materialized(inward.union(nearest).distinct())
        before, now = now, _signature(linked)
    roots = linked.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return linked.select("node", F.col("root").alias("component")).union(roots)
