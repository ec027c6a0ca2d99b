"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.joins import join_lookup
from fareloom.sources.scratch import SizedCheckpoint, checkpoint, checkpoint_with_stats


def connected_components(edges: DataFrame) -> SizedCheckpoint:
    """Given edges (``node``, ``other``), label each non-isolated ``node`` with its component's minimum id, ``least``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond") until
    every component is a star. Neighbourhoods are aggregated to their minimum, so no task holds a full adjacency list.
    """
    edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        edges = checkpoint(edges.where("node != other").distinct())
        reversed_edges = edges.selectExpr("other as node", "node as other")
        neighbourhoods = (
            edges.union(reversed_edges)
            .groupBy("node")
            .agg(
                F.min(F.least("node", "other")).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        node_stats = checkpoint_with_stats(
            neighbourhoods, unsettled=F.expr("count_if(least < node and degree > 1)")
        )
        if not node_stats.figures["unsettled"]:
            return node_stats.narrowed_to(node_stats.frame.drop("degree"))

        large_star_edges = join_lookup(
            reversed_edges, node_stats, ["node"], weight="degree"
        ).selectExpr("other as node", "least as other")
        min_neighbours = checkpoint_with_stats(
            large_star_edges.groupBy("node").agg(
                F.min("other").alias("least"), F.count("*").alias("degree")
            )
        )
        small_star_edges = join_lookup(
            large_star_edges, min_neighbours, ["node"], weight="degree"
        ).selectExpr("other as node", "least as other")
        edges = small_star_edges.union(min_neighbours.frame.select("node", "least"))
