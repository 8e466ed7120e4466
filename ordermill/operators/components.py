"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of the longest path, and the number of edges never increases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.lookup import Lookup
from ordermill.sources.workspace import landing


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to a different ``other`` node with its ``component``, the smallest node in it."""
    with landing(edges.sparkSession) as materialize:
        return _contract_edges(_orient_edges(edges), materialize)


def _contract_edges(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    while True:
        # Writing the table out gives accurate size statistics. A checkpoint would keep the planner's estimate, which
        # each join squares, so after a few iterations multiplying the estimates would take longer than the job itself.
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
        num_unconverged = F.count_if((min_neighbour < node) & (F.col("degree") > 1))
        min_lookup = Lookup.of(node_stats, "node", unsettled=num_unconverged).select(
            F.least(node, min_neighbour).alias("least")
        )
        if not min_lookup.measured["unsettled"]:
            return min_lookup.table.withColumnRenamed("least", "component")

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = min_lookup.attach(
            edges.select(neighbour.alias("node"), node.alias("other")), "inner"
        )
        edges = edges.select(neighbour.alias("node"), min_neighbour.alias("other"))

        # Small star: connect each node and its smaller neighbours to the minimum among them.
        min_lookup = Lookup.of(
            edges.groupBy("node").agg(F.min("other").alias("least")), "node"
        )
        source_node = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
        edges = min_lookup.attach(edges, "inner").select(
            source_node.alias("node"), min_neighbour.alias("other")
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger node to the smaller."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.where(F.col("node") != F.col("other")).select(*endpoints)
