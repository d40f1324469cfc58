"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and a path converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.spreading import with_group_aggregates
from latewing.sources.staging import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    ``edge_list`` holds undirected edges as two non-null node columns. Self-loops and duplicate
    edges are ignored.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = stage(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    ).rows
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges)).rows)).rows
    return edges


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = _neighbours(edges).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return not degrees.filter("lowest < node AND degree > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _neighbours(edges), ["node"], "neighbour", lowest=F.min("neighbour")
    )
    larger_neighbours = adjacency.filter("neighbour > node")
    return larger_neighbours.selectExpr("neighbour", "least(node, lowest)").toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = with_group_aggregates(edges, ["node"], "root", lowest=F.min("root"))
    new_edges = adjacency.selectExpr("if(root = lowest, node, root)", "lowest")
    return new_edges.toDF("node", "root").distinct()
