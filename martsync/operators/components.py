"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows only polylogarithmically with the length of a chain, and no step increases the
edge count or collects a node's neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.operators.skew import lookup_join
from martsync.workspace import WorkFolder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of the same orderable type. Roots get no row of their own.
    """
    spark = input_edges.sparkSession
    folder = WorkFolder(spark, "components")
    node_pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = folder.save(
        node_pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct(),
        "edges",
    )
    while True:
        min_neighbours = folder.save(_find_min_neighbours(edges), "lowest")
        if min_neighbours.filter("degree > 1").isEmpty():
            return edges.withColumnRenamed("parent", "root")
        previous_folder = folder
        folder = WorkFolder(spark, "components")
        large_star_edges = folder.save(_large_star(edges, min_neighbours), "moved")
        edges = folder.save(_small_star(large_star_edges), "edges")
        previous_folder.remove()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and the degree of each node that has a smaller neighbour.

    The graph has converged to stars if and only if all these nodes have degree 1.
    """
    return (
        edges.union(edges.select("parent", "node"))
        .groupBy("node")
        .agg(F.min("parent").alias("lowest"), F.count("*").alias("degree"))
        .filter("lowest < node")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it is smaller."""
    return lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "parent"), ["parent"], "left"
    ).selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return (
        lookup_join(edges, min_parents, ["node"])
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )
