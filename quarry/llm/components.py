"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Replace every edge by one to the smallest neighbour, from both of its ends."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    # All neighbours of a node, and the node itself, now hang on its smallest neighbour.
    moved = both.join(smallest, "a").select(
        F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return moved.unionAll(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of ``edges`` (a, b); the component is its smallest node.

    Each round points nodes to the smallest node among their neighbours'
    neighbours, which halves long chains. Rounds are written to the shared
    folder, and the loop ends when every node points straight to its root.
    """
    spark = edges.sparkSession
    edges = edges.where(F.col("a") != F.col("b"))
    while True:
        edges = stored(spark, _towards_smallest(edges), "component-edges")
        # Done when no root points further and no node has two roots.
        onward = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
        split = edges.groupBy("a").agg(F.min("b").alias("x"), F.max("b").alias("y")).where("x < y")
        if onward.isEmpty() and split.isEmpty():
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stored(spark, nodes.unionAll(roots), "components")
