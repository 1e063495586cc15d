"""Connected components of a graph of any size and shape.

In each iteration, every node takes its smallest neighbour as its parent and every edge is rewired to the parents of
its endpoints, following Liu and Tarjan, "Simple Concurrent Connected Components Algorithms" (2022). Paths shrink
geometrically, so the iteration count is logarithmic in the longest one. Parents are computed with map-side partial
aggregation and joined to the edges with ``lookup``, so no task ever holds all edges of a giant component's root.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from isotherm.operators.lookup import lookup
from isotherm.scratch import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given (``node``, ``other``) edges.

    Nodes that are their own root are omitted. The result is checkpointed.
    """
    edges = _distinct_edges(input_edges, col("node"), col("other"), moved=lit(True))
    while edges.agg(bool_or("moved")).first()[0]:
        parents = checkpoint(edges.groupBy("node").agg(F.min("other").alias("parent")))
        with_parents = lookup(edges, parents, ["node"], stored=True)
        with_parents = lookup(
            with_parents,
            parents.toDF("other", "others_parent"),
            ["other"],
            "left",
            stored=True,
            traffic=edges,
        )
        # Keep each node's edge to its own parent so that the node never drops out of the graph.
        is_parent_edge = col("other") == col("parent")
        edges = _distinct_edges(
            with_parents,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("others_parent", "other"),
            moved=~is_parent_edge | col("others_parent").isNotNull(),
        )
    return edges.select("node", col("other").alias("root"))


def _distinct_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Deduplicate edges and drop self-loops, orienting each edge from the larger ``node`` to the smaller ``other``."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    oriented = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return checkpoint(
        oriented.groupBy("node", "other").agg(bool_or("moved").alias("moved"))
    )
