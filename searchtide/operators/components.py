"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. Each step is an aggregation and a join, so no task has to hold all edges
of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.operators.joins import join_lookup
from searchtide.workspace import materialize, replace_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edge_list`` with the smallest node of its ``component``.

    Edges are undirected and may contain duplicates. Self-loops are ignored.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)))
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    is_inner = (F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))
    return nodes.agg(is_inner.alias("is_inner")).filter("is_inner").isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint (``other``) with its smallest neighbor, if that is smaller."""
    min_neighbors = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_lookup(edges, min_neighbors, ["other"], "left")
    return joined.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its smallest neighbor."""
    joined = join_lookup(edges, _smallest_neighbours(edges), ["node"])
    source = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        source.alias("node"), F.col("smallest").alias("other")
    ).distinct()
