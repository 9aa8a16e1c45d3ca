"""Calibrate keywords to a common scale through chains of shared requests.

Two keywords share an edge if both have a positive weight in the same response; the ratio of those
weights is their relative popularity. The graph is traversed by joining through the responses,
without enumerating the keyword pairs within them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.operators.components import connected_components
from searchtide.operators.joins import join_lookup
from searchtide.operators.responses import filter_successful_responses, explode_keywords
from searchtide.search import DEFAULT_OPTIONS, DateRange, SearchOptions
from searchtide.workspace import (
    delete_materialized,
    materialize,
    replace_materialized,
    temporary_steps,
)

_MAX_PLAN_STEPS = 32


def compute_response_weights(
    responses: DataFrame, period: DateRange, options: SearchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per response with its ``members``: keywords whose total score (``weight``) is positive."""
    exploded = explode_keywords(filter_successful_responses(responses, period, options))
    points = exploded.select(
        "*", F.posexplode("timeline.scores").alias("index", "scores")
    )
    # Duplicate deliveries inflate the sum, so divide by their count: each has one point at index 0.
    weight = F.sum(F.get("scores", "place")) / F.count_if(F.col("index") == 0)
    return (
        points.groupBy("response_id", "keyword")
        .agg(weight.alias("weight"))
        .filter(F.col("weight") > 0)
        .groupBy("response_id")
        .agg(F.collect_list(F.struct("keyword", "weight")).alias("members"))
    )


def find_comparable_keyword_groups(response_weights: DataFrame) -> DataFrame:
    """Return each keyword's connected component, labeled by its smallest keyword, and the component size."""
    components = _find_keyword_components(
        response_weights.select(F.col("members.keyword").alias("keywords"))
    )
    sizes = components.groupBy("group_keyword").agg(F.count("*").alias("group_size"))
    return join_lookup(components, sizes, ["group_keyword"])


def calibrate_through_chains(response_weights: DataFrame, anchor: str) -> DataFrame:
    """Compute each reachable keyword's ``popularity`` relative to the anchor along a shortest path.

    Scores are integers, so every edge adds rounding error; breadth-first search minimizes the hops.
    Ties between shortest paths are broken by highest response id, then by smallest
    ``via_keyword``.

    Each hop is one pass over the unvisited responses. Visiting a response reaches all its keywords,
    so it is dropped and later passes scan less data.
    """
    frontier = response_weights.sparkSession.range(1, numPartitions=1).select(
        F.lit(anchor).alias("keyword"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via_keyword"),
        F.lit(1.0).alias("popularity"),
    )
    with temporary_steps() as keep_result:
        comparisons = response_weights.filter(F.array_size("members") > 1)
        unvisited = checkpoint = materialize(
            comparisons.select("response_id", F.inline("members"))
        )
        levels = [materialize(frontier)]
        while not frontier.isEmpty():
            frontier_matches = unvisited.join(frontier, "keyword").groupBy(
                "response_id"
            )
            visited = frontier_matches.agg(
                F.min(F.struct("keyword", "weight", "hops", "popularity")).alias("via")
            )
            checkpoint = replace_materialized(
                checkpoint, unvisited.join(visited, "response_id", "left")
            )
            unvisited = checkpoint.filter(~all_not_null("via")).drop("via")
            candidates = checkpoint.filter(all_not_null("via")).join(
                frontier, "keyword", "left_anti"
            )
            frontier = materialize(_select_best_edges(candidates))
            levels = [*_compact_levels(levels), frontier]
        return keep_result(reduce(DataFrame.unionByName, levels))


def _find_keyword_components(keyword_lists: DataFrame) -> DataFrame:
    """Label each ``keyword`` with the smallest keyword in its component of the co-occurrence graph."""
    min_keyword = F.array_min("keywords").alias("first")
    edges = materialize(
        keyword_lists.select(
            min_keyword, F.explode("keywords").alias("keyword")
        ).distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "keyword")
    keywords = edges.select("keyword").distinct().join(components, "keyword", "left")
    return keywords.select(
        "keyword", F.coalesce("component", "keyword").alias("group_keyword")
    )


def _select_best_edges(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("keyword").agg(
        F.max(F.struct("response_id", "via", "weight")).alias("link")
    )
    parent = F.col("link.via")
    return best.select(
        "keyword",
        (parent["hops"] + 1).alias("hops"),
        parent["keyword"].alias("via_keyword"),
        (parent["popularity"] * F.col("link.weight") / parent["weight"]).alias(
            "popularity"
        ),
    )


def _compact_levels(levels: list[DataFrame]) -> list[DataFrame]:
    """Union and materialize the levels once there are ``_MAX_PLAN_STEPS``, to bound the query plan size."""
    if len(levels) < _MAX_PLAN_STEPS:
        return levels
    compacted = materialize(reduce(DataFrame.unionByName, levels))
    for level in levels:
        delete_materialized(level)
    return [compacted]
