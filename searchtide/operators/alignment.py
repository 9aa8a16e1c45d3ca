"""Align each category's series, fetched in batches, on a common time axis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.operators.joins import join_lookup, disable_broadcast
from searchtide.operators.ordering import add_row_numbers
from searchtide.operators.responses import (
    filter_successful_responses,
    deduplicate_timeline,
    get_latest_per_key,
    scores_at,
)
from searchtide.search import DEFAULT_OPTIONS, DateRange, SearchOptions
from searchtide.workspace import materialize

DEFAULT_PAGE_WIDTH = 500


def category_series(
    batches: DataFrame,
    responses: DataFrame,
    period: DateRange,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per sheet column and keyword for batches with a successful, non-empty response.

    Each row has the keyword's ``times`` and ``scores``, their source ``cell``, and the column's
    ``axis``: the sorted, distinct timestamps of all its batches. A duplicate keyword uses the series
    from its first cell that has a response.
    """
    # Deduplicating batches per column prevents join key skew, so the latest responses need no reshuffle.
    requests = batches.groupBy("column_name", "trend_type", "keywords").agg(
        F.min("batch_no").alias("batch_no")
    )
    latest = get_latest_per_key(
        filter_successful_responses(responses, period, options),
        ["keywords"],
        timeline=F.col("timeline"),
    )
    matched = requests.join(disable_broadcast(latest), "keywords")
    non_empty = materialize(deduplicate_timeline(matched)).filter(
        F.array_size("timeline") > 0
    )

    # The collected set is bounded: a column has at most one timestamp per hour of the date range.
    axes = (
        non_empty.select("column_name", F.explode("timeline.ts").alias("ts"))
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_set("ts")).alias("axis"))
    )
    series_struct = F.struct(
        F.struct("batch_no", "place").alias("cell"),
        F.col("timeline.ts").alias("times"),
        scores_at(F.col("place")).alias("scores"),
    )
    keyword_series = (
        non_empty.select("*", F.posexplode("keywords").alias("place", "keyword"))
        .withColumn("own", series_struct)
        .groupBy("column_name", "trend_type", "keyword")
        .agg(F.min("own").alias("own"))
    )
    return (
        join_lookup(keyword_series, axes, ["column_name"])
        .select("*", "own.*")
        .drop("own")
    )


def explode_aligned_points(series: DataFrame) -> DataFrame:
    """Explode each ``category_series`` row into one row per axis timestamp, with a null ``value`` for gaps."""
    # array_union keeps the keyword's timestamps first, and arrays_zip pads the scores with nulls.
    points = F.inline(F.arrays_zip(F.array_union("times", "axis"), "scores")).alias(
        "ts", "value"
    )
    exploded = series.select("column_name", "trend_type", "keyword", points)
    return exploded.select("column_name", "trend_type", "ts", "keyword", "value")


def paginate_keywords(
    series: DataFrame, page_width: int = DEFAULT_PAGE_WIDTH
) -> DataFrame:
    """Paginate the keywords of each sheet column in ``category_series``, preserving sheet order.

    Each page has a ``page_no``, ``keywords`` and ``lines``, an array of ``(ts, scores)`` structs.
    """
    if page_width < 1:
        raise ValueError("A page holds at least one keyword")
    reindexed_scores = F.transform(
        "axis", lambda ts: F.get("scores", F.array_position("times", ts) - 1)
    )
    aligned_scores = F.when(F.col("times") == F.col("axis"), F.col("scores")).otherwise(
        reindexed_scores
    )
    aligned = series.withColumn("scores", aligned_scores).drop("times")
    numbered = add_row_numbers(aligned, "place", ["cell"], within=["column_name"])
    page_no = F.ceil(F.col("place") / page_width).cast("int").alias("page_no")
    pages = numbered.groupBy("column_name", page_no).agg(
        F.first("axis").alias("axis"),
        F.sort_array(F.collect_list(F.struct("place", "keyword", "scores"))).alias(
            "members"
        ),
    )

    def build_line(ts: Column, index: Column) -> Column:
        scores = F.transform("members", lambda member: member["scores"][index])
        return F.struct(ts.alias("ts"), scores.alias("scores"))

    keywords = F.col("members.keyword").alias("keywords")
    lines = F.transform("axis", build_line).alias("lines")
    return pages.select("column_name", "page_no", keywords, lines)
