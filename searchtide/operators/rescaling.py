"""Rescale, stitch and compare responses.

The service normalizes each response to a maximum score of 100. Scores from two responses are only
comparable through a shared keyword or an overlapping date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.dates import utc_day
from searchtide.functions.filters import all_not_null
from searchtide.operators.joins import disable_broadcast
from searchtide.operators.ordering import add_row_numbers
from searchtide.operators.responses import (
    filter_successful_responses,
    explode_keywords,
    explode_valid_points,
    deduplicate_timeline,
    filter_single_keyword_responses,
    is_ok,
    get_latest_per_key,
    recency,
    scores_at,
    repartition_for_latest,
    estimate_partitions_for_points,
)
from searchtide.schemas import MAX_SCORE, REQUEST_KEY
from searchtide.search import DEFAULT_OPTIONS, DateRange, SearchOptions


def rescale_by_anchor(
    responses: DataFrame,
    anchor: str,
    period: DateRange,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return each keyword's latest series fetched with the anchor, rescaled so the anchor peaks at 100."""
    is_anchor_comparison = F.array_contains("keywords", anchor) & (
        F.array_size("keywords") > 1
    )
    anchor_responses = filter_successful_responses(responses, period, options).filter(
        is_anchor_comparison
    )
    with_anchor_peak = (
        anchor_responses.withColumn(
            "anchor_place", F.array_position("keywords", anchor).cast("int") - 1
        )
        .withColumn("anchor_peak", F.array_max(scores_at(F.col("anchor_place"))))
        .filter(F.col("anchor_peak") > 0)
    )
    latest = get_latest_per_key(
        explode_keywords(with_anchor_peak).filter(F.col("keyword") != anchor),
        ["keyword"],
        response_id=F.col("response_id"),
        anchor_peak=F.col("anchor_peak"),
        times=F.col("timeline.ts"),
        scores=scores_at(F.col("place")),
    )
    points = latest.select("*", F.posexplode("times").alias("index", "ts"))
    valid_points = points.withColumn("score", F.get("scores", "index")).filter(
        all_not_null("ts", "score")
    )
    return valid_points.select(
        "keyword",
        (F.col("index") + 1).alias("point_no"),
        "response_id",
        utc_day("ts").alias("date"),
        (F.col("score") * float(MAX_SCORE) / F.col("anchor_peak")).alias("value"),
    )


def stitch_ranges(
    responses: DataFrame,
    old_period: DateRange,
    new_period: DateRange,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Extend each keyword's ``old_period`` series with its ``new_period`` series, converted to the old scale.

    ``factor`` is the ratio of the old sum to the new sum over the overlapping non-partial dates.
    Keywords are excluded unless both sums are positive, as they cannot be stitched otherwise.
    """

    def latest_timeline(period: DateRange) -> Column:
        return F.max_by(
            "timeline", F.when(F.col("timeframe") == period.timeframe, recency())
        )

    def first_value(condition: Column) -> Column:
        return F.min_by("value", F.when(condition, F.col("index")))

    def sum_overlap(col_name: str) -> Column:
        return F.sum(F.when(all_not_null("old", "new"), F.col(col_name))).over(
            Window.partitionBy("keyword")
        )

    in_ranges = F.col("timeframe").isin(old_period.timeframe, new_period.timeframe)
    single_keyword = filter_single_keyword_responses(
        filter_successful_responses(responses, None, options)
    ).filter(in_ranges)
    timelines = (
        repartition_for_latest(
            single_keyword, estimate_partitions_for_points(single_keyword), "keyword"
        )
        .groupBy("keyword")
        .agg(
            latest_timeline(old_period).alias("old"),
            latest_timeline(new_period).alias("new"),
        )
    )
    concatenated = timelines.select(
        "keyword",
        F.array_size("old").alias("n_old"),
        F.concat("old", "new").alias("timeline"),
    )
    points = explode_valid_points(concatenated).filter(~F.col("point.is_partial"))
    is_old = F.col("index") < F.col("n_old")
    values_by_date = (
        points.groupBy("keyword", "date")
        .agg(first_value(is_old).alias("old"), first_value(~is_old).alias("new"))
        .withColumns({"old_sum": sum_overlap("old"), "new_sum": sum_overlap("new")})
        .filter((F.col("old_sum") > 0) & (F.col("new_sum") > 0))
    )
    factor = F.try_divide("old_sum", "new_sum")
    return values_by_date.select(
        "keyword",
        "date",
        F.when(all_not_null("old"), "old").otherwise("new").alias("source"),
        F.coalesce(F.col("old").cast("double"), F.col("new") * factor).alias("value"),
        factor.alias("factor"),
    )


def refetch_drift(responses: DataFrame) -> DataFrame:
    """Measure score drift between consecutive successful responses to the same request."""
    successful = responses.filter(is_ok())
    pairs = _pair_consecutive_responses(successful)
    timelines = disable_broadcast(
        successful.select("response_id", "timeline").dropDuplicates(["response_id"])
    )
    paired_timelines = pairs.join(timelines, "response_id").join(
        timelines.toDF("previous_id", "previous"), "previous_id"
    )
    deduplicated = deduplicate_timeline(
        deduplicate_timeline(paired_timelines), "previous"
    )

    points = deduplicated.withColumn("previous_times", F.col("previous.ts")).withColumn(
        "point", F.explode_outer("timeline")
    )
    matching_index = (
        F.array_position("previous_times", F.col("point.ts")).cast("int") - 1
    )
    scores = points.withColumn(
        "previous_scores", F.get("previous", matching_index)["scores"]
    ).select(
        "*",
        F.posexplode_outer(F.slice("point.scores", 1, F.col("n_keywords"))).alias(
            "place", "score"
        ),
    )
    abs_change = F.abs(
        F.col("score").cast("bigint") - F.get("previous_scores", "place")
    )
    return scores.groupBy("response_id", "previous_id").agg(
        F.count(abs_change).alias("n_compared"),
        F.count_if(abs_change > 0).alias("n_changed"),
        F.max(abs_change).alias("max_change"),
    )


def _pair_consecutive_responses(responses: DataFrame) -> DataFrame:
    """Pair each response with the previous response to the same request.

    A self-join on a global row number avoids skew: even a heavily repeated request is distributed
    across many tasks.
    """
    fetches = responses.select(*REQUEST_KEY, "fetched_at", "response_id").distinct()
    sort_order = [F.xxhash64(*REQUEST_KEY), *REQUEST_KEY, "fetched_at", "response_id"]
    numbered = add_row_numbers(fetches, "position", sort_order)
    predecessors = numbered.select(
        *REQUEST_KEY,
        (F.col("position") + 1).alias("position"),
        F.col("response_id").alias("previous_id"),
    )
    return numbered.join(
        disable_broadcast(predecessors), ["position", *REQUEST_KEY]
    ).select("response_id", "previous_id", F.array_size("keywords").alias("n_keywords"))
