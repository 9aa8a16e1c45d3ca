"""Backfill the gaps found by ``series.series_gaps`` using responses to follow-up requests.

The service scales each response independently, so a gap is requested with a margin on both sides.
The dates on which the response overlaps the stored series determine the scale factor between them.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.dates import timeframe, utc_day
from searchtide.functions.filters import all_not_null
from searchtide.functions.tasks import (
    repartition_by_keys,
    repartition_by_quarter,
    estimate_num_partitions,
)
from searchtide.operators.dedup import first_by_id
from searchtide.operators.joins import join_on_keys_and_date, disable_broadcast
from searchtide.operators.responses import (
    filter_successful_responses,
    first_score,
    filter_single_keyword_responses,
    is_valid_point,
    get_latest_per_key,
    repartition_for_latest,
    estimate_partitions_for_points,
)
from searchtide.operators.series import DAYS_PER_WEEK
from searchtide.schemas import FACT_KEY
from searchtide.search import Locale, SearchOptions

DEFAULT_MARGIN_DAYS = 140

_SERIES_KEY = ["keyword", "trend_type"]
_GAP_KEY = [*_SERIES_KEY, "gap_start", "gap_end"]


def add_gap_timeframe(gaps: DataFrame, margin_days: int) -> DataFrame:
    """Return each gap with its request ``timeframe``, padded by ``margin_days`` on both sides."""
    padded_timeframe = timeframe(
        F.date_sub("gap_start", margin_days), F.date_add("gap_end", margin_days)
    )
    return gaps.select(*_GAP_KEY, padded_timeframe.alias("timeframe"))


def gap_requests(gaps: DataFrame, options: SearchOptions, locale: Locale) -> DataFrame:
    """Build deduplicated requests for the gaps, with all the parameters a client needs to send them."""
    request_params = {
        name: F.lit(value) for name, value in (asdict(options) | asdict(locale)).items()
    }
    return (
        gaps.select(F.array("keyword").alias("keywords"), "timeframe")
        .distinct()
        .withColumns(request_params)
    )


def fill_gaps(
    gaps: DataFrame, facts: DataFrame, responses: DataFrame, options: SearchOptions
) -> DataFrame:
    """Return the ``date``, ``value`` and ``factor`` of each non-partial point in a gap, with status ``filled``.

    The scale factor is the ratio of stored values to response scores, each summed over the overlapping dates.
    Both sums must be positive. A gap with no filled points yields one row, ``unanswered`` or ``unusable``.
    """
    single_keyword = filter_single_keyword_responses(
        filter_successful_responses(responses, None, options)
    )
    request_key = ["keyword", "timeframe"]
    num_partitions = max(
        estimate_num_partitions(facts), estimate_partitions_for_points(single_keyword)
    )
    latest = get_latest_per_key(
        repartition_for_latest(single_keyword, num_partitions, *request_key),
        request_key,
        timeline=F.col("timeline"),
    )
    gap_responses = gaps.join(
        disable_broadcast(_extract_settled_points(latest)), request_key, "left"
    )
    points = gap_responses.select(*_GAP_KEY, "is_answered", F.inline_outer("points"))

    valid_facts = repartition_by_quarter(
        facts.filter(all_not_null("date", "value", "trend_type")),
        num_partitions,
        *_SERIES_KEY,
    )
    stored = valid_facts.groupBy(*FACT_KEY, "quarter").agg(
        first_by_id().alias("stored")
    )
    joined = join_on_keys_and_date(
        repartition_by_quarter(points, num_partitions, *_SERIES_KEY).hint(
            "shuffle_hash"
        ),
        stored,
        _SERIES_KEY,
    )
    is_in_gap = F.col("date").between(F.col("gap_start"), F.col("gap_end"))
    # Group size is bounded: each gap has at most the points of a single response.
    gap_aggregates = (
        repartition_by_keys(joined, num_partitions, *_GAP_KEY)
        .groupBy(*_GAP_KEY, "is_answered")
        .agg(
            F.sum("stored").alias("stored_sum"),
            F.sum(F.when(all_not_null("stored"), F.col("score"))).alias("score_sum"),
            F.collect_list(F.when(is_in_gap, F.struct("date", "score"))).alias(
                "inside"
            ),
        )
    )

    stored_sum = F.col("stored_sum")
    score_sum = F.col("score_sum")

    def rescale_point(point: Column) -> Column:
        value = _rounded_quotient(
            point["score"] * stored_sum.cast("decimal(19)"), score_sum
        )
        return point.withField("value", value).withField(
            "factor", stored_sum / score_sum
        )

    filled_points = F.filter(
        F.transform("inside", rescale_point), lambda point: point["value"].isNotNull()
    )
    has_factor = (stored_sum > 0) & (score_sum > 0)
    exploded = gap_aggregates.select(
        *_GAP_KEY, "is_answered", F.inline_outer(F.when(has_factor, filled_points))
    )
    status = (
        F.when(all_not_null("value"), "filled")
        .when(F.col("is_answered"), "unusable")
        .otherwise("unanswered")
    )
    return exploded.select(*_GAP_KEY, "date", status.alias("status"), "value", "factor")


def open_gaps(fills: DataFrame, max_step_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Return the gaps remaining after ``fill_gaps``, as ``unanswered``, ``unusable`` or ``partly_filled``."""
    gap_window = Window.partitionBy(*_GAP_KEY).orderBy("date")
    start = F.coalesce(F.date_add(F.lag("date").over(gap_window), 1), "gap_start")
    end = F.coalesce(F.date_sub("date", 1), "gap_end")
    tail_start = F.when(F.lead("date").over(gap_window).isNull(), F.date_add("date", 1))
    intervals = fills.withColumns(
        {"start": start, "end": end, "tail_start": tail_start}
    ).select(
        *_SERIES_KEY,
        F.stack(F.lit(2), "start", "end", "tail_start", "gap_end").alias(
            "gap_start", "gap_end"
        ),
        F.when(all_not_null("date"), "partly_filled")
        .otherwise(F.col("status"))
        .alias("status"),
    )
    return intervals.filter(F.datediff("gap_end", "gap_start") + 2 > max_step_days)


def _extract_settled_points(series: DataFrame) -> DataFrame:
    """Extract each response's ``points``: the ``date`` and ``score`` of each date's first valid, non-partial point."""

    def to_date_score(point: Column) -> Column:
        return F.struct(
            utc_day(point["ts"]).alias("date"), first_score(point).alias("score")
        )

    def is_first_occurrence(point: Column, index: Column) -> Column:
        return F.array_position("points.date", point["date"]) == index + 1

    valid_points = F.filter(
        "timeline", lambda point: is_valid_point(point) & ~point["is_partial"]
    )
    points = series.select(
        "keyword", "timeframe", F.transform(valid_points, to_date_score).alias("points")
    )
    return points.withColumns(
        {"points": F.filter("points", is_first_occurrence), "is_answered": F.lit(True)}
    )


def _rounded_quotient(dividend: Column, positive_divisor: Column) -> Column:
    """Divide integers exactly, rounding half away from zero. Return null on 32-bit overflow."""
    numerator = 2 * F.abs(dividend) + positive_divisor
    denominator = 2 * positive_divisor
    magnitude = (numerator - numerator % denominator) / denominator
    return F.when(dividend < 0, -magnitude).otherwise(magnitude).try_cast("int")
