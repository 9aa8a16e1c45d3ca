"""Filter and deduplicate raw responses, and extract their timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import utc_day, utc_text
from searchtide.functions.filters import columns_equal, all_not_null
from searchtide.functions.tasks import repartition_by_keys, estimate_num_partitions
from searchtide.schemas import STATUS_OK
from searchtide.search import DEFAULT_OPTIONS, DateRange, SearchOptions


def is_ok() -> Column:
    return F.col("status") == STATUS_OK


def has_points() -> Column:
    """Return whether a response has a non-empty timeline. The result is never null."""
    return F.zeroifnull(F.array_size("timeline")) > 0


def recency() -> Column:
    """Return a sort key that orders responses by fetch time, breaking ties by response ID."""
    return F.struct("fetched_at", "response_id")


def first_score(point: Column) -> Column:
    return F.get(point["scores"], 0)


def scores_at(keyword_index: Column | int) -> Column:
    """Return each point's score at the zero-based ``keyword_index``, or null where it is missing."""
    return F.transform("timeline.scores", lambda scores: F.get(scores, keyword_index))


def is_valid_point(point: Column) -> Column:
    """Return whether a point in a single-keyword timeline has both a timestamp and a score."""
    return point["ts"].isNotNull() & first_score(point).isNotNull()


def attempts(
    responses: DataFrame,
    period: DateRange | None,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return responses of any status that match ``options`` and, if given, ``period``."""
    matching = responses.filter(
        columns_equal(geo=options.geo, cat=options.cat, gprop=options.gprop)
    )
    return (
        matching.filter(columns_equal(timeframe=period.timeframe))
        if period
        else matching
    )


def filter_successful_responses(
    responses: DataFrame,
    period: DateRange | None,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return successful responses that match ``options`` and, if given, ``period``."""
    return attempts(responses, period, options).filter(is_ok())


def filter_single_keyword_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with exactly one keyword, and add it as the ``keyword`` column."""
    single_keyword = responses.filter(F.array_size("keywords") == 1)
    return single_keyword.withColumn("keyword", F.get("keywords", 0)).filter(
        all_not_null("keyword")
    )


def explode_keywords(responses: DataFrame) -> DataFrame:
    """Return one row per response and distinct ``keyword``, with its first zero-based index as ``place``."""
    exploded = responses.select("*", F.posexplode("keywords").alias("place", "keyword"))
    return exploded.filter(
        F.array_position("keywords", F.col("keyword")) == F.col("place") + 1
    )


def explode_valid_points(series: DataFrame) -> DataFrame:
    """Explode single-keyword timelines into one row per valid ``point``, with ``index``, ``date`` and ``value``."""
    point = F.col("point")
    points = series.select("*", F.posexplode("timeline").alias("index", "point")).drop(
        "timeline"
    )
    return points.filter(is_valid_point(point)).withColumns(
        {"date": utc_day(point["ts"]), "value": first_score(point)}
    )


def get_latest_per_key(
    responses: DataFrame, keys: Sequence[str], **wanted: Column
) -> DataFrame:
    """Return the ``wanted`` expressions from the latest response for each key.

    Uses an aggregate rather than a window, so heavily repeated requests are reduced before the shuffle.
    """
    payload = F.struct(*[column.alias(name) for name, column in wanted.items()])
    candidates = responses.select(
        *keys, recency().alias("recency"), payload.alias("payload")
    )
    latest = candidates.groupBy(*keys).agg(
        F.max_by("payload", "recency").alias("payload")
    )
    return latest.select(*keys, "payload.*")


def estimate_partitions_for_points(responses: DataFrame) -> int:
    """Estimate the partition count needed for all timeline points, reading only their smallest field."""
    return estimate_num_partitions(responses, F.array_size("timeline.is_partial"))


def repartition_for_latest(
    responses: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Repartition single-keyword responses by ``keys``, for selecting the latest per keyword and timeframe.

    To avoid skew from repeated requests, rows are first salted and reduced to the latest per salted key.
    """
    if num_partitions == 1:
        return responses
    salted_key = ["keyword", "timeframe", "share"]
    salted = responses.withColumn(
        "share", F.pmod(F.xxhash64("response_id"), F.lit(num_partitions))
    )
    payload_cols = {
        name: F.col(name) for name in ("fetched_at", "response_id", "timeline")
    }
    return repartition_by_keys(
        get_latest_per_key(
            repartition_by_keys(salted, num_partitions, *salted_key),
            salted_key,
            **payload_cols,
        ),
        num_partitions,
        *keys,
    )


def get_latest_series(
    responses: DataFrame, period: DateRange, options: SearchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the ``timeline`` of the latest successful single-keyword response for each ``keyword``."""
    single_keyword = filter_single_keyword_responses(
        filter_successful_responses(responses, period, options)
    )
    return get_latest_per_key(single_keyword, ["keyword"], timeline=F.col("timeline"))


def deduplicate_timeline(
    responses: DataFrame, timeline_col: str = "timeline"
) -> DataFrame:
    """Keep the first point per timestamp in a timeline column, dropping points with a null timestamp."""

    def is_first_occurrence(point: Column, index: Column) -> Column:
        return F.array_position("_times", point["ts"]) == index + 1

    # With a null appended, the distinct count is size + 1 exactly when all timestamps are unique and non-null.
    num_distinct = F.array_size(F.array_distinct(F.array_append("_times", None)))
    is_clean = num_distinct == F.array_size("_times") + 1
    deduplicated = F.when(is_clean, F.col(timeline_col)).otherwise(
        F.filter(timeline_col, is_first_occurrence)
    )
    with_timestamps = responses.withColumn("_times", F.col(timeline_col)["ts"])
    return with_timestamps.withColumn(timeline_col, deduplicated).drop("_times")


def unpivot_responses(responses: DataFrame) -> DataFrame:
    """Return one typed row per successful response, point and keyword, omitting the partial flag."""
    successful = responses.filter(is_ok()).select("response_id", "keywords", "timeline")
    successful = repartition_by_keys(
        successful, estimate_partitions_for_points(successful), "response_id"
    )
    points = successful.dropDuplicates(["response_id"]).select(
        "response_id", "keywords", F.posexplode("timeline").alias("index", "point")
    )
    with_dates = points.withColumns(
        {"ts_text": utc_text("point.ts"), "date": utc_day("point.ts")}
    )
    return with_dates.select(
        "*", F.posexplode("keywords").alias("place", "keyword")
    ).select(
        "response_id",
        (F.col("index") + 1).alias("point_no"),
        (F.col("place") + 1).alias("keyword_no"),
        "keyword",
        "ts_text",
        "date",
        F.get("point.scores", "place").alias("value"),
    )


def unanswered_keywords(
    catalog_cells: DataFrame,
    responses: DataFrame,
    period: DateRange,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return catalog keywords that have no usable series for ``period``, with the ``reason``.

    ``never_asked`` and ``failed`` keywords should be requested or retried. ``empty`` and
    ``no_interest`` mean that the request succeeded but the service has no data.
    """
    has_interest = F.exists("timeline", lambda point: first_score(point) > 0)
    outcome = (
        F.when(~has_points(), "empty")
        .when(has_interest, "usable")
        .otherwise("no_interest")
    )
    keyword_attempts = filter_single_keyword_responses(
        attempts(responses, period, options)
    ).select(
        "keyword",
        "response_id",
        "fetched_at",
        F.when(is_ok(), outcome).alias("outcome"),
    )
    success_recency = F.when(F.col("outcome").isNotNull(), recency())
    attempt_summary = (
        keyword_attempts.distinct()
        .groupBy("keyword")
        .agg(
            F.count("*").alias("n_attempts"),
            F.coalesce(F.max_by("outcome", success_recency), F.lit("failed")).alias(
                "reason"
            ),
        )
    )
    catalog_keywords = catalog_cells.groupBy("keyword").agg(
        F.count("*").alias("n_cells")
    )
    return (
        catalog_keywords.join(attempt_summary, "keyword", "left")
        .fillna({"reason": "never_asked", "n_attempts": 0})
        .filter(F.col("reason") != "usable")
        .select("keyword", "reason", "n_cells", "n_attempts")
    )
