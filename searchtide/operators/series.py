"""Time series analysis per keyword.

Most functions take ``points`` as returned by ``dedup.get_keyword_points``: one row per keyword and
day, so window size is bounded by the number of calendar days, however often a keyword was reloaded.
The points are already partitioned by keyword into partitions of bounded size, and every aggregation
and window here preserves that partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchtide.functions.arrays import array_median
from searchtide.functions.dates import in_years, month_start, timeframe
from searchtide.functions.filters import all_not_null
from searchtide.functions.tasks import (
    repartition_by_keys,
    repartition_by_quarter,
    estimate_num_partitions,
)
from searchtide.operators.dedup import get_keyword_points
from searchtide.operators.leaderboards import top_keywords
from searchtide.schemas import FACT_KEY

DAYS_PER_WEEK = 7


def moving_average(points: DataFrame, days: int = 28) -> DataFrame:
    """Add the trailing average over the ``days`` ending on each date, ignoring missing days."""
    trailing_window = _day_range_window(1 - days, 0)
    return points.withColumns(
        {
            "n_points": F.count("*").over(trailing_window).cast("int"),
            "mean_value": F.avg("value").over(trailing_window),
        }
    )


def interest_spikes(
    points: DataFrame,
    history_days: int = 84,
    min_history: int = 6,
    min_ratio: float = 2.0,
    min_increase: float = 20.0,
) -> DataFrame:
    """Return points far above the keyword's median over the preceding ``history_days``."""
    with_history = points.withColumn(
        "history", F.collect_list("value").over(_day_range_window(-history_days, -1))
    )
    with_baseline = with_history.select(
        *points.columns,
        array_median(F.col("history")).alias("baseline"),
        F.array_size("history").alias("n_history"),
    )
    threshold = F.greatest(
        F.col("baseline") * min_ratio, F.col("baseline") + min_increase
    )
    return with_baseline.filter(
        (F.col("n_history") >= min_history) & (F.col("value") >= threshold)
    )


def series_gaps(facts: DataFrame, max_step_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Find gaps in each stored series, with the ``timeframe`` needed to backfill them."""
    series_keys = ["keyword", "trend_type"]
    num_partitions = estimate_num_partitions(facts)
    observed = facts.filter(all_not_null("date", "value", "trend_type")).select(
        *FACT_KEY
    )
    dates = repartition_by_keys(
        repartition_by_quarter(observed, num_partitions, *series_keys)
        .distinct()
        .drop("quarter"),
        num_partitions,
        *series_keys,
    )
    previous_date = F.lag("date").over(Window.partitionBy(*series_keys).orderBy("date"))
    with_previous = dates.withColumn("previous", previous_date)
    start = F.date_add("previous", 1)
    end = F.date_sub("date", 1)
    return with_previous.filter(F.datediff("date", "previous") > max_step_days).select(
        "keyword",
        "trend_type",
        start.alias("gap_start"),
        end.alias("gap_end"),
        (F.datediff(end, start) + 1).alias("n_days"),
        timeframe(start, end).alias("timeframe"),
    )


def resample_to_weeks(points: DataFrame) -> DataFrame:
    """Average each keyword by week (starting Sunday), linearly interpolating missing weeks."""
    week_start = F.date_sub("date", F.dayofweek("date") - 1).alias("week")
    weekly_means = points.groupBy("keyword", week_start).agg(
        F.count("*").cast("int").alias("n_points"), F.avg("value").alias("value")
    )
    keyword_window = Window.partitionBy("keyword").orderBy("week")
    weeks_to_next = (
        F.datediff(F.lead("week").over(keyword_window), "week") / DAYS_PER_WEEK
    ).cast("int")
    intervals = weekly_means.withColumns(
        {
            "n_steps": F.coalesce(weeks_to_next, F.lit(1)),
            "rise": F.zeroifnull(F.lead("value").over(keyword_window) - F.col("value")),
        }
    )
    step = F.col("step")
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_steps") - 1))
    ).select(
        "keyword",
        F.date_add("week", step * DAYS_PER_WEEK).alias("week"),
        F.when(step == 0, F.col("n_points")).otherwise(0).alias("n_points"),
        (F.col("value") + F.col("rise") * step / F.col("n_steps")).alias("value"),
    )


def seasonal_index(points: DataFrame) -> DataFrame:
    """Compute each keyword's mean per month of the year, relative to the average of those means."""
    monthly_means = points.groupBy("keyword", F.month("date").alias("month_no")).agg(
        F.count("*").alias("n_points"), F.avg("value").alias("mean_value")
    )
    baseline = F.avg("mean_value").over(Window.partitionBy("keyword"))
    return monthly_means.withColumn(
        "season_index", F.try_divide("mean_value", baseline)
    )


def prorate_weeks_to_months(points: DataFrame) -> DataFrame:
    """Compute monthly totals, prorating each value evenly over the days it covers.

    A point covers a week, or less if the next point comes sooner, so it spans at most two months.
    """
    next_date = F.lead("date").over(Window.partitionBy("keyword").orderBy("date"))
    days_covered = F.least(F.datediff(next_date, "date"), F.lit(DAYS_PER_WEEK))
    intervals = points.withColumn("covered", days_covered).withColumns(
        {
            "own_month": month_start(),
            "own_days": F.least("covered", F.datediff(F.last_day("date"), "date") + 1),
        }
    )
    month_segments = intervals.select(
        "keyword",
        "value",
        "covered",
        F.stack(
            F.lit(2),
            F.col("own_month"),
            F.col("own_days"),
            F.date_add("date", F.col("own_days")),
            F.col("covered") - F.col("own_days"),
        ).alias("month", "days"),
    )
    prorated_value = F.col("value").cast("double") * F.col("days") / F.col("covered")
    return (
        month_segments.filter(F.col("days") > 0)
        .groupBy("keyword", "month")
        .agg(
            F.sum("days").cast("int").alias("n_days"),
            F.sum(prorated_value).alias("total"),
        )
    )


def trend_slopes(points: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares line per keyword: daily slope, intercept at ``origin`` and ``r_squared``."""
    day_offset = F.datediff("date", F.lit(origin))
    regressions = points.groupBy("keyword").agg(
        F.count("*").alias("n_points"),
        F.when(_is_non_constant("value"), F.regr_slope("value", day_offset))
        .otherwise(0.0)
        .alias("slope"),
        F.regr_intercept("value", day_offset).alias("intercept"),
        F.pow(_safe_correlation(F.col("value"), day_offset), 2).alias("r_squared"),
    )
    return regressions.filter(F.col("n_points") >= 2)


def correlate_with_leaders(
    facts: DataFrame, year: int, k: int = 5, min_dates: int = 26
) -> DataFrame:
    """Correlate every keyword with each of a year's top ``k`` keywords over their common dates."""
    observed = facts.filter(in_years([year]) & all_not_null("value"))
    leaders = top_keywords(observed, k)
    leader_facts = observed.join(F.broadcast(leaders), "keyword", "left_semi")
    # Both broadcasts are small: at most k leaders, and at most k leader points per day of the year.
    leader_points = get_keyword_points(leader_facts, n_tasks=1).toDF(
        "leader", "date", "leader_value"
    )
    # Points are partitioned by keyword before the join fans them out by a factor of k.
    pairs = get_keyword_points(observed).join(F.broadcast(leader_points), "date")
    return (
        pairs.filter(F.col("keyword") != F.col("leader"))
        .groupBy("leader", "keyword")
        .agg(
            F.count("*").cast("int").alias("n_dates"),
            _safe_correlation(F.col("value"), F.col("leader_value")).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_dates") >= min_dates)
    )


def collect_series_arrays(points: DataFrame) -> DataFrame:
    """Return one row per keyword with date-ordered arrays of epoch ``days`` and ``values``."""
    sorted_points = F.sort_array(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "value"))
    )
    series = points.groupBy("keyword").agg(sorted_points.alias("points"))
    return series.select(
        "keyword",
        F.col("points.day").alias("days"),
        F.col("points.value").alias("values"),
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def _is_non_constant(column: Column | str) -> Column:
    """Check that min and max differ, as the floating-point variance of equal values may be nonzero."""
    return F.min(column) != F.max(column)


def _safe_correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation, returning null instead of failing if either input is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
