"""Forecast each keyword's monthly mean.

The forecast blends three simple predictors: the recent level, the last observed month, and the same
month of the previous year scaled by recent year-over-year growth. The weights are fitted across all
keywords by backtesting from earlier forecast origins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.arrays import array_mean, array_median
from searchtide.functions.dates import month_index_to_date, month_index
from searchtide.functions.filters import all_not_null
from searchtide.models.scoring import fit_blend
from searchtide.workspace import materialize

_RECENT_MONTHS = 6
_N_BACKTESTS = 2

# Added to the numerator and denominator to keep ratios stable for months near zero.
_RATIO_SMOOTHING = 5.0


def forecast_monthly_interest(
    facts: DataFrame, first_month: date, n_months: int = 3, min_history: int = 6
) -> DataFrame:
    """Return a ``forecast`` for ``n_months`` starting at ``first_month``, fitted only on earlier rows.

    Only keywords with at least ``min_history`` earlier months are included. ``baseline`` is the mean
    of those months, and ``actual`` is the observed mean of the forecast month, if available.
    """
    if not 1 <= n_months <= 12 or min_history < 1:
        raise ValueError(
            "Forecasts reach from 1 to 12 months ahead and need some history"
        )
    monthly_means = (
        facts.filter(all_not_null("date", "value"))
        .groupBy("keyword", month_index().alias("index"))
        .agg(F.avg("value").alias("mean"))
    )
    sorted_months = F.sort_array(F.collect_list(F.struct("index", "mean")))
    histories = materialize(
        monthly_means.groupBy("keyword").agg(sorted_months.alias("months"))
    )

    origin = month_index(F.lit(first_month))
    backtest_origins = [origin - n_months * i for i in range(1, _N_BACKTESTS + 1)]
    group_key = F.col("ahead") * 2 + F.col("has_last_year").cast("int")
    backtests = _build_predictors(histories, backtest_origins, n_months, min_history)
    forecast = fit_blend(
        backtests, ["level", "latest", "seasonal"], "actual", group_key
    )
    return _build_predictors(histories, [origin], n_months, min_history).select(
        "keyword", "month", "actual", "baseline", forecast.alias("forecast")
    )


def _build_predictors(
    histories: DataFrame, origins: list[Column], n_months: int, min_history: int
) -> DataFrame:
    """Build predictors per keyword, origin and horizon. Only ``actual`` uses data from the origin onward."""

    def smoothed_prior_year_mean(index: Column) -> Column:
        return F.try_element_at("means", index - 12) + _RATIO_SMOOTHING

    origin_histories = (
        histories.withColumn("means", F.map_from_entries("months"))
        .withColumn("origin", F.explode(F.array(*origins)))
        .withColumn(
            "past", F.filter("months", lambda month: month["index"] < F.col("origin"))
        )
        .filter(F.array_size("past") >= min_history)
        .withColumn("recent", F.slice(F.reverse("past"), 1, _RECENT_MONTHS))
    )
    yoy_ratios = F.transform(
        "recent",
        lambda month: F.try_divide(
            month["mean"] + _RATIO_SMOOTHING, smoothed_prior_year_mean(month["index"])
        ),
    )
    summaries = origin_histories.withColumn(
        "ratios", F.array_compact(yoy_ratios)
    ).select(
        "keyword",
        "origin",
        "means",
        array_mean(F.col("past.mean")).alias("baseline"),
        array_median(F.col("recent.mean")).alias("level"),
        F.get("recent.mean", 0).alias("latest"),
        F.coalesce(array_median(F.col("ratios")), F.lit(1.0)).alias("growth"),
    )
    target_index = F.col("origin") + F.col("ahead")
    seasonal = (
        smoothed_prior_year_mean(target_index) * F.col("growth") - _RATIO_SMOOTHING
    )
    return summaries.withColumn(
        "ahead", F.explode(F.lit(list(range(n_months))))
    ).withColumns(
        {
            "month": month_index_to_date(target_index),
            "actual": F.try_element_at("means", target_index),
            "has_last_year": seasonal.isNotNull(),
            "seasonal": F.coalesce(seasonal, F.col("baseline")),
        }
    )
