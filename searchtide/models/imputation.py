"""Impute missing values in the keyword-by-month matrix.

Each estimate blends a linear interpolation of the nearest known months, a seasonal adjustment from
the same month's interpolation residuals in other years, and the keyword's mean. The weights are
fitted across all keywords on leave-one-out predictions of the known months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchtide.functions.dates import in_years, month_index_to_date, month_index
from searchtide.functions.filters import all_not_null
from searchtide.models.scoring import fit_blend
from searchtide.workspace import materialize

# Months at least this far from a known month share the same blend weights.
_FAR_MONTHS = 3


def impute_missing_months(
    facts: DataFrame,
    first_year: int,
    last_year: int,
    holdout_modulus: int = 10,
    min_known: int = 6,
) -> DataFrame:
    """Return an ``estimate`` for each missing month of keywords with at least ``min_known`` known months.

    For evaluation, months whose lowest id is a multiple of ``holdout_modulus`` are held out and
    imputed as well; their ``kind`` is ``held_out`` and they keep their ``actual`` value.
    ``baseline`` is the mean of the keyword's known months.
    """
    if min_known < 2:
        raise ValueError("Learning needs at least two known months per keyword")
    grid = _build_month_grid(facts, first_year, last_year, holdout_modulus, min_known)
    features = materialize(_add_predictors(grid))
    distance_bucket = F.least("distance", F.lit(_FAR_MONTHS))
    estimate = fit_blend(
        features, ["interpolated", "seasonal", "baseline"], "known", distance_bucket
    )
    return features.filter(~all_not_null("known")).select(
        "keyword",
        month_index_to_date(F.col("index")).alias("month"),
        F.when(all_not_null("actual"), "held_out").otherwise("missing").alias("kind"),
        "actual",
        "baseline",
        estimate.alias("estimate"),
    )


def _build_month_grid(
    facts: DataFrame,
    first_year: int,
    last_year: int,
    holdout_modulus: int,
    min_known: int,
) -> DataFrame:
    """Build one row per eligible keyword and month. ``known`` is the ``actual`` mean, or null if held out."""
    actual = F.avg("value")
    known = F.when(F.min("id") % holdout_modulus != 0, actual)
    monthly_means = (
        facts.filter(in_years(range(first_year, last_year + 1)) & all_not_null("value"))
        .groupBy("keyword", month_index().alias("index"))
        .agg(F.struct(actual.alias("actual"), known.alias("known")).alias("cell"))
    )
    keywords = monthly_means.groupBy("keyword").agg(
        F.map_from_entries(F.collect_list(F.struct("index", "cell"))).alias("cells"),
        F.count("cell.known").alias("n_known"),
    )
    return (
        keywords.filter(F.col("n_known") >= min_known)
        .withColumn(
            "index",
            F.explode(F.sequence(F.lit(first_year * 12), F.lit(last_year * 12 + 11))),
        )
        .withColumn("cell", F.try_element_at("cells", F.col("index")))
        .select("keyword", "index", "cell.*")
    )


def _add_predictors(grid: DataFrame) -> DataFrame:
    """Add leave-one-out predictors computed from the keyword's other known months."""

    def nearest_known(order: Column) -> Column:
        preceding = (
            Window.partitionBy("keyword")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(
            F.when(all_not_null("known"), F.struct("index", "known")), True
        ).over(preceding)

    def leave_one_out_mean(value: Column, window: WindowSpec) -> Column:
        total = F.sum(value).over(window) - F.zeroifnull(value)
        return F.try_divide(
            total, F.count(value).over(window) - value.isNotNull().cast("int")
        )

    neighbors = {
        "before": nearest_known(F.asc("index")),
        "after": nearest_known(F.desc("index")),
    }
    prev_gap = F.col("index") - F.col("before.index")
    next_gap = F.col("after.index") - F.col("index")
    interpolated = (
        F.col("before.known") * next_gap + F.col("after.known") * prev_gap
    ) / (prev_gap + next_gap)
    features = grid.withColumns(neighbors).select(
        *grid.columns,
        F.coalesce(interpolated, "before.known", "after.known").alias("interpolated"),
        F.least(prev_gap, next_gap).alias("distance"),
        leave_one_out_mean(F.col("known"), Window.partitionBy("keyword")).alias(
            "baseline"
        ),
    )
    month_window = Window.partitionBy("keyword", F.col("index") % 12)
    mean_residual = leave_one_out_mean(
        F.col("known") - F.col("interpolated"), month_window
    )
    # Interpolation is unreliable far from a known month, so use the same month's mean in other years there.
    seasonal = F.when(
        F.col("distance") < _FAR_MONTHS,
        F.col("interpolated") + F.zeroifnull(mean_residual),
    )
    return features.withColumn(
        "seasonal",
        F.coalesce(
            seasonal, leave_one_out_mean(F.col("known"), month_window), "baseline"
        ),
    )
