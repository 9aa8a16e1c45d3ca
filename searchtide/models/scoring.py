"""Blend simple predictors and evaluate predictions against actual values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.schemas import MAX_SCORE, MIN_SCORE

# The grid search tries blend weights in increments of 1 / _WEIGHT_STEPS.
_WEIGHT_STEPS = 5


def clamp_score(estimate: Column) -> Column:
    """Clamp an estimate to the valid score range."""
    return F.least(
        F.greatest(estimate, F.lit(float(MIN_SCORE))), F.lit(float(MAX_SCORE))
    )


def fit_blend(
    train_df: DataFrame, predictors: Sequence[str], target: str, group_key: Column
) -> Column:
    """Return the weighted mean of ``predictors`` with the lowest mean absolute error on ``train_df``.

    Weights are grid-searched for each value of ``group_key``, a low-cardinality integer column. Groups
    without training rows get equal weights. All candidates are scored in a single aggregation.
    """
    grid = product(range(_WEIGHT_STEPS + 1), repeat=len(predictors))
    candidates = [
        [n / _WEIGHT_STEPS for n in steps]
        for steps in grid
        if sum(steps) == _WEIGHT_STEPS
    ]

    def blend(weights: Sequence[float] | Column) -> Column:
        terms = [F.col(name) * weights[i] for i, name in enumerate(predictors)]
        return clamp_score(reduce(add, terms))

    trials = train_df.filter(all_not_null(target)).select(
        group_key.alias("case"),
        target,
        *predictors,
        F.posexplode(F.lit(candidates)).alias("no", "weights"),
    )
    # Round so that floating-point noise from task completion order cannot break ties between candidates.
    error = F.round(F.avg(F.abs(blend(F.col("weights")) - F.col(target))), 6)
    errors = trials.groupBy("case", "no").agg(error.alias("error")).collect()
    best_by_group = {
        row.case: row.no for row in sorted(errors, key=lambda row: (-row.error, row.no))
    }

    blended = blend([1 / len(predictors)] * len(predictors))
    for group, candidate_index in sorted(best_by_group.items()):
        blended = F.when(
            group_key == group, blend(candidates[candidate_index])
        ).otherwise(blended)
    return blended


def mean_absolute_errors(
    df: DataFrame, actual_col: str, *estimate_cols: str
) -> DataFrame:
    """Return one row with the count of non-null actual values and each estimate's mean absolute error."""
    errors = [
        F.avg(F.abs(F.col(name).cast("double") - F.col(actual_col)))
        for name in estimate_cols
    ]
    return df.filter(all_not_null(actual_col)).agg(
        F.count("*").alias("n_rows"),
        *[error.alias(f"{name}_error") for name, error in zip(estimate_cols, errors)],
    )
