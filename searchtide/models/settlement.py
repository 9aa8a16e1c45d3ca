"""Predict the settled (final) value of a partial observation.

A value read early in its week is underreported by a factor that depends on how much of the week has
elapsed. The model fits one correction factor per half-day age bucket.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import MICROS_PER_DAY, micros_between, utc_day
from searchtide.functions.filters import all_not_null
from searchtide.models.scoring import clamp_score
from searchtide.operators.feed import (
    OBSERVATION_KEY,
    complete_events,
    latest_settled_values,
)
from searchtide.operators.joins import join_lookup
from searchtide.workspace import materialize

# Fourteen half-day buckets, plus one for events that arrive after their week has ended.
_N_AGES = 15

# Prior strength, in score points, for shrinking each bucket's factor toward the global factor.
_PRIOR_POINTS = 50


def predict_settled_values(feed: DataFrame, test_from: date) -> DataFrame:
    """Return the ``predicted`` settled value for each partial event, with the actual value if known.

    Only events with an observation date before ``test_from`` are used for training.
    """
    half_days = F.floor(micros_between("ts", "arrived_at") / (MICROS_PER_DAY // 2))
    partial_events = (
        complete_events(feed)
        .filter("is_partial")
        .distinct()
        .withColumn(
            "age",
            F.least(F.greatest(half_days, F.lit(0)), F.lit(_N_AGES - 1)).cast("int"),
        )
    )
    settled = latest_settled_values(feed, "settled_value", *OBSERVATION_KEY)
    events = materialize(
        join_lookup(partial_events, settled, OBSERVATION_KEY, "left").select(
            "event_id",
            F.when(utc_day("ts") < test_from, "train").otherwise("test").alias("split"),
            F.col("value").alias("partial_value"),
            "settled_value",
            "age",
        )
    )
    train_df = events.filter(
        (F.col("split") == "train") & all_not_null("settled_value")
    )
    return events.withColumn("predicted", _fit_age_factors(train_df)).drop("age")


def _fit_age_factors(train_df: DataFrame) -> Column:
    sums = train_df.groupBy("age").agg(
        F.count("*"), F.sum("partial_value"), F.sum("settled_value")
    )
    totals_by_age = {age: totals for age, *totals in sums.collect()}
    if not totals_by_age:
        return F.lit(None).cast("double")
    n_examples, total_partial, total_settled = map(sum, zip(*totals_by_age.values()))
    if total_partial <= 0:
        return clamp_score(F.lit(total_settled / n_examples))

    def compute_factor(age: int) -> float:
        _, partial_sum, settled_sum = totals_by_age.get(age, (0, 0, 0))
        prior = _PRIOR_POINTS * total_settled / total_partial
        return (settled_sum + prior) / (max(partial_sum, 0) + _PRIOR_POINTS)

    factors = F.lit([compute_factor(age) for age in range(_N_AGES)])
    return clamp_score(F.col("partial_value") * F.get(factors, "age"))
