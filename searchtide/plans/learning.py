"""Queries that fit models on all keywords and save their evaluation metrics or learned parameters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.filters import columns_equal
from searchtide.models import (
    classification,
    forecast,
    imputation,
    settlement,
    shapes,
    similarity,
)
from searchtide.models.scoring import mean_absolute_errors
from searchtide.operators.matrices import monthly_profiles
from searchtide.plans.common import BOTH_YEARS, YEAR, new_reports
from searchtide.sources.inputs import Inputs
from searchtide.workspace import materialize


def approx_similar_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each keyword's five approximate nearest neighbours by 2020 monthly profile."""
    return similarity.find_similar_keywords(
        monthly_profiles(Inputs(spark, data_dir).facts(), YEAR)
    )


def cluster_seasonal_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords into eight clusters by 2020 monthly profile."""
    clusters = shapes.cluster_shapes(
        monthly_profiles(Inputs(spark, data_dir).facts(), YEAR)
    )
    new_reports(spark).save("mean_shapes", clusters.centres)
    return clusters.members


def classify_keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every keyword, training on keywords with exactly one category."""
    predictions = materialize(
        classification.classify_keywords(Inputs(spark, data_dir).facts())
    )
    new_reports(spark).save(
        "category_accuracy", classification.compute_test_accuracy(predictions)
    )
    return predictions


def forecast_monthly_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each keyword's monthly interest for Q4 2020, alongside the actual values."""
    facts = Inputs(spark, data_dir).facts()
    forecasts = forecast.forecast_monthly_interest(facts, date(YEAR, 10, 1))
    errors = mean_absolute_errors(forecasts, "actual", "forecast", "baseline")
    new_reports(spark).save("forecast_errors", errors)
    return forecasts


def impute_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing and held-out cells of the 2019 and 2020 month matrix."""
    estimates = imputation.impute_missing_months(
        Inputs(spark, data_dir).facts(), *BOTH_YEARS
    )
    errors = mean_absolute_errors(estimates, "actual", "estimate", "baseline")
    new_reports(spark).save("imputation_errors", errors)
    return estimates


def predict_settled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final value of each partial observation, training on weeks before July 2020."""
    feed = Inputs(spark, data_dir).feed()
    predictions = settlement.predict_settled_values(feed, test_from=date(YEAR, 7, 1))
    test_predictions = predictions.filter(columns_equal(split="test"))
    errors = mean_absolute_errors(
        test_predictions, "settled_value", "predicted", "partial_value"
    )
    new_reports(spark).save("settlement_errors", errors)
    return predictions
