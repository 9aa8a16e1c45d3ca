"""Evaluate models on held-out data, against brute force, or on synthetic series with known components."""

from datetime import date, timedelta
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchtide.models.classification import classify_keywords, compute_test_accuracy
from searchtide.models.decomposition import decompose_series
from searchtide.models.forecast import forecast_monthly_interest
from searchtide.models.imputation import impute_missing_months
from searchtide.models.level_shifts import detect_level_shifts
from searchtide.models.scoring import mean_absolute_errors
from searchtide.models.settlement import predict_settled_values
from searchtide.models.shapes import cluster_shapes
from searchtide.plans import learning, series
from searchtide.plans.common import EVENTS_SQL, POINTS_SQL
from searchtide.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    make_facts,
    make_df,
    run_sql,
    collect_tuples,
)

MEANS_SQL = """
    SELECT keyword, date_trunc('month', date)::DATE AS month, avg(value) AS actual, min(id) AS first_id
    FROM trend_facts WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

WEEKS = [date(2018, 1, 7) + timedelta(weeks=n) for n in range(156)]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_points(spark, **series_by_keyword):
    rows = [
        (keyword, week, round(value))
        for keyword in series_by_keyword
        for week, value in zip(WEEKS, series_by_keyword[keyword])
    ]
    return make_df(spark, "keyword string, date date, value int", rows)


def assert_beats_baseline(
    df, actual_col, prediction_col, baseline_col, ratio, min_rows
):
    assert to_pandas(df)[prediction_col].between(0, 100).all()
    n_rows, model_mae, baseline_mae = mean_absolute_errors(
        df, actual_col, prediction_col, baseline_col
    ).first()
    assert n_rows < min_rows or model_mae <= ratio * baseline_mae


def test_forecasts(spark, data_dir):
    reference_sql = f"""
        SELECT keyword, month, actual, baseline
        FROM (SELECT keyword, make_date(2020, unnest([10, 11, 12]), 1) AS month, avg(actual) AS baseline
              FROM ({MEANS_SQL}) AS means WHERE means.month < '2020-10-01'
              GROUP BY keyword HAVING count(*) >= 6)
        LEFT JOIN ({MEANS_SQL}) USING (keyword, month)
    """
    forecasts = learning.forecast_monthly_interest(spark, data_dir)
    assert assert_matches_sql(forecasts.drop("forecast"), reference_sql, data_dir)
    assert_beats_baseline(
        forecasts, "actual", "forecast", "baseline", ratio=0.75, min_rows=500
    )


def test_queries_save_metrics_and_cluster_centroids(
    spark, small_dir, reports, monkeypatch
):
    monkeypatch.setattr(learning, "new_reports", lambda _spark: reports)
    pdf = to_pandas(learning.forecast_monthly_interest(spark, small_dir)).dropna()
    errors = [
        float((pdf[column] - pdf.actual).abs().mean())
        for column in ("forecast", "baseline")
    ]
    assert_rows(reports.read("forecast_errors"), [(len(pdf), *errors)])

    pdf = to_pandas(
        learning.classify_keyword_category(spark, small_dir).where("split = 'test'")
    )
    accuracy = float((pdf.label == pdf.predicted).mean())
    assert_rows(reports.read("category_accuracy"), [(len(pdf), accuracy)])

    clusters = to_pandas(learning.cluster_seasonal_shapes(spark, small_dir)).groupby(
        "cluster"
    )["shape"]
    centroids = [
        (cluster, len(shapes), *np.stack(shapes).mean(axis=0).tolist())
        for cluster, shapes in clusters
    ]
    assert_rows(reports.read("mean_shapes"), centroids)


def test_future_data_does_not_leak_into_forecast(spark, small_dir):
    facts = Inputs(spark, small_dir).facts()
    perturbed_df = facts.withColumn(
        "value", F.expr("if(date >= '2020-10-01', 100 - value, value)")
    )
    before, after = (
        forecast_monthly_interest(df, date(2020, 10, 1)) for df in (facts, perturbed_df)
    )
    assert collect_multiset(before.drop("actual")) == collect_multiset(
        after.drop("actual")
    )


def test_imputation(spark, data_dir):
    reference_sql = f"""
        SELECT keyword, month, if(actual IS NULL, 'missing', 'held_out') AS kind, actual, baseline
        FROM (SELECT keyword, (DATE '2019-01-01' + to_months(unnest(range(24))))::DATE AS month,
                     avg(actual) AS baseline
              FROM ({MEANS_SQL}) AS means WHERE year(means.month) IN (2019, 2020) AND first_id % 10 <> 0
              GROUP BY keyword HAVING count(*) >= 6)
        LEFT JOIN ({MEANS_SQL}) USING (keyword, month) WHERE coalesce(first_id, 0) % 10 = 0
    """
    estimates = learning.impute_missing_months(spark, data_dir)
    assert assert_matches_sql(estimates.drop("estimate"), reference_sql, data_dir)
    assert_beats_baseline(
        estimates, "actual", "estimate", "baseline", ratio=0.7, min_rows=500
    )


def test_held_out_months_do_not_leak_into_imputation(spark, small_dir):
    facts = Inputs(spark, small_dir).facts().where("value IS NOT NULL")
    is_held_out = "min(id) OVER (PARTITION BY keyword, trunc(date, 'month')) % 10 = 0"
    perturbed_df = facts.withColumn(
        "value", F.expr(f"if({is_held_out}, 100 - value, value)")
    )
    before, after = (
        impute_missing_months(df, 2019, 2020).drop("actual")
        for df in (facts, perturbed_df)
    )
    assert collect_multiset(before) == collect_multiset(after)


def test_settled_values(spark, data_dir):
    reference_sql = f"""
        SELECT event_id, if(date < '2020-07-01', 'train', 'test') AS split, value AS partial_value,
               arg_max(value, (arrived_at, event_id)) FILTER (NOT is_partial)
                   OVER (PARTITION BY keyword, trend_type, ts) AS settled_value
        FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL AND value IS NOT NULL AND trend_type IS NOT NULL
        QUALIFY is_partial
    """
    predictions = learning.predict_settled_values(spark, data_dir)
    assert assert_matches_sql(predictions.drop("predicted"), reference_sql, data_dir)
    test_df = predictions.where("split = 'test'")
    assert_beats_baseline(
        test_df, "settled_value", "predicted", "partial_value", ratio=0.3, min_rows=100
    )


def test_settled_value_predictions_are_null_without_training_data(spark, small_dir):
    predictions = predict_settled_values(
        Inputs(spark, small_dir).feed(), test_from=date(2000, 1, 1)
    )
    assert set(collect_tuples(predictions.select("split", "predicted"))) == {
        ("test", None)
    }


def test_labels_and_splits(spark, data_dir):
    reference_sql = """
        SELECT keyword, if(count(DISTINCT trend_type) = 1, max(trend_type), NULL) AS label,
               if(label IS NULL, 'unlabelled', if(min(id) % 5 = 0, 'test', 'train')) AS split
        FROM trend_facts GROUP BY keyword
    """
    predictions = learning.classify_keyword_category(spark, data_dir)
    assert_matches_sql(predictions.drop("predicted"), reference_sql, data_dir)
    pdf = to_pandas(predictions)
    assert set(pdf.predicted) <= set(pdf.label[pdf.split == "train"])


@pytest.mark.parametrize(
    ("tables", "margin"), [("medium_dir", 0.1), ("large_dir", 0.3)]
)
def test_classifier_beats_majority_class_baseline(spark, request, tables, margin):
    predictions = learning.classify_keyword_category(
        spark, request.getfixturevalue(tables)
    )
    pdf = to_pandas(predictions)
    majority_class = pdf.label[pdf.split == "train"].mode()[0]
    baseline_accuracy = (pdf.label[pdf.split == "test"] == majority_class).mean()
    assert (
        compute_test_accuracy(predictions).first().accuracy
        >= baseline_accuracy + margin
    )


def test_classifier_fits_on_training_split_only(spark):
    rows = [
        ("phim hay", None, 1, "Film"),
        ("PHÍM mới", None, 1, "Film"),
        ("giá vàng", None, 1, "Money"),
        ("giá vàng", None, 1, None),
        ("xem vàng giá", None, 1, "Held out"),
        ("xem", None, 1, None),
    ]
    predictions = classify_keywords(make_facts(spark, rows), smoothing=1.0).where(
        "split <> 'train'"
    )
    assert_rows(
        predictions.select("keyword", "predicted"),
        [("xem vàng giá", "Money"), ("xem", "Film")],
    )
    assert collect_tuples(classify_keywords(make_facts(spark, rows[-1:]))) == [
        ("xem", None, "unlabelled", None)
    ]


def test_seasonal_shape_clustering(spark, data_dir):
    assignments = to_pandas(
        learning.cluster_seasonal_shapes(spark, data_dir)
    ).set_index("keyword")
    complete_series_sql = f"""
        SELECT keyword, list(actual ORDER BY month) FROM ({MEANS_SQL}) WHERE year(month) = 2020
        GROUP BY keyword HAVING count(*) = 12 AND sum(actual) > 0
    """
    means = dict(collect_tuples(run_sql(complete_series_sql, data_dir)))
    assert sorted(assignments.index) == sorted(means) and set(
        assignments.cluster
    ) <= set(range(8))
    shapes = np.stack(assignments["shape"])
    assert np.allclose(
        shapes,
        [
            np.array(means[keyword]) / sum(means[keyword])
            for keyword in assignments.index
        ],
    )

    def compute_squared_distances(labels):
        centroids = np.array([shapes[labels == label].mean(axis=0) for label in labels])
        return ((shapes[:, None] - centroids) ** 2).sum(axis=2)

    centroid_distances = compute_squared_distances(assignments.cluster.to_numpy())
    assert np.allclose(assignments.distance, centroid_distances.diagonal())
    assert (
        np.mean(centroid_distances.diagonal() <= centroid_distances.min(axis=1)) >= 0.98
    )
    assert (
        assignments.distance.sum()
        <= 0.8 * compute_squared_distances(shapes.argmax(axis=1) // 3).trace()
    )


def sum_squared_deviations(values):
    return sum(value * value for value in values) - sum(values) ** 2 / len(values)


@cache
def least_cost(values):
    change_points = range(8, len(values) - 7)
    split_costs = [
        least_cost(values[:i]) + 2000 + sum_squared_deviations(values[i:])
        for i in change_points
    ]
    return min([sum_squared_deviations(values), *split_costs])


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_level_shifts_are_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments = to_pandas(series.detect_level_shifts(spark, data_dir)).sort_values(
        "segment_no"
    )
    series_sql = f"""
        SELECT keyword, list(date ORDER BY date), list(value ORDER BY date) FROM ({POINTS_SQL}) GROUP BY 1
    """
    for keyword, dates, values in collect_tuples(run_sql(series_sql, data_dir)):
        start, cost = 0, -2000
        for segment_no, segment in enumerate(
            segments[segments.keyword == keyword].itertuples(), start=1
        ):
            end = start + segment.n_points
            assert segment[2:5] == (segment_no, dates[start], dates[end - 1])
            assert segment.n_points >= min(8, len(values))
            assert segment.mean_value == pytest.approx(np.mean(values[start:end]))
            start, cost = end, cost + 2000 + sum_squared_deviations(values[start:end])
        assert start == len(values)
        assert cost == pytest.approx(least_cost(tuple(values)), rel=1e-9)


def test_change_point_requires_gain_above_penalty(spark):
    series_by_keyword = {
        "step": [10] * 8 + [40] * 8,
        "slight": [10] * 8 + [30] * 8,
        "short": [0] * 8 + [99] * 7,
    }
    segments = detect_level_shifts(make_points(spark, **series_by_keyword)).select(
        "keyword", "segment_no", "n_points"
    )
    assert_rows(
        segments, [("step", 1, 8), ("step", 2, 8), ("slight", 1, 16), ("short", 1, 15)]
    )


def test_detects_small_shift_after_extreme_shift(spark):
    int32_max = 2**31 - 1
    segments = detect_level_shifts(
        make_points(spark, huge=[0] * 20 + [int32_max] * 60 + [int32_max - 9] * 60)
    )
    assert_rows(segments.select("segment_no", "n_points"), [(1, 20), (2, 60), (3, 60)])


def test_decomposition_components_sum_to_value(spark, data_dir):
    components = series.decompose_series(spark, data_dir)
    assert_matches_sql(
        components.select("keyword", "date", "value"), POINTS_SQL, data_dir
    )
    pdf = to_pandas(components)
    assert np.allclose(pdf.trend + pdf.seasonal + pdf.burst + pdf.remainder, pdf.value)
    assert (pdf.burst >= 0).all()


def test_decomposition_recovers_known_components_despite_gaps(spark):
    weeks = np.arange(len(WEEKS))
    trend = 25 + 20 * weeks / len(weeks)
    seasonal = 12 * np.cos(2 * np.pi * weeks / 52.18) + 5 * np.sin(
        4 * np.pi * weeks / 52.18
    )
    burst = np.where(np.isin(weeks, [30, 100, 101]), 40, 0)
    noise = np.random.default_rng(0).normal(0, 1.5, len(weeks))
    points = make_points(spark, made=trend + seasonal + burst + noise)

    is_observed = ~np.isin(weeks, range(60, 68))
    points_with_gap = points.where(~F.col("date").between(WEEKS[60], WEEKS[67]))
    components = to_pandas(decompose_series(points_with_gap)).sort_values("date")
    assert np.abs(components.trend - trend[is_observed]).max() < 1.5
    assert np.abs(components.seasonal - seasonal[is_observed]).max() < 1.5
    assert list(components.burst > 0) == list(burst[is_observed] > 0)


def test_noise_and_level_shifts_are_not_detected_as_seasonality(spark):
    noise = np.random.default_rng(0).normal(50, 5, 156)
    series_by_keyword = {
        "noise": noise,
        "shift in two years": noise[:104] + np.repeat([-30, 30], [40, 64]),
        "shift in three years": noise + np.repeat([-30, 30], [52, 104]),
    }
    components = to_pandas(decompose_series(make_points(spark, **series_by_keyword)))
    assert (components.seasonal == 0).all()
    assert components.trend[components.keyword == "noise"].between(47, 53).all()


def test_short_series_have_trend_but_no_seasonality(spark):
    bell_curve = 30 + 40 * np.exp(-(((np.arange(52) - 26) / 8) ** 2))
    components = to_pandas(
        decompose_series(
            make_points(spark, hump=bell_curve, single=[7], pair=[3, 9], flat=[5] * 20)
        )
    )
    assert (components.seasonal == 0).all() and (components.burst == 0).all()
    assert np.abs(components.trend - components.value).max() < 3
