"""Test that sketches, samples and approximate nearest neighbours stay within their error bounds."""

import math

import numpy as np
import pytest

from searchtide.models.similarity import find_similar_keywords
from searchtide.operators.estimates import QUANTILES
from searchtide.plans import audits, totals
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_keyword_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT trend_type, year(date), month(date), count(DISTINCT keyword) FROM trend_facts
        WHERE value > 0 AND date IS NOT NULL AND trend_type IS NOT NULL
        GROUP BY trend_type, year(date), ROLLUP (month(date))
    """
    exact_counts = {
        row[:3]: row[3] for row in collect_tuples(run_sql(exact_sql, data_dir))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_tuples(totals.approx_active_keywords(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_total_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT year, trend_type, list(total ORDER BY total)
        FROM (SELECT year(date) AS year, trend_type, keyword, sum(value)::BIGINT AS total
              FROM trend_facts WHERE value IS NOT NULL GROUP BY ALL)
        WHERE year IS NOT NULL AND trend_type IS NOT NULL GROUP BY ALL
    """
    totals_by_group = {
        row[:2]: row[2] for row in collect_tuples(run_sql(exact_sql, data_dir))
    }
    for year, category, n_keywords, *estimates in collect_tuples(
        totals.approx_total_quantiles(spark, data_dir)
    ):
        sorted_totals = totals_by_group.pop((year, category))
        assert n_keywords == len(sorted_totals)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = [
                rank
                for rank, total in enumerate(sorted_totals, start=1)
                if total == estimate
            ]
            assert (
                min(abs(rank - quantile * n_keywords) for rank in ranks)
                <= 0.005 * n_keywords + 1
            )
    assert not totals_by_group


def test_stratified_sample_is_representative_ten_percent_per_category(spark, data_dir):
    exact_sql = """
        SELECT trend_type, keyword, coalesce(sum(value), 0)::BIGINT AS total FROM trend_facts
        WHERE trend_type IS NOT NULL GROUP BY ALL
    """
    samples = audits.sample_keywords_by_category(spark, data_dir).toArrow().to_pandas()
    for category, population in (
        run_sql(exact_sql, data_dir).to_pandas().groupby("trend_type")
    ):
        sample = samples[samples.trend_type == category]
        assert sorted(sample.draw_no) == list(
            range(1, math.ceil(len(population) / 10) + 1)
        )
        assert set(sample.n_keywords) == {len(population)} and sample.keyword.is_unique
        assert len(sample.merge(population)) == len(sample)
        for threshold in population.total.unique():
            cdf_diff = (sample.total < threshold).mean() - (
                population.total < threshold
            ).mean()
            assert abs(cdf_diff) <= 2.5 / math.sqrt(len(sample))


def validate_and_score_neighbours(profiles, neighbours_df):
    """Assert invariants and return the fraction of neighbours at most 0.02 below the k-th best correlation."""
    non_constant = {
        keyword: means for keyword, *means in profiles if len(set(means)) > 1
    }
    keyword_index = {keyword: i for i, keyword in enumerate(non_constant)}
    centred = np.array(list(non_constant.values()))
    centred -= centred.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    k = min(5, len(keyword_index) - 1)

    rows = sorted(collect_tuples(neighbours_df))
    assert [row[:2] for row in rows] == [
        (keyword, n + 1) for keyword in sorted(keyword_index) for n in range(k)
    ]
    n_hits = 0
    for start in range(0, len(rows), k):
        keywords, _, neighbours, scores = zip(*rows[start : start + k])
        assert len({keywords[0], *neighbours}) == k + 1 and list(scores) == sorted(
            scores, reverse=True
        )
        exact_scores = unit_vectors @ unit_vectors[keyword_index[keywords[0]]]
        assert (
            np.abs(
                exact_scores[[keyword_index[neighbour] for neighbour in neighbours]]
                - scores
            ).max()
            < 1e-9
        )
        n_hits += np.sum(scores >= np.partition(exact_scores, -k - 1)[-k - 1] - 0.02)
    return n_hits / len(rows)
