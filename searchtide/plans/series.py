"""Plans that analyze each keyword's stored time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.jobs import refetching
from searchtide.models import decomposition, level_shifts
from searchtide.operators import series
from searchtide.operators.dedup import get_keyword_points
from searchtide.plans.common import (
    POINTS_SQL,
    YEAR,
    YEAR_RANGE,
    copy_fact_table,
    new_reports,
)
from searchtide.plans.reports import top_totals_sql
from searchtide.sources.inputs import Inputs


def _read_keyword_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_keyword_points(Inputs(spark, data_dir).facts())


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's series with its trailing four-week moving average."""
    return series.moving_average(_read_keyword_points(spark, data_dir))


MOVING_AVERAGE_SQL = f"""
    SELECT *, (count(*) OVER weeks)::INT AS n_points, avg(value) OVER weeks AS mean_value
    FROM ({POINTS_SQL})
    WINDOW weeks AS (PARTITION BY keyword ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
"""


def interest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes relative to each keyword's median over the preceding twelve weeks."""
    return series.interest_spikes(_read_keyword_points(spark, data_dir))


INTEREST_SPIKES_SQL = f"""
    SELECT *, median(value::DOUBLE) OVER history AS baseline,
           (count(*) OVER history)::INT AS n_history
    FROM ({POINTS_SQL})
    WINDOW history AS (PARTITION BY keyword ORDER BY date
                       RANGE BETWEEN INTERVAL 84 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY n_history >= 6 AND value >= 2 * baseline AND value >= baseline + 20
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the stored series and the date ranges to refetch."""
    return series.series_gaps(Inputs(spark, data_dir).facts())


SERIES_GAPS_SQL = """
    SELECT keyword, trend_type, date + 1 AS gap_start, next_date - 1 AS gap_end,
           (next_date - date - 1)::INT AS n_days, gap_start || ' ' || gap_end AS timeframe
    FROM (SELECT *, lead(date) OVER (PARTITION BY keyword, trend_type ORDER BY date) AS next_date
          FROM trend_facts WHERE date IS NOT NULL AND value IS NOT NULL AND trend_type IS NOT NULL)
    WHERE next_date - date > 7
"""


def refetch_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the stored series from refetched responses, rescaled to match the stored values."""
    responses = Inputs(spark, data_dir).gap_responses()
    return refetching.refetch_series_gaps(
        copy_fact_table(spark, data_dir), responses, new_reports(spark)
    )


REFETCH_SERIES_GAPS_SQL = f"""
    WITH latest AS (
        SELECT keywords, timeframe AS asked, response_id, timeline FROM gap_responses
        WHERE status = 'ok' AND geo = 'VN' AND cat = 0 AND gprop = ''
        QUALIFY row_number() OVER (
            PARTITION BY keywords, timeframe ORDER BY fetched_at DESC, response_id DESC) = 1),
    gaps AS (
        SELECT * FROM ({SERIES_GAPS_SQL})
        LEFT JOIN latest ON keywords = [keyword] AND asked = (gap_start - 140) || ' ' || (gap_end + 140)),
    points AS (
        SELECT keyword, trend_type, gap_start, gap_end, timezone('UTC', point.ts)::DATE AS date,
               point.scores[1] AS score
        FROM (SELECT *, unnest(timeline) AS point, generate_subscripts(timeline, 1) AS point_no FROM gaps)
        WHERE NOT point.is_partial AND point.ts IS NOT NULL AND score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY keyword, trend_type, gap_start, date ORDER BY point_no) = 1),
    stored AS (
        SELECT keyword, date, trend_type, first(value ORDER BY id) AS value
        FROM trend_facts WHERE value IS NOT NULL GROUP BY ALL),
    sums AS (
        SELECT keyword, trend_type, gap_start, sum(value) AS stored_sum, sum(score) AS score_sum
        FROM points JOIN stored USING (keyword, date, trend_type)
        GROUP BY ALL HAVING stored_sum > 0 AND score_sum > 0),
    fills AS (
        SELECT keyword, trend_type, gap_start, date, stored_sum / score_sum AS factor,
               sign(score) * ((2 * abs(score * stored_sum) + score_sum) // (2 * score_sum)) AS value
        FROM points JOIN sums USING (keyword, trend_type, gap_start)
        WHERE date BETWEEN gap_start AND gap_end AND try_cast(value AS INT) IS NOT NULL)
    SELECT keyword, trend_type, gap_start, date,
           CASE WHEN date IS NOT NULL THEN 'filled' WHEN response_id IS NULL THEN 'unanswered'
                ELSE 'unusable' END AS status,
           value::INT AS value, factor
    FROM gaps LEFT JOIN fills USING (keyword, trend_type, gap_start)
"""


def resample_to_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each keyword's daily and weekly points to weekly frequency, interpolating gaps."""
    return series.resample_to_weeks(_read_keyword_points(spark, data_dir))


RESAMPLE_TO_WEEKS_SQL = f"""
    WITH weeks AS (
        SELECT keyword, date - dayofweek(date)::INT AS week, count(*) AS n_points, avg(value) AS value
        FROM ({POINTS_SQL}) GROUP BY ALL),
    grid AS (
        SELECT keyword, unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week
        FROM weeks GROUP BY keyword)
    SELECT grid.keyword, grid.week, if(a.week = b.week, a.n_points, 0)::INT AS n_points,
           a.value + (b.value - a.value) * (grid.week - a.week) / greatest(b.week - a.week, 1) AS value
    FROM grid ASOF JOIN weeks a ON grid.keyword = a.keyword AND grid.week >= a.week
              ASOF JOIN weeks b ON grid.keyword = b.keyword AND grid.week <= b.week
"""


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's mean per calendar month, relative to the average of those means."""
    return series.seasonal_index(_read_keyword_points(spark, data_dir))


SEASONAL_INDEX_SQL = f"""
    SELECT *, mean_value / nullif(avg(mean_value) OVER (PARTITION BY keyword), 0) AS season_index
    FROM (SELECT keyword, month(date)::INT AS month_no, count(*) AS n_points,
                 avg(value) AS mean_value
          FROM ({POINTS_SQL}) GROUP BY ALL)
"""


def prorate_weeks_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals, prorating weeks that span two months by day count."""
    return series.prorate_weeks_to_months(_read_keyword_points(spark, data_dir))


PRORATE_WEEKS_TO_MONTHS_SQL = f"""
    SELECT keyword, date_trunc('month', day)::DATE AS month, count(*)::INT AS n_days,
           fsum(value / covered) AS total
    FROM (SELECT *, date + unnest(range(covered))::INT AS day
          FROM (SELECT *, least(7, lead(date) OVER (PARTITION BY keyword ORDER BY date) - date)
                              AS covered
                FROM ({POINTS_SQL})))
    GROUP BY ALL
"""


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each keyword's series to identify rising and declining keywords."""
    return series.trend_slopes(
        _read_keyword_points(spark, data_dir), origin=YEAR_RANGE.first_day
    )


TREND_SLOPES_SQL = f"""
    SELECT keyword, count(*) AS n_points, regr_slope(value, day) AS slope,
           regr_intercept(value, day) AS intercept,
           CASE WHEN count(DISTINCT value) > 1 THEN regr_r2(value, day) END AS r_squared
    FROM (SELECT *, date - DATE '{YEAR_RANGE.first_day}' AS day FROM ({POINTS_SQL}))
    GROUP BY keyword HAVING count(*) >= 2
"""


def correlate_with_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each keyword's 2020 series with each of that year's top five keywords."""
    return series.correlate_with_leaders(Inputs(spark, data_dir).facts(), YEAR)


CORRELATE_WITH_LEADERS_SQL = f"""
    WITH points AS (SELECT * FROM ({POINTS_SQL}) WHERE year(date) = {YEAR}),
    leaders AS ({top_totals_sql("trend_facts", k=5, where=f"year(date) = {YEAR}")})
    SELECT lead.keyword AS leader, other.keyword, count(*)::INT AS n_dates,
           CASE WHEN count(DISTINCT lead.value) > 1 AND count(DISTINCT other.value) > 1
                THEN corr(lead.value, other.value) END AS correlation
    FROM (SELECT * FROM points SEMI JOIN leaders USING (keyword)) AS lead
    JOIN points other ON other.date = lead.date AND other.keyword <> lead.keyword
    GROUP BY 1, 2 HAVING count(*) >= 26
"""


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each keyword's series at persistent level shifts (change points)."""
    return level_shifts.detect_level_shifts(_read_keyword_points(spark, data_dir))


def decompose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each keyword's series into a smooth trend, yearly seasonality, bursts and residuals."""
    return decomposition.decompose_series(_read_keyword_points(spark, data_dir))
