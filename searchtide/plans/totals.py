"""Query plans for keyword totals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.operators import estimates, leaderboards, totals
from searchtide.plans.common import BOTH_YEARS, new_reports
from searchtide.sources.inputs import Inputs

_MONTH_SUMS_SQL = """
    SELECT keyword, date_trunc('month', date)::DATE AS month, sum(value)::BIGINT AS total
    FROM trend_facts WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals by keyword and calendar month, adding the month labels used in reports."""
    return totals.labelled_monthly_totals(Inputs(spark, data_dir).facts())


MONTHLY_TOTALS_SQL = """
    SELECT keyword, date_trunc('month', date)::DATE AS month, year(date)::INT AS year,
           month(date)::INT AS month_no, strftime(date, '%m/%Y') AS month_label,
           year(date) || '/' || month(date) AS month_key, sum(value)::BIGINT AS total
    FROM trend_facts WHERE date IS NOT NULL GROUP BY ALL
"""


def lookup_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each (keyword, month) lookup."""
    inputs = Inputs(spark, data_dir)
    return totals.lookup_month_totals(inputs.month_lookups(), inputs.facts())


LOOKUP_MONTH_TOTALS_SQL = rf"""
    SELECT lookup_id, keyword, month, total
    FROM (SELECT *, CASE WHEN regexp_full_match(month_key, '[1-9]\d\d\d/\d\d?')
                         THEN try_strptime(month_key, '%Y/%m')::DATE END AS month
          FROM month_lookups)
    LEFT JOIN ({_MONTH_SUMS_SQL}) USING (keyword, month)
"""


def keyword_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's peak months per year and flag its all-time peak."""
    return totals.keyword_peak_months(Inputs(spark, data_dir).facts())


KEYWORD_PEAK_MONTHS_SQL = f"""
    SELECT keyword, year(month)::INT AS year, month AS peak_month, total AS peak_total,
           (count(*) OVER (PARTITION BY keyword, year(month)))::INT AS n_tied,
           row_number() OVER (PARTITION BY keyword ORDER BY total DESC, month) = 1
               AS is_all_time_peak
    FROM (SELECT * FROM ({_MONTH_SUMS_SQL})
          QUALIFY rank() OVER (PARTITION BY keyword, year(month) ORDER BY total DESC) = 1)
"""


def rank_all_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all keywords within each year and compute their cumulative share of interest."""
    return leaderboards.rank_all_keywords(Inputs(spark, data_dir).facts())


RANK_ALL_KEYWORDS_SQL = f"""
    SELECT *, row_number() OVER ranking AS rank,
           rank() OVER (PARTITION BY year ORDER BY total DESC) AS tied_rank,
           sum(total) OVER ranking / nullif(sum(total) OVER (PARTITION BY year), 0)
               AS cumulative_share
    FROM (SELECT year(month)::INT AS year, keyword, sum(total)::BIGINT AS total
          FROM ({_MONTH_SUMS_SQL}) GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY year ORDER BY total DESC, keyword)
"""


def top_keywords_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per category and year, with their share of the category total."""
    return leaderboards.top_keywords_per_category(Inputs(spark, data_dir).facts())


TOP_KEYWORDS_PER_CATEGORY_SQL = """
    SELECT year, trend_type,
           row_number() OVER (PARTITION BY year, trend_type ORDER BY total DESC, keyword) AS rank,
           keyword, total, total / nullif(sum(total) OVER (PARTITION BY year, trend_type), 0) AS share
    FROM (SELECT year(date)::INT AS year, trend_type, keyword, sum(value)::BIGINT AS total
          FROM trend_facts WHERE date IS NOT NULL AND value IS NOT NULL AND trend_type IS NOT NULL
          GROUP BY ALL)
    QUALIFY rank <= 10
"""


def monthly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per month, with their rank in the previous month."""
    return leaderboards.monthly_leaderboards(Inputs(spark, data_dir).facts())


MONTHLY_LEADERBOARDS_SQL = f"""
    WITH ranked AS (
        SELECT month, row_number() OVER (PARTITION BY month ORDER BY total DESC, keyword) AS rank,
               keyword, total
        FROM ({_MONTH_SUMS_SQL}))
    SELECT leader.*, earlier.rank AS previous_rank
    FROM ranked leader LEFT JOIN ranked earlier
         ON earlier.keyword = leader.keyword AND earlier.month = leader.month - INTERVAL 1 MONTH
    WHERE leader.rank <= 10
"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's change from 2019 to 2020, including keywords present in only one year."""
    return totals.year_over_year_change(Inputs(spark, data_dir).facts(), *BOTH_YEARS)


YEAR_OVER_YEAR_CHANGE_SQL = """
    SELECT *, coalesce(total_2020, 0) - coalesce(total_2019, 0) AS change,
           CASE WHEN total_2019 > 0 THEN change / total_2019 END AS growth,
           CASE WHEN total_2019 IS NULL THEN 'new' WHEN total_2020 IS NULL THEN 'gone'
                ELSE ['down', 'same', 'up'][sign(change) + 2] END AS status
    FROM (SELECT keyword, (sum(value) FILTER (year(date) = 2019))::BIGINT AS total_2019,
                 (sum(value) FILTER (year(date) = 2020))::BIGINT AS total_2020
          FROM trend_facts WHERE year(date) IN (2019, 2020) AND value IS NOT NULL GROUP BY keyword)
"""


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's monthly total, month-over-month change and year-to-date total."""
    return totals.month_over_month_change(Inputs(spark, data_dir).facts())


MONTH_OVER_MONTH_CHANGE_SQL = f"""
    WITH sums AS ({_MONTH_SUMS_SQL}),
    calendar AS (
        SELECT keyword, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE
                   AS month
        FROM sums GROUP BY keyword)
    SELECT keyword, month, total,
           total - lag(total) OVER (PARTITION BY keyword ORDER BY month) AS change,
           coalesce(sum(total) OVER (PARTITION BY keyword, year(month) ORDER BY month), 0)::BIGINT
               AS year_to_date
    FROM calendar LEFT JOIN sums USING (keyword, month)
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and distinct keyword counts by category, year and month, with subtotals."""
    return totals.category_rollup(Inputs(spark, data_dir).facts())


CATEGORY_ROLLUP_SQL = """
    SELECT CASE grouping(trend_type, year, month_no)
                WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'category' ELSE 'all' END AS grain,
           trend_type, year, month_no, count(*) AS n_rows, count(DISTINCT keyword) AS n_keywords,
           sum(value)::BIGINT AS total
    FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month_no
          FROM trend_facts WHERE date IS NOT NULL)
    GROUP BY ROLLUP (trend_type, year, month_no) HAVING count(*) > 0
"""


def approx_active_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active keywords per category, by month and year, from persisted sketches."""
    sketches = estimates.active_keyword_sketches(Inputs(spark, data_dir).facts())
    saved_sketches = new_reports(spark).save(
        "active_keyword_sketches", sketches, file_format="parquet"
    )
    return estimates.estimate_active_keywords(saved_sketches)


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of keyword totals per year and category."""
    return estimates.estimate_total_quantiles(Inputs(spark, data_dir).facts())


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: keywords that account for at least 0.1% of total interest."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir).facts())


APPROX_HEAVY_KEYWORDS_SQL = """
    SELECT keyword, sum(value)::BIGINT AS total, (sum(sum(value)) OVER ())::BIGINT AS grand_total
    FROM trend_facts WHERE value > 0 GROUP BY keyword QUALIFY total * 1000 >= grand_total
"""
