"""Plans for the standard fact table reports: leaderboards, month matrices and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.jobs import reporting
from searchtide.operators import leaderboards, matrices
from searchtide.plans.common import BOTH_YEARS, YEAR, month_columns_sql, new_reports
from searchtide.sources.inputs import Inputs


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top ten keywords by all-time total interest."""
    return reporting.save_top_keywords(
        Inputs(spark, data_dir).facts(), new_reports(spark)
    )


def top_totals_sql(
    facts: str, keys: str = "keyword", k: int = 10, where: str = "true"
) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY sum(value) DESC NULLS LAST, {keys}) AS rank,
               {keys}, sum(value)::BIGINT AS total
        FROM {facts} WHERE {where} GROUP BY {keys} QUALIFY rank <= {k}
    """


TOP_KEYWORDS_SQL = top_totals_sql("trend_facts")


def top_keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top ten (keyword, category) pairs by all-time total interest."""
    facts = Inputs(spark, data_dir).facts()
    return reporting.save_top_keyword_categories(facts, new_reports(spark))


TOP_KEYWORD_CATEGORIES_SQL = top_totals_sql("trend_facts", "keyword, trend_type")


def top_with_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top ten keywords of 2020, each with its peak month across all years."""
    facts = Inputs(spark, data_dir).facts()
    return reporting.save_top_with_peak_month(facts, YEAR, new_reports(spark))


def peak_month_sql(
    facts: str, year: int, k: int, peak_filter: str = "date IS NOT NULL"
) -> str:
    return f"""
        SELECT rank, keyword, total, peak_month
        FROM ({top_totals_sql(facts, k=k, where=f"year(date) = {year}")})
        JOIN (SELECT keyword, date_trunc('month', date)::DATE AS peak_month, sum(value) AS height
              FROM {facts} WHERE {peak_filter} GROUP BY ALL) USING (keyword)
        QUALIFY row_number() OVER (
            PARTITION BY keyword ORDER BY height DESC NULLS LAST, peak_month) = 1
    """


TOP_WITH_PEAK_MONTH_SQL = peak_month_sql("trend_facts", YEAR, 10)


def top_with_peak_ties(
    spark: SparkSession, data_dir: str, year: int = YEAR, k: int = 10
) -> DataFrame:
    """Return a year's top ``k`` keywords with their peak months in that year, including ties."""
    facts = Inputs(spark, data_dir).facts()
    return leaderboards.yearly_top_keywords_with_peak_ties(facts, [year], k).drop(
        "year"
    )


def peak_ties_sql(facts: str, k: int) -> str:
    return f"""
        WITH months AS (
            SELECT year(date)::INT AS year, keyword, date_trunc('month', date)::DATE AS peak_month,
                   sum(value)::BIGINT AS peak_total
            FROM {facts} WHERE year(date) IN {BOTH_YEARS} AND value IS NOT NULL GROUP BY ALL),
        leaders AS (
            SELECT year, keyword, sum(peak_total)::BIGINT AS total, max(peak_total) AS peak_total
            FROM months GROUP BY year, keyword
            QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, keyword) <= {k})
        SELECT year,
               row_number() OVER (PARTITION BY year ORDER BY total DESC, keyword, peak_month) AS rank,
               keyword, total, peak_month, peak_total
        FROM leaders JOIN months USING (year, keyword, peak_total)
    """


TOP_WITH_PEAK_TIES_SQL = f"""
    SELECT * EXCLUDE (year) FROM ({peak_ties_sql("trend_facts", 10)}) WHERE year = {YEAR}
"""


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a 2020 keyword-by-month matrix for each category."""
    facts = Inputs(spark, data_dir).facts()
    return reporting.save_category_month_matrix(facts, YEAR, new_reports(spark))


def month_matrix_sql(facts: str) -> str:
    return f"""
        SELECT trend_type, row_number() OVER (PARTITION BY trend_type ORDER BY keyword) AS rank,
               keyword, {month_columns_sql("sum(value)", "BIGINT")}
        FROM (SELECT DISTINCT trend_type, keyword FROM {facts} WHERE trend_type IS NOT NULL)
        LEFT JOIN (SELECT keyword, month(date) AS month_no, value
                   FROM {facts} WHERE year(date) = {YEAR}) USING (keyword)
        GROUP BY trend_type, keyword
    """


CATEGORY_MONTH_MATRIX_SQL = month_matrix_sql("trend_facts")


def keyword_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a pivot of each keyword's 2020 monthly totals, averaged across its categories."""
    facts = Inputs(spark, data_dir).facts()
    return reporting.save_keyword_month_pivot(facts, YEAR, new_reports(spark))


KEYWORD_MONTH_PIVOT_SQL = f"""
    SELECT keyword, {month_columns_sql("avg(total)", "DOUBLE")}
    FROM (SELECT keyword, trend_type, month(date) AS month_no, sum(value) AS total
          FROM trend_facts WHERE year(date) = {YEAR} AND value IS NOT NULL GROUP BY ALL)
    GROUP BY keyword
"""


def category_own_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense 2020 keyword-month grid per category, aggregating only that category's rows."""
    return matrices.category_own_month_grid(Inputs(spark, data_dir).facts(), YEAR)


CATEGORY_OWN_MONTH_GRID_SQL = f"""
    SELECT trend_type, keyword, make_date({YEAR}, month_no, 1) AS month,
           count(id) AS n_rows, coalesce(sum(value), 0)::BIGINT AS total
    FROM (SELECT *, unnest(range(1, 13)) AS month_no
          FROM (SELECT DISTINCT trend_type, keyword FROM trend_facts WHERE trend_type IS NOT NULL))
    LEFT JOIN (SELECT *, month(date) AS month_no FROM trend_facts WHERE year(date) = {YEAR})
         USING (trend_type, keyword, month_no)
    GROUP BY ALL
"""


def top_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save chart data and axis bounds for the top five keywords in each of 2019 and 2020."""
    return reporting.save_top_charts(
        Inputs(spark, data_dir).facts(), BOTH_YEARS, new_reports(spark)
    )


TOP_CHART_SERIES_SQL = " UNION ALL ".join(f"""
    SELECT {year} AS year, *, min(total) OVER () - 200 AS y_min, max(total) OVER () + 200 AS y_max
    FROM ({top_totals_sql("trend_facts", k=5, where=f"year(date) = {year}")})
    """ for year in BOTH_YEARS)


def peak_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rank, total and peak total chart series for the top five keywords in each of 2019 and 2020."""
    facts = Inputs(spark, data_dir).facts()
    return reporting.save_peak_charts(facts, BOTH_YEARS, new_reports(spark))


PEAK_CHART_SERIES_SQL = f"""
    SELECT year, rank - 1 AS position, keyword, unnest(['rank', 'total', 'peak_total']) AS series,
           unnest([rank, total, peak_total]) AS value
    FROM ({peak_ties_sql("trend_facts", 5)})
"""


def compare_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top five keywords of 2020 and 2019 joined on rank, each with its peak month that year."""
    facts = Inputs(spark, data_dir).facts()
    return reporting.save_year_comparison(facts, YEAR, YEAR - 1, new_reports(spark))


COMPARE_YEARS_SQL = f"""
    WITH a (rank, keyword_a, total_a, peak_month_a) AS (
        {peak_month_sql("trend_facts", YEAR, 5, f"year(date) = {YEAR}")}),
    b (rank, keyword_b, total_b, peak_month_b) AS (
        {peak_month_sql("trend_facts", YEAR - 1, 5, f"year(date) = {YEAR - 1}")})
    SELECT * FROM a FULL JOIN b USING (rank)
"""
