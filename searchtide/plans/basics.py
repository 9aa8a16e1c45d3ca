"""Individual load and report steps, exposed as queries for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.operators import (
    catalog,
    categories,
    leaderboards,
    legacy,
    matrices,
    totals,
)
from searchtide.operators.loading import prepare_load
from searchtide.operators.responses import explode_valid_points
from searchtide.plans.common import (
    ALL_CELLS_SQL,
    CELLS_SQL,
    LATEST_ANSWERS_SQL,
    YEAR,
    YEAR_RANGE,
    build_load_source,
    load_sql,
    month_columns_sql,
    series_points_sql,
)
from searchtide.plans.legacy import CLEAN_LEGACY_FACTS_SQL
from searchtide.plans.reports import top_totals_sql
from searchtide.sources.inputs import Inputs

_MONTH_TOTALS_SQL = """
    SELECT keyword, date_trunc('month', date)::DATE AS month, sum(value)::BIGINT AS month_total
    FROM trend_facts WHERE date IS NOT NULL GROUP BY ALL
"""


def unpivot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheet to one row per non-blank cell, with its position and normalized category."""
    return catalog.get_non_blank_cells(Inputs(spark, data_dir).sheet())


UNPIVOT_CATALOG_SQL = f"""
    SELECT category_pos, column_name, row_pos, trend_type, keyword, row_complete FROM ({CELLS_SQL})
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords from sheet rows with no blank cells, using the raw headers as categories."""
    return catalog.get_complete_row_cells(Inputs(spark, data_dir).sheet()).drop(
        "row_complete"
    )


DROP_INCOMPLETE_ROWS_SQL = f"""
    SELECT category_pos, column_name, row_pos, header AS trend_type, keyword FROM ({ALL_CELLS_SQL})
    WHERE row_complete AND keyword <> 'NaN'
"""


def fetch_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog keyword's 2020 series from its latest landed response, if any."""
    source = build_load_source(spark, data_dir)
    catalog_keywords = (
        catalog.get_non_blank_cells(source.sheet).select("keyword").distinct()
    )
    points = explode_valid_points(
        source.series(YEAR_RANGE).join(catalog_keywords, "keyword")
    )
    point_no = (F.col("index") + 1).alias("point_no")
    return points.select("keyword", point_no, "date", "value", "point.is_partial")


FETCH_INTEREST_SQL = f"""
    SELECT keyword, point_no::INT AS point_no, date, value, is_partial
    FROM ({series_points_sql(LATEST_ANSWERS_SQL)}) SEMI JOIN ({CELLS_SQL}) USING (keyword)
    WHERE timeframe = '{YEAR_RANGE.timeframe}'
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the 2020 load and return its rows with IDs assigned in load order."""
    source = build_load_source(spark, data_dir)
    return prepare_load(
        catalog.get_non_blank_cells(source.sheet), source.series(YEAR_RANGE)
    ).facts


ASSIGN_IDS_SQL = load_sql(YEAR_RANGE)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy facts under one schema, keeping duplicates."""
    inputs = Inputs(spark, data_dir)
    return legacy.union_with_legacy(inputs.facts(), inputs.legacy_facts())


UNION_BATCHES_SQL = f"""
    SELECT *, false AS is_legacy FROM trend_facts
    UNION ALL BY NAME SELECT *, true AS is_legacy FROM ({CLEAN_LEGACY_FACTS_SQL})
"""


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's all-time total across all categories."""
    return totals.totals(Inputs(spark, data_dir).facts(), "keyword")


KEYWORD_TOTALS_SQL = (
    "SELECT keyword, sum(value)::BIGINT AS total FROM trend_facts GROUP BY ALL"
)


def keyword_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's all-time total per category."""
    return totals.totals(Inputs(spark, data_dir).facts(), "keyword", "trend_type")


KEYWORD_CATEGORY_TOTALS_SQL = """
    SELECT keyword, trend_type, sum(value)::BIGINT AS total FROM trend_facts GROUP BY ALL
"""


def category_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's total per category and calendar month."""
    return totals.monthly_totals(
        Inputs(spark, data_dir).facts(), "trend_type", "keyword"
    )


CATEGORY_MONTHLY_TOTALS_SQL = """
    SELECT trend_type, keyword, date_trunc('month', date)::DATE AS month, sum(value)::BIGINT AS total
    FROM trend_facts WHERE date IS NOT NULL GROUP BY ALL
"""


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories in the fact table."""
    return categories.distinct_categories(Inputs(spark, data_dir).facts())


DISTINCT_CATEGORIES_SQL = (
    "SELECT DISTINCT trend_type FROM trend_facts WHERE trend_type IS NOT NULL"
)


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keywords in each category across all years."""
    return categories.category_members(Inputs(spark, data_dir).facts())


CATEGORY_MEMBERS_SQL = """
    SELECT DISTINCT trend_type, keyword FROM trend_facts WHERE trend_type IS NOT NULL
"""


def pivot_month_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly totals into twelve columns for each keyword with values in 2020."""
    return matrices.pivot_months(Inputs(spark, data_dir).facts(), YEAR, "keyword")


PIVOT_MONTH_SUM_SQL = f"""
    SELECT keyword, {month_columns_sql("sum(value)", "BIGINT")}
    FROM (SELECT *, month(date) AS month_no FROM trend_facts)
    WHERE year(date) = {YEAR} AND value IS NOT NULL GROUP BY keyword
"""


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's largest monthly total and the earliest month that reached it."""
    return totals.all_time_peaks(Inputs(spark, data_dir).facts())


PEAK_MONTH_SQL = f"""
    SELECT keyword, month AS peak_month, month_total AS peak_total FROM ({_MONTH_TOTALS_SQL})
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY month_total DESC NULLS LAST, month) = 1
"""


def lookup_top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals across all years for the top ten keywords of 2020."""
    return leaderboards.top_keyword_month_totals(Inputs(spark, data_dir).facts(), YEAR)


LOOKUP_TOP_MONTHS_SQL = f"""
    SELECT rank, keyword, total, month, month_total
    FROM ({top_totals_sql("trend_facts", where=f"year(date) = {YEAR}")})
    JOIN ({_MONTH_TOTALS_SQL}) USING (keyword)
"""
