"""Data quality audits of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.operators import categories, quality, spelling
from searchtide.operators.catalog import get_non_blank_cells
from searchtide.plans.common import CELLS_SQL
from searchtide.sources.inputs import Inputs


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load status and date range per keyword, including those no longer in the sheet."""
    inputs = Inputs(spark, data_dir)
    return quality.catalog_coverage(get_non_blank_cells(inputs.sheet()), inputs.facts())


CATALOG_COVERAGE_SQL = f"""
    SELECT trend_type, keyword, coalesce(listed, 0) AS n_cells, coalesce(held, 0) AS n_rows,
           first_date, last_date,
           CASE WHEN held IS NULL THEN 'not_loaded' WHEN listed IS NULL THEN 'unlisted'
                ELSE 'loaded' END AS status
    FROM (SELECT trend_type, keyword, count(*) AS listed FROM ({CELLS_SQL}) GROUP BY ALL)
    FULL JOIN (SELECT trend_type, keyword, count(*) AS held, min(date) AS first_date,
                      max(date) AS last_date
               FROM trend_facts WHERE trend_type IS NOT NULL GROUP BY ALL)
         USING (trend_type, keyword)
"""


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range values, duplicates and conflicting keys per category."""
    return quality.fact_quality_profile(Inputs(spark, data_dir).facts())


FACT_QUALITY_PROFILE_SQL = """
    SELECT trend_type, count(*) AS n_rows, count(DISTINCT keyword) AS n_keywords,
           count(*) - count(date) AS null_dates, count(*) - count(value) AS null_values,
           count(*) FILTER (value = 0) AS zero_values,
           count(*) FILTER (value < 0 OR value > 100) AS out_of_range,
           count(*) FILTER (keyed AND NOT is_first) AS duplicate_rows,
           count(*) FILTER (keyed AND is_first AND n_values > 1) AS conflicting_keys
    FROM (SELECT *, date IS NOT NULL AND trend_type IS NOT NULL AS keyed,
                 id = min(id) OVER copies AS is_first, count(DISTINCT value) OVER copies AS n_values
          FROM trend_facts WINDOW copies AS (PARTITION BY keyword, date, trend_type))
    GROUP BY trend_type
"""


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each keyword's total comes from reloads and additional categories."""
    return quality.double_count_audit(Inputs(spark, data_dir).facts())


DOUBLE_COUNT_AUDIT_SQL = """
    SELECT keyword, count(DISTINCT trend_type) AS n_categories, sum(value)::BIGINT AS stored_total,
           (sum(value) FILTER (id = first_in_category))::BIGINT AS deduped_total,
           (sum(value) FILTER (id = first_of_date))::BIGINT AS once_total
    FROM (SELECT *, min(id) OVER (PARTITION BY keyword, date, trend_type) AS first_in_category,
                 min(id) OVER (PARTITION BY keyword, date) AS first_of_date
          FROM trend_facts WHERE date IS NOT NULL AND value IS NOT NULL AND trend_type IS NOT NULL)
    GROUP BY keyword
"""


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keywords shared by each pair of categories."""
    return categories.category_overlap(Inputs(spark, data_dir).facts())


CATEGORY_OVERLAP_SQL = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY trend_type) AS size
        FROM (SELECT DISTINCT trend_type, keyword FROM trend_facts))
    SELECT a.trend_type AS trend_type_a, b.trend_type AS trend_type_b, a.size AS n_a, b.size AS n_b,
           count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS overlap
    FROM members a JOIN members b ON a.keyword = b.keyword AND a.trend_type < b.trend_type
    GROUP BY 1, 2, 3, 4
"""


def keyword_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate keywords that differ only in case, accents, Unicode form or whitespace."""
    return spelling.keyword_spelling_groups(Inputs(spark, data_dir).facts())


def keyword_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keywords that are typos of each other and pick each cluster's main spelling."""
    return spelling.keyword_typo_clusters(Inputs(spark, data_dir).facts())


def sample_keywords_by_category(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Reproducibly sample 10% of each category's keywords for spot checks against a fresh fetch."""
    return categories.sample_keywords(Inputs(spark, data_dir).facts(), seed=seed)
