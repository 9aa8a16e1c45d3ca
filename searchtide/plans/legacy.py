"""Reporting and migration queries for the legacy loader's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.jobs import maintenance, workflows
from searchtide.operators import legacy
from searchtide.plans.common import (
    HIGHEST_ID_SQL,
    YEAR,
    copy_fact_table,
    deduplicate_facts_sql,
    new_reports,
)
from searchtide.plans.reports import peak_ties_sql
from searchtide.sources.inputs import Inputs


def clean_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy text columns and conform the rows to the fact table schema."""
    return legacy.clean_legacy_facts(Inputs(spark, data_dir).legacy_facts())


CLEAN_LEGACY_FACTS_SQL = r"""
    SELECT id,
           CASE WHEN regexp_full_match(text, '(?s)\[''.*''\]|\[".*"\]') THEN text[3:-3]
                ELSE text END AS keyword,
           date, value, rtrim(trend_type, ' ') AS trend_type
    FROM (SELECT *, rtrim(keyword, ' ') AS text FROM legacy_facts)
"""

_KEYED_LEGACY_FACTS_SQL = f"""
    SELECT * REPLACE (replace(trend_type, '/', '_') AS trend_type)
    FROM ({CLEAN_LEGACY_FACTS_SQL}) WHERE keyword IS NOT NULL
"""


def report_on_legacy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the legacy table's 2020 pivot and each year's top five keywords with all tied peak months."""
    legacy_facts = Inputs(spark, data_dir).legacy_facts()
    return workflows.report_on_legacy_table(legacy_facts, YEAR, new_reports(spark))


REPORT_ON_LEGACY_TABLE_SQL = peak_ties_sql(f"({_KEYED_LEGACY_FACTS_SQL})", 5)


def merge_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert legacy observations missing from the fact table and return the inserted rows."""
    legacy_facts = Inputs(spark, data_dir).legacy_facts()
    return maintenance.merge_legacy(
        legacy_facts, copy_fact_table(spark, data_dir), new_reports(spark)
    )


MERGE_LEGACY_FACTS_SQL = f"""
    SELECT old.id AS legacy_id, {HIGHEST_ID_SQL} + row_number() OVER (ORDER BY old.id) AS id,
           keyword, date, value, trend_type
    FROM ({deduplicate_facts_sql(_KEYED_LEGACY_FACTS_SQL)}) AS old
    ANTI JOIN trend_facts USING (keyword, date, trend_type)
"""


def reconcile_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observations between the legacy and main tables, with counts per keyword."""
    inputs = Inputs(spark, data_dir)
    return legacy.reconcile_legacy_facts(inputs.facts(), inputs.legacy_facts())


def _first_positive_values_sql(facts: str) -> str:
    return f"""
        SELECT keyword, date, replace(trend_type, '/', '_') AS category, arg_min(value, id) AS value
        FROM {facts} WHERE date IS NOT NULL AND trend_type IS NOT NULL AND value > 0 GROUP BY ALL
    """


RECONCILE_LEGACY_FACTS_SQL = f"""
    SELECT keyword, count(*) FILTER (kept.value = old.value) AS n_equal,
           count(*) FILTER (kept.value <> old.value) AS n_different,
           count(*) FILTER (old.value IS NULL) AS n_main_only,
           count(*) FILTER (kept.value IS NULL) AS n_legacy_only
    FROM ({_first_positive_values_sql("trend_facts")}) AS kept
    FULL JOIN ({_first_positive_values_sql(f"({_KEYED_LEGACY_FACTS_SQL})")}) AS old
         USING (keyword, date, category)
    GROUP BY ALL
"""
