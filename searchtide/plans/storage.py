"""Plans that populate, store and maintain the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.jobs import maintenance, staging
from searchtide.jobs.summary import MonthlySummary
from searchtide.plans.common import (
    EVENTS_SQL,
    HIGHEST_ID_SQL,
    YEAR,
    copy_fact_table,
    deduplicate_facts_sql,
    new_fact_table,
    new_reports,
)
from searchtide.sources.inputs import Inputs
from searchtide.workspace import new_work_folder


def cast_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged rows and quarantine those that violate the fact table's constraints."""
    return staging.validate_and_quarantine_rows(
        Inputs(spark, data_dir).staged_rows(), new_reports(spark)
    )


CAST_STAGED_ROWS_SQL = r"""
    SELECT line_id, keyword,
           CASE WHEN regexp_full_match(
                         date_text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND trim(date_text, ' ') >= '0001'
                THEN try_cast(trim(date_text, ' ')[:10] AS DATE) END AS date,
           CASE WHEN regexp_full_match(value_text, ' *[+-]?\d+ *')
                THEN try_cast(value_text AS INT) END AS value,
           trend_type,
           CASE WHEN keyword IS NULL THEN 'no_keyword'
                WHEN length(keyword) > 255 OR length(trend_type) > 255 THEN 'too_long'
                WHEN date IS NULL AND date_text IS NOT NULL THEN 'bad_date'
                WHEN value IS NULL AND value_text IS NOT NULL THEN 'bad_value' END AS problem
    FROM staged_rows
"""


def append_validated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append or reject each staged batch atomically and return the outcome per batch."""
    staged = Inputs(spark, data_dir).staged_rows()
    return staging.append_valid_batches(
        staged, copy_fact_table(spark, data_dir), new_reports(spark)
    )


APPEND_VALIDATED_BATCHES_SQL = f"""
    WITH lines AS (
        SELECT batch_id, line_id, value, problem,
               count(problem) OVER (PARTITION BY batch_id) = 0 AS accepted
        FROM staged_rows JOIN ({CAST_STAGED_ROWS_SQL}) USING (line_id))
    SELECT batch_id, count(*) AS n_lines, count(problem) AS n_bad,
           min(line_id) FILTER (problem IS NOT NULL) AS first_bad_line,
           min(id) FILTER (accepted) AS first_id, max(id) FILTER (accepted) AS last_id,
           coalesce(sum(value) FILTER (accepted), 0)::BIGINT AS total
    FROM (SELECT *, {HIGHEST_ID_SQL}
                    + row_number() OVER (PARTITION BY accepted ORDER BY batch_id, line_id) AS id
          FROM lines)
    GROUP BY batch_id
"""


def store_facts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all facts partitioned by year and read back only the 2020 partition."""
    table = new_fact_table(spark)
    table.create_if_absent()
    table.append(table.spread_for_writing(Inputs(spark, data_dir).facts()))
    return table.read([YEAR]).withColumn("year", F.year("date"))


STORE_FACTS_BY_YEAR_SQL = (
    f"SELECT *, {YEAR} AS year FROM trend_facts WHERE year(date) = {YEAR}"
)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return the fact table, keeping the first row loaded for each observation."""
    table = copy_fact_table(spark, data_dir)
    maintenance.remove_duplicates(table)
    return table.read()


DEDUP_KEEP_FIRST_SQL = deduplicate_facts_sql("SELECT * FROM trend_facts")


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table into evenly sized files sorted by year and keyword, and return it."""
    table = copy_fact_table(spark, data_dir)
    maintenance.compact(table)
    return table.read()


COMPACT_FACT_TABLE_SQL = "SELECT * FROM trend_facts"


def upsert_settled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's settled (non-partial) values into the fact table and return the changes."""
    feed = Inputs(spark, data_dir).feed()
    return maintenance.upsert_settled_values(feed, copy_fact_table(spark, data_dir))


UPSERT_SETTLED_VALUES_SQL = f"""
    SELECT keyword, date, trend_type, id AS stored_id, if(id IS NULL, 'insert', 'update') AS action,
           value AS old_value, new_value
    FROM (SELECT keyword, date, trend_type, last(value ORDER BY arrived_at, event_id) AS new_value
          FROM ({EVENTS_SQL})
          WHERE NOT is_partial AND ts IS NOT NULL AND value IS NOT NULL AND trend_type IS NOT NULL
          GROUP BY ALL)
    LEFT JOIN trend_facts USING (keyword, date, trend_type)
    WHERE value IS DISTINCT FROM new_value
"""


def maintain_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the summary table by category, keyword and month, in three incremental loads."""
    summary = MonthlySummary(spark, new_work_folder(spark, "summary"))
    summary.catch_up(Inputs(spark, data_dir).facts(), steps=3)
    return summary.read()


MAINTAIN_MONTHLY_TOTALS_SQL = """
    SELECT trend_type, keyword, date_trunc('month', date)::DATE AS month, count(*) AS n_rows,
           sum(value)::BIGINT AS total, max(id) AS last_id
    FROM trend_facts WHERE date IS NOT NULL GROUP BY ALL
"""
