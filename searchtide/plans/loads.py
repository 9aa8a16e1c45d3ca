"""Loads of the keyword sheet into the fact table, alone and followed by their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.jobs import loads, numbered, workflows
from searchtide.jobs.backfill import BackfillTable, backfill
from searchtide.operators.matrices import MONTH_COLUMNS
from searchtide.plans.common import (
    BOTH_YEARS_RANGE,
    CELLS_SQL,
    HIGHEST_ID_SQL,
    LATEST_ANSWERS_SQL,
    LATEST_RANGE,
    YEAR,
    YEAR_RANGE,
    copy_fact_table,
    deduplicate_facts_sql,
    build_load_source,
    load_sql,
    new_fact_table,
    new_reports,
    series_points_sql,
)
from searchtide.plans.reports import month_matrix_sql, top_totals_sql
from searchtide.sources.inputs import Inputs
from searchtide.workspace import new_work_folder


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest twelve months and return the deduplicated fact table."""
    table = copy_fact_table(spark, data_dir)
    loads.load_incremental(
        build_load_source(spark, data_dir), LATEST_RANGE, table, new_reports(spark)
    )
    return table.read()


INGEST_INCREMENTAL_SQL = deduplicate_facts_sql(
    f"SELECT * FROM trend_facts UNION ALL BY NAME ({load_sql(LATEST_RANGE, HIGHEST_ID_SQL)})"
)


def ingest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table with each listed keyword's 2019-2020 series and return it."""
    table = copy_fact_table(spark, data_dir)
    loads.load_replacing(
        build_load_source(spark, data_dir), BOTH_YEARS_RANGE, table, new_reports(spark)
    )
    return table.read()


INGEST_REPLACE_SQL = load_sql(BOTH_YEARS_RANGE)


def ingest_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the positive 2020 values for complete sheet rows and return the appended rows."""
    table = copy_fact_table(spark, data_dir)
    start_version = table.version
    loads.load_positive(
        build_load_source(spark, data_dir), YEAR_RANGE, table, new_reports(spark)
    )
    return table.written_since(start_version)


INGEST_POSITIVE_SQL = load_sql(YEAR_RANGE, HIGHEST_ID_SQL, positive=True)


def refresh_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the 2020 rows with a fresh load and return row counts and totals by year and category."""
    table = new_fact_table(spark)
    table.append(table.spread_for_writing(Inputs(spark, data_dir).facts()))
    loads.refresh_year(
        build_load_source(spark, data_dir), YEAR, table, new_reports(spark)
    )
    grouped = table.read().groupBy(F.year("date").alias("year"), "trend_type")
    return grouped.agg(F.count("*").alias("n_rows"), F.sum("value").alias("total"))


REFRESH_ONE_YEAR_SQL = f"""
    SELECT year(date)::INT AS year, trend_type, count(*) AS n_rows, sum(value)::BIGINT AS total
    FROM (SELECT * FROM trend_facts WHERE year(date) IS DISTINCT FROM {YEAR}
          UNION ALL BY NAME SELECT * FROM ({load_sql(YEAR_RANGE)}) WHERE year(date) = {YEAR})
    GROUP BY ALL
"""


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty table for the valid input date ranges and return the facts with run IDs."""
    table = BackfillTable(spark, new_work_folder(spark, "facts"))
    runs = Inputs(spark, data_dir).load_runs()
    backfill(runs, build_load_source(spark, data_dir), table, new_reports(spark))
    return table.read().select("keyword", "date", "trend_type", "value", "run_id")


BACKFILL_WITH_RESTART_SQL = f"""
    SELECT keyword, date, trend_type, value, run_id
    FROM (SELECT run_id, from_date || ' ' || to_date AS timeframe FROM load_runs
          WHERE try_cast(from_date AS DATE)::VARCHAR = from_date AND length(from_date) = 10
            AND try_cast(to_date AS DATE)::VARCHAR = to_date AND length(to_date) = 10
            AND from_date <= to_date)
    JOIN ({series_points_sql(LATEST_ANSWERS_SQL)}) USING (timeframe)
    JOIN ({CELLS_SQL}) USING (keyword)
    WHERE length(keyword) <= 255 AND length(trend_type) <= 255
    QUALIFY row_number() OVER (PARTITION BY keyword, date, trend_type ORDER BY run_id, point_no) = 1
"""


def reload_and_rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload 2020, then save the top ten (keyword, category) pairs by total interest."""
    source = build_load_source(spark, data_dir)
    return workflows.reload_and_rank_pairs(
        source, YEAR, new_fact_table(spark), new_reports(spark)
    )


RELOAD_AND_RANK_PAIRS_SQL = top_totals_sql(
    f"({load_sql(YEAR_RANGE)})", "keyword, trend_type"
)


def reload_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload 2019 and 2020, then save both years' chart data and the 2020 month matrix."""
    source = build_load_source(spark, data_dir)
    return workflows.reload_and_report(
        source, YEAR, new_fact_table(spark), new_reports(spark)
    )


RELOAD_AND_REPORT_SQL = (
    f"WITH facts AS ({load_sql(BOTH_YEARS_RANGE)}) {month_matrix_sql('facts')}"
)


def append_and_rank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the positive 2020 values into a new table, then save its top ten keywords."""
    source = build_load_source(spark, data_dir)
    table = new_fact_table(spark)
    return workflows.append_and_rank_keywords(source, YEAR, table, new_reports(spark))


APPEND_AND_RANK_KEYWORDS_SQL = top_totals_sql(
    f"({load_sql(YEAR_RANGE, positive=True)})"
)


def run_numbered_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load and its five reports, and return each output's control totals."""
    settings = numbered.JobSettings(
        table=copy_fact_table(spark, data_dir),
        reports=new_reports(spark),
        year=YEAR,
        source=build_load_source(spark, data_dir),
        period=LATEST_RANGE,
    )
    return numbered.control_totals(numbered.run_jobs(list(numbered.JOBS), settings))


RUN_NUMBERED_JOBS_SQL = f"""
    WITH facts AS ({INGEST_INCREMENTAL_SQL}),
    later AS ({top_totals_sql("facts", k=5, where=f"year(date) = {YEAR}")}),
    earlier AS ({top_totals_sql("facts", k=5, where=f"year(date) = {YEAR - 1}")}),
    outputs AS (
        SELECT 1 AS job_no, [value] AS amounts FROM facts
        UNION ALL SELECT 2, [total] FROM ({top_totals_sql("facts", where=f"year(date) = {YEAR}")})
        UNION ALL SELECT 3, [{", ".join(MONTH_COLUMNS)}] FROM ({month_matrix_sql("facts")})
        UNION ALL SELECT 4, [total] FROM later
        UNION ALL SELECT 5, [total] FROM earlier
        UNION ALL SELECT 6, [later.total, earlier.total] FROM later FULL JOIN earlier USING (rank))
    SELECT job_no::INT AS job_no, count(amounts) AS n_rows,
           coalesce(sum(list_sum(amounts)), 0)::BIGINT AS value_sum
    FROM range(1, 7) AS jobs (job_no) LEFT JOIN outputs USING (job_no) GROUP BY ALL
"""
