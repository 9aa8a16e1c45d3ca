"""Date ranges, work folder helpers and SQL fragments shared by the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from searchtide.jobs.loads import LoadSource
from searchtide.operators.matrices import MONTH_COLUMNS
from searchtide.search import DateRange
from searchtide.sources.fact_table import FactTable
from searchtide.sources.inputs import Inputs
from searchtide.sources.reports import ReportFolder
from searchtide.workspace import new_work_folder

YEAR = 2020
BOTH_YEARS = (YEAR - 1, YEAR)

YEAR_RANGE = DateRange.of_years(YEAR)
BOTH_YEARS_RANGE = DateRange.of_years(*BOTH_YEARS)
LATEST_RANGE = DateRange(date(2020, 7, 1), date(2021, 6, 30))

# Reference keyword added to requests as the baseline for comparisons.
ANCHOR_KEYWORD = "zếp klôm"


def new_reports(spark: SparkSession) -> ReportFolder:
    return ReportFolder(spark, new_work_folder(spark, "reports"))


def new_fact_table(spark: SparkSession) -> FactTable:
    """Return a fact table handle in a new work folder, without creating the table."""
    return FactTable(spark, new_work_folder(spark, "facts"))


def copy_fact_table(spark: SparkSession, data_dir: str) -> FactTable:
    """Create a fact table seeded from the input facts; writes to it do not affect the input."""
    table = new_fact_table(spark)
    table.create_if_absent(start_from=Inputs(spark, data_dir).path("trend_facts"))
    return table


def build_load_source(spark: SparkSession, data_dir: str) -> LoadSource:
    inputs = Inputs(spark, data_dir)
    return LoadSource(inputs.sheet(), inputs.responses())


ALL_CELLS_SQL = """
    SELECT row_pos, column_name, category_pos, header, keyword,
           replace(header, '/', '_') AS trend_type,
           bool_and(keyword IS NOT NULL) OVER (PARTITION BY row_pos) AS row_complete
    FROM keyword_sheet
         UNPIVOT INCLUDE NULLS (keyword FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
    JOIN (SELECT *, row_number() OVER (ORDER BY column_name)::INT AS category_pos
          FROM sheet_headers) USING (column_name)
"""

CELLS_SQL = f"SELECT * FROM ({ALL_CELLS_SQL}) WHERE keyword IS NOT NULL"

KEYWORDS_SQL = """
    SELECT keyword FROM keyword_sheet UNPIVOT (keyword FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
"""

RESPONSES_SQL = "SELECT DISTINCT ON (response_id) * FROM interest_responses"

ANSWERS_SQL = (
    f"{RESPONSES_SQL} WHERE status = 'ok' AND geo = 'VN' AND cat = 0 AND gprop = ''"
)

LATEST_ANSWERS_SQL = f"""
    SELECT * FROM ({ANSWERS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY keywords, timeframe ORDER BY fetched_at DESC, response_id DESC) = 1
"""

EVENTS_SQL = "SELECT DISTINCT *, timezone('UTC', ts)::DATE AS date FROM interest_feed"

HIGHEST_ID_SQL = "(SELECT coalesce(max(id), 0) FROM trend_facts)"

POINTS_SQL = """
    SELECT keyword, date, value FROM trend_facts WHERE date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY keyword, date ORDER BY id) = 1
"""


def series_points_sql(responses_sql: str) -> str:
    """Build SQL that extracts the valid points from single-keyword responses."""
    return f"""
        SELECT keywords[1] AS keyword, timeframe, fetched_at, response_id, point_no,
               timezone('UTC', point.ts)::DATE AS date, point.scores[1] AS value, point.is_partial
        FROM (SELECT * EXCLUDE (timeline), unnest(timeline) AS point,
                     generate_subscripts(timeline, 1) AS point_no
              FROM ({responses_sql}) WHERE len(keywords) = 1 AND keywords[1] IS NOT NULL)
        WHERE point.ts IS NOT NULL AND point.scores[1] IS NOT NULL
    """


def load_sql(period: DateRange, id_offset: str = "0", positive: bool = False) -> str:
    """Build SQL for the facts produced by one load of the sheet."""
    category_col = "header" if positive else "trend_type"
    predicate = (
        "row_complete AND keyword <> 'NaN' AND value > 0" if positive else "true"
    )
    return f"""
        SELECT {id_offset} + row_number() OVER (ORDER BY category_pos, row_pos, point_no) AS id,
               keyword, date, value, {category_col} AS trend_type
        FROM ({CELLS_SQL}) JOIN ({series_points_sql(LATEST_ANSWERS_SQL)}) USING (keyword)
        WHERE timeframe = '{period.timeframe}' AND {predicate}
          AND length(keyword) <= 255 AND length(header) <= 255
    """


def deduplicate_facts_sql(facts_sql: str) -> str:
    """Build SQL that keeps the lowest-ID row per key, plus all rows with a null date or category."""
    return f"""
        SELECT * FROM ({facts_sql})
        QUALIFY date IS NULL OR trend_type IS NULL
             OR id = min(id) OVER (PARTITION BY keyword, date, trend_type)
    """


def month_columns_sql(aggregate: str, sql_type: str) -> str:
    """Build SQL for the pivot columns ``m01`` to ``m12``; the input must have a ``month_no`` column."""
    return ", ".join(
        f"({aggregate} FILTER (month_no = {month_no}))::{sql_type} AS {name}"
        for month_no, name in enumerate(MONTH_COLUMNS, start=1)
    )
