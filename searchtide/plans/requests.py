"""The requests that the keyword sheet needs, and what the service answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.jobs import reporting
from searchtide.operators import catalog, responses
from searchtide.plans.common import (
    CELLS_SQL,
    KEYWORDS_SQL,
    LATEST_ANSWERS_SQL,
    RESPONSES_SQL,
    YEAR_RANGE,
    build_load_source,
    new_reports,
)
from searchtide.search import (
    DEFAULT_OPTIONS,
    MAX_KEYWORDS_PER_REQUEST,
    DateRange,
    SearchOptions,
)
from searchtide.sources.inputs import Inputs


def plan_requests(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = YEAR_RANGE,
    batch_size: int = MAX_KEYWORDS_PER_REQUEST,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Batch each sheet column's keywords into requests, by default five per request for 2020."""
    cells = catalog.get_non_blank_cells(Inputs(spark, data_dir).sheet())
    return catalog.plan_requests(cells, period, batch_size, options)


PLAN_REQUESTS_SQL = f"""
    SELECT column_name, (place + 4) // 5 AS batch_no, trend_type,
           list(keyword ORDER BY place) AS keywords,
           '{YEAR_RANGE.timeframe}' AS timeframe, 'VN' AS geo, 0 AS cat, '' AS gprop
    FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_pos) AS place
          FROM ({CELLS_SQL}))
    GROUP BY column_name, batch_no, trend_type
"""


def export_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each category's 2020 series, requested in batches of five and aligned by timestamp."""
    source = build_load_source(spark, data_dir)
    return reporting.export_category_series(source, YEAR_RANGE, new_reports(spark))


_ALIGNED_POINTS_SQL = f"""
    WITH points AS (
        SELECT * FROM (
            SELECT column_name, trend_type, batch_no, keywords, unnest(timeline) AS point,
                   generate_subscripts(timeline, 1) AS point_no
            FROM ({PLAN_REQUESTS_SQL}) JOIN ({LATEST_ANSWERS_SQL}) USING (keywords, timeframe))
        WHERE point.ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY column_name, batch_no, point.ts ORDER BY point_no) = 1),
    scores AS (
        SELECT column_name, trend_type, batch_no, place, keywords[place] AS keyword,
               point.ts AS ts, point.scores[place] AS value
        FROM (SELECT *, generate_subscripts(keywords, 1) AS place FROM points)),
    first_cells AS (
        SELECT column_name, trend_type, keyword, batch_no, place FROM scores
        QUALIFY row_number() OVER (PARTITION BY column_name, keyword ORDER BY batch_no, place) = 1)
    SELECT column_name, trend_type, ts, keyword, value, batch_no, place
    FROM first_cells JOIN (SELECT DISTINCT column_name, ts FROM scores) USING (column_name)
    LEFT JOIN scores USING (column_name, trend_type, keyword, batch_no, place, ts)
"""

EXPORT_CATEGORY_SERIES_SQL = (
    f"SELECT * EXCLUDE (batch_no, place) FROM ({_ALIGNED_POINTS_SQL})"
)


def export_time_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each category's 2020 series in wide format, 500 keywords per page, and return the rows."""
    return reporting.export_time_by_keyword(
        build_load_source(spark, data_dir), YEAR_RANGE, new_reports(spark)
    )


EXPORT_TIME_BY_KEYWORD_SQL = f"""
    SELECT column_name, trend_type, ((keyword_no + 499) // 500)::INT AS page_no, ts,
           list(keyword ORDER BY keyword_no) AS keywords, list(value ORDER BY keyword_no) AS scores
    FROM (SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY batch_no, place) AS keyword_no
          FROM ({_ALIGNED_POINTS_SQL}))
    GROUP BY ALL
"""


def unpivot_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot successful responses into one typed row per response, point and keyword."""
    return responses.unpivot_responses(Inputs(spark, data_dir).responses())


UNPIVOT_RESPONSES_SQL = f"""
    SELECT response_id, point_no::INT AS point_no, keyword_no::INT AS keyword_no,
           keywords[keyword_no] AS keyword,
           strftime(timezone('UTC', point.ts), '%Y-%m-%d %H:%M:%S') AS ts_text,
           timezone('UTC', point.ts)::DATE AS date, point.scores[keyword_no] AS value
    FROM (SELECT *, generate_subscripts(keywords, 1) AS keyword_no
          FROM (SELECT response_id, keywords, unnest(timeline) AS point,
                       generate_subscripts(timeline, 1) AS point_no
                FROM ({RESPONSES_SQL}) WHERE status = 'ok'))
"""


def unanswered_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's keywords that have no usable 2020 series, each with a reason code."""
    inputs = Inputs(spark, data_dir)
    cells = catalog.get_non_blank_cells(inputs.sheet(with_headers=False))
    return responses.unanswered_keywords(cells, inputs.responses(), YEAR_RANGE)


UNANSWERED_KEYWORDS_SQL = f"""
    SELECT keyword,
           CASE WHEN tries IS NULL THEN 'never_asked'
                WHEN response_id IS NULL THEN 'failed'
                WHEN coalesce(len(timeline), 0) = 0 THEN 'empty'
                WHEN len(list_filter(timeline, lambda p: p.scores[1] > 0)) = 0 THEN 'no_interest'
           END AS reason,
           n_cells, coalesce(tries, 0) AS n_attempts
    FROM (SELECT keyword, [keyword] AS keywords, '{YEAR_RANGE.timeframe}' AS timeframe,
                 count(*) AS n_cells
          FROM ({KEYWORDS_SQL}) GROUP BY keyword)
    LEFT JOIN (SELECT keywords, timeframe, count(DISTINCT response_id) AS tries
               FROM interest_responses WHERE geo = 'VN' AND cat = 0 AND gprop = ''
               GROUP BY ALL) USING (keywords, timeframe)
    LEFT JOIN ({LATEST_ANSWERS_SQL}) USING (keywords, timeframe)
    WHERE reason IS NOT NULL
"""
