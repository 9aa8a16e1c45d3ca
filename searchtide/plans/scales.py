"""Plans that normalize scores from different responses to a common scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.operators import chains, rescaling
from searchtide.plans.common import (
    ANCHOR_KEYWORD,
    ANSWERS_SQL,
    BOTH_YEARS_RANGE,
    LATEST_ANSWERS_SQL,
    LATEST_RANGE,
    RESPONSES_SQL,
    YEAR_RANGE,
    series_points_sql,
)
from searchtide.sources.inputs import Inputs


def rescale_by_anchor(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR_KEYWORD
) -> DataFrame:
    """Rescale each keyword's 2020 scores relative to the anchor keyword in the same request."""
    return rescaling.rescale_by_anchor(
        Inputs(spark, data_dir).responses(), anchor, YEAR_RANGE
    )


RESCALE_BY_ANCHOR_SQL = f"""
    WITH listed AS (
        SELECT *, unnest(list_distinct(keywords)) AS keyword,
               list_max([p.scores[list_position(keywords, '{ANCHOR_KEYWORD}')] FOR p IN timeline]) AS peak
        FROM ({ANSWERS_SQL}) WHERE timeframe = '{YEAR_RANGE.timeframe}'),
    latest AS (
        SELECT * FROM listed WHERE peak > 0 AND keyword <> '{ANCHOR_KEYWORD}'
        QUALIFY row_number() OVER (
            PARTITION BY keyword ORDER BY fetched_at DESC, response_id DESC) = 1)
    SELECT keyword, point_no::INT AS point_no, response_id, timezone('UTC', point.ts)::DATE AS date,
           point.scores[list_position(keywords, keyword)]::DOUBLE * 100 / peak AS value
    FROM (SELECT * EXCLUDE (timeline), unnest(timeline) AS point,
                 generate_subscripts(timeline, 1) AS point_no
          FROM latest)
    WHERE date IS NOT NULL AND value IS NOT NULL
"""


def stitch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each keyword's 2019-2020 series with the latest date range, rescaled to match."""
    responses = Inputs(spark, data_dir).responses()
    return rescaling.stitch_ranges(responses, BOTH_YEARS_RANGE, LATEST_RANGE)


STITCH_RANGES_SQL = f"""
    WITH dates AS (
        SELECT keyword, date,
               arg_min(value, point_no) FILTER (timeframe = '{BOTH_YEARS_RANGE.timeframe}') AS a,
               arg_min(value, point_no) FILTER (timeframe = '{LATEST_RANGE.timeframe}') AS b
        FROM ({series_points_sql(LATEST_ANSWERS_SQL)}) WHERE NOT is_partial GROUP BY ALL),
    factors AS (
        SELECT keyword, sum(a) / sum(b) AS factor FROM dates WHERE a IS NOT NULL AND b IS NOT NULL
        GROUP BY keyword HAVING sum(a) > 0 AND sum(b) > 0)
    SELECT keyword, date, if(a IS NULL, 'new', 'old') AS source, coalesce(a, b * factor) AS value,
           factor
    FROM dates JOIN factors USING (keyword) WHERE value IS NOT NULL
"""


def refetch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score drift between consecutive successful responses to the same request."""
    return rescaling.refetch_drift(Inputs(spark, data_dir).responses())


REFETCH_DRIFT_SQL = f"""
    WITH answers AS ({RESPONSES_SQL} WHERE status = 'ok'),
    pairs AS (
        SELECT response_id, lag(response_id) OVER (
                   PARTITION BY keywords, timeframe, geo, cat, gprop
                   ORDER BY fetched_at, response_id) AS previous_id
        FROM answers QUALIFY previous_id IS NOT NULL),
    points AS (
        SELECT * FROM (SELECT response_id, keywords, unnest(timeline) AS point,
                              generate_subscripts(timeline, 1) AS point_no FROM answers)
        QUALIFY row_number() OVER (PARTITION BY response_id, point.ts ORDER BY point_no) = 1),
    scores AS (
        SELECT response_id, point.ts AS ts, place, point.scores[place]::BIGINT AS score
        FROM (SELECT *, generate_subscripts(keywords, 1) AS place FROM points))
    SELECT response_id, previous_id, count(score - earlier) AS n_compared,
           count(*) FILTER (score <> earlier) AS n_changed, max(abs(score - earlier)) AS max_change
    FROM pairs LEFT JOIN scores USING (response_id)
    LEFT JOIN scores AS previous (previous_id, ts, place, earlier) USING (previous_id, ts, place)
    GROUP BY ALL
"""


def comparable_keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords whose 2020 scores are comparable through chains of shared requests."""
    response_weights = chains.compute_response_weights(
        Inputs(spark, data_dir).responses(), YEAR_RANGE
    )
    return chains.find_comparable_keyword_groups(response_weights)


def calibrate_through_chains(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR_KEYWORD
) -> DataFrame:
    """Compute each keyword's 2020 popularity relative to the anchor via chains of shared requests."""
    response_weights = chains.compute_response_weights(
        Inputs(spark, data_dir).responses(), YEAR_RANGE
    )
    return chains.calibrate_through_chains(response_weights, anchor)
