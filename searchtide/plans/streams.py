"""Plans that run the streaming jobs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.plans.common import (
    ANSWERS_SQL,
    CELLS_SQL,
    EVENTS_SQL,
    RESPONSES_SQL,
    series_points_sql,
)
from searchtide.sources.inputs import Inputs
from searchtide.streaming import feed, responses
from searchtide.workspace import new_work_folder

_COMPLETE_EVENTS_SQL = f"""
    {EVENTS_SQL} WHERE ts IS NOT NULL AND value IS NOT NULL AND trend_type IS NOT NULL
"""


def stream_ingest_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed into a fact table, keeping the first event to arrive per observation."""
    job = feed.FirstArrivals(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_feed"))


STREAM_INGEST_KEEP_FIRST_SQL = f"""
    SELECT event_id, keyword, date, value, trend_type FROM ({EVENTS_SQL})
    QUALIFY date IS NULL OR trend_type IS NULL OR row_number() OVER (
        PARTITION BY keyword, date, trend_type ORDER BY arrived_at, event_id) = 1
"""


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each feed observation, preferring settled over partial values."""
    job = feed.LatestValues(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_feed"))


STREAM_LATEST_VALUES_SQL = f"""
    SELECT keyword, trend_type, ts, event_id, value, is_partial IS FALSE AS is_settled
    FROM ({_COMPLETE_EVENTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY keyword, trend_type, ts
                               ORDER BY is_settled DESC, arrived_at DESC, event_id DESC) = 1
"""


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per category and keyword, including all late data and corrections."""
    job = feed.SettledMonthlyTotals(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_feed"))


STREAM_MONTHLY_TOTALS_SQL = f"""
    SELECT trend_type, keyword, date_trunc('month', timezone('UTC', ts))::DATE AS month,
           count(*) AS n_points, sum(value)::BIGINT AS total
    FROM ({STREAM_LATEST_VALUES_SQL}) WHERE is_settled GROUP BY ALL
"""


def stream_top_with_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top ten keywords per year, each with its peak month."""
    job = feed.LiveLeaderboard(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_feed"))


STREAM_TOP_WITH_PEAK_MONTH_SQL = f"""
    WITH firsts AS (
        SELECT keyword, date, trend_type, first(value ORDER BY arrived_at, event_id) AS value
        FROM ({_COMPLETE_EVENTS_SQL}) GROUP BY ALL),
    months AS (
        SELECT year(date)::INT AS year, keyword, date_trunc('month', date)::DATE AS month,
               sum(value) AS height
        FROM firsts GROUP BY ALL)
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY sum(height) DESC, keyword) AS rank,
           keyword, sum(height)::BIGINT AS total,
           first(month ORDER BY height DESC, month) AS peak_month
    FROM months GROUP BY year, keyword QUALIFY rank <= 10
"""


def stream_interest_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which a keyword's value was at least 50."""
    job = feed.InterestBursts(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_feed"))


STREAM_INTEREST_BURSTS_SQL = """
    WITH points AS (
        SELECT keyword, ts, max(value) AS value,
               coalesce(ts > lag(ts) OVER (PARTITION BY keyword ORDER BY ts) + INTERVAL 168 HOURS,
                        true) AS opens
        FROM interest_feed WHERE ts IS NOT NULL AND value >= 50 GROUP BY keyword, ts)
    SELECT keyword, first_ts, max(ts) AS last_ts, count(*) AS n_points, max(value) AS peak_value
    FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY keyword ORDER BY ts) AS first_ts
          FROM points)
    GROUP BY ALL
"""


def stream_partial_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each partial value to the first settled value that arrived within the next two weeks."""
    job = feed.PartialSettlements(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_feed"))


STREAM_PARTIAL_SETTLEMENT_SQL = f"""
    WITH events AS ({_COMPLETE_EVENTS_SQL})
    SELECT early.event_id, early.keyword, early.value AS partial_value,
           late.event_id AS settled_id, late.value AS settled_value
    FROM events early LEFT JOIN (SELECT * FROM events WHERE NOT is_partial) late
         ON late.keyword = early.keyword AND late.trend_type = early.trend_type
        AND late.ts = early.ts
        AND late.arrived_at BETWEEN early.arrived_at AND early.arrived_at + INTERVAL 336 HOURS
    WHERE early.is_partial
    QUALIFY row_number() OVER (
        PARTITION BY early.event_id ORDER BY late.arrived_at, late.event_id) = 1
"""


def stream_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming responses as facts under every category that lists their keyword."""
    inputs = Inputs(spark, data_dir)
    job = responses.ResponseFacts(
        spark, new_work_folder(spark, "stream"), inputs.sheet()
    )
    return job.catch_up(inputs.path("interest_responses"))


STREAM_LOAD_RESPONSES_SQL = f"""
    SELECT keyword, date, trend_type, value, response_id
    FROM ({series_points_sql(ANSWERS_SQL)})
    JOIN (SELECT DISTINCT keyword, trend_type FROM ({CELLS_SQL})) USING (keyword)
    WHERE length(keyword) <= 255 AND length(trend_type) <= 255
    QUALIFY row_number() OVER (
        PARTITION BY keyword, date, trend_type ORDER BY fetched_at, response_id, point_no) = 1
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of answered, empty, throttled and failed requests."""
    job = responses.FetchHealth(spark, new_work_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).path("interest_responses"))


STREAM_FETCH_HEALTH_SQL = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
           count(*) AS n_responses,
           count(*) FILTER (status = 'ok' AND len(timeline) > 0) AS n_answered,
           count(*) FILTER (status = 'ok' AND coalesce(len(timeline), 0) = 0) AS n_empty,
           count(*) FILTER (status = 'throttled') AS n_throttled,
           count(*) FILTER (status NOT IN ('ok', 'throttled')) AS n_failed
    FROM ({RESPONSES_SQL}) GROUP BY ALL
"""
