"""Explicit schemas for the input tables and the fact table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maximum length of a keyword or category in the fact table, in code points.
MAX_TEXT_LENGTH = 255

# Range of the interest scores reported by the trend service.
MIN_SCORE = 0
MAX_SCORE = 100

# One row per observation of a keyword's interest. IDs increase in load order.
FACTS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("keyword", StringType(), False),
        StructField("date", DateType()),
        StructField("value", IntegerType()),
        StructField("trend_type", StringType()),
    ]
)

# Natural key of an observation. Reloads may introduce duplicates.
FACT_KEY = ("keyword", "date", "trend_type")

# Legacy loader output: strings are padded and keywords are stored as stringified lists.
LEGACY_FACTS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("date", DateType()),
        StructField("keyword", StringType()),
        StructField("value", IntegerType()),
        StructField("trend_type", StringType()),
    ]
)

# One time series point in a response. Scores align by position with the request's keywords.
POINT = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("scores", ArrayType(IntegerType())),
        StructField("is_partial", BooleanType()),
    ]
)

# Trend service responses, one row per request attempt.
RESPONSES = StructType(
    [
        StructField("response_id", LongType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("keywords", ArrayType(StringType()), False),
        StructField("timeframe", StringType(), False),
        StructField("geo", StringType(), False),
        StructField("cat", IntegerType(), False),
        StructField("gprop", StringType(), False),
        StructField("status", StringType(), False),
        StructField("timeline", ArrayType(POINT)),
    ]
)

# Any other status is a failure.
STATUS_OK = "ok"
STATUS_THROTTLED = "throttled"

# Columns that identify the request a response belongs to.
REQUEST_KEY = ("keywords", "timeframe", "geo", "cat", "gprop")

# Weekly observation events emitted by a poller.
FEED = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("arrived_at", TimestampType(), False),
        StructField("keyword", StringType(), False),
        StructField("trend_type", StringType()),
        StructField("ts", TimestampType()),
        StructField("value", IntegerType()),
        StructField("is_partial", BooleanType()),
    ]
)

# Staged observations as raw, unvalidated strings.
STAGED_ROWS = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("batch_id", LongType(), False),
        StructField("keyword", StringType()),
        StructField("date_text", StringType()),
        StructField("value_text", StringType()),
        StructField("trend_type", StringType()),
    ]
)

# Raw, manually entered date ranges for load runs.
LOAD_RUNS = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("from_date", StringType()),
        StructField("to_date", StringType()),
    ]
)

# Lookup requests for a keyword's total in a given month.
MONTH_LOOKUPS = StructType(
    [
        StructField("lookup_id", LongType(), False),
        StructField("keyword", StringType()),
        StructField("month_key", StringType()),
    ]
)

SHEET_HEADERS = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("header", StringType(), False),
    ]
)


def sheet_schema(column_names: Iterable[str]) -> StructType:
    """The wide keyword sheet: the row order, then one text column per category."""
    category_fields = [StructField(name, StringType()) for name in column_names]
    return StructType([StructField("row_pos", LongType(), False), *category_fields])
