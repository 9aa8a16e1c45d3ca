"""Date and time expressions. Timestamps are interpreted in UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

MONTH_NUMBERS = range(1, 13)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def month_start(day: Column | str = "date") -> Column:
    return F.trunc(day, "month")


def month_index(day: Column | str = "date") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def month_partition_key(day: Column | str = "date") -> Column:
    """Return the month as an integer partition key, e.g. 202003."""
    return F.year(day) * 100 + F.month(day)


def month_label(day: Column | str) -> Column:
    """Format the month as a report label, e.g. ``03/2020``."""
    return F.date_format(day, "MM/yyyy")


def month_key(day: Column | str) -> Column:
    """Format the month to match analyst input, e.g. ``2020/3``."""
    return F.date_format(day, "yyyy/M")


def timeframe(start_date: Column, end_date: Column) -> Column:
    """Format a date range as a request's space-separated timeframe string."""
    return F.concat(start_date.cast("string"), F.lit(" "), end_date.cast("string"))


def in_years(years: Iterable[int], day: str = "date") -> Column:
    """Return whether the date falls in any of the given years.

    Uses range predicates because they are pushed down to Parquet and JDBC scans, unlike ``year(day)``.
    """
    predicates = [
        F.col(day).between(date(year, 1, 1), date(year, 12, 31)) for year in years
    ]
    return reduce(or_, predicates, F.lit(False))
