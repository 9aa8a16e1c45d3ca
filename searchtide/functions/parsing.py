"""Strict parsers for user-entered strings. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_MONTH_KEY_PATTERN = r"[1-9][0-9]{3}/(0?[1-9]|1[0-2])"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches, else null. Anchoring with ``$`` would allow a trailing newline."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _extract_full_match(text, _DATE_PATTERN).try_cast("date")


def parse_day_of_moment(text: Column) -> Column:
    """Parse the date from ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, ignoring surrounding spaces."""
    return _extract_full_match(
        F.trim(text), f"{_DATE_PATTERN}( {_TIME_PATTERN})?"
    ).try_cast("date")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, ignoring surrounding spaces."""
    return _extract_full_match(F.trim(text), _INTEGER_PATTERN).try_cast("int")


def parse_month_key(text: Column) -> Column:
    """Parse a month key such as ``2020/3`` or ``2020/03`` into the first day of that month."""
    return F.translate(
        _extract_full_match(text, _MONTH_KEY_PATTERN), "/", "-"
    ).try_cast("date")
