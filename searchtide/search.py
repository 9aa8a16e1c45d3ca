"""Trend service request parameters: date range, search options and locale."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The service compares at most this many keywords in one request.
MAX_KEYWORDS_PER_REQUEST = 5


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both bounds."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The range starts on {self.first_day}, after its end {self.last_day}"
            )

    @classmethod
    def of_years(cls, first_year: int, last_year: int | None = None) -> DateRange:
        return cls(date(first_year, 1, 1), date(last_year or first_year, 12, 31))

    @classmethod
    def parse(cls, first_day: str, last_day: str) -> DateRange:
        return cls(date.fromisoformat(first_day), date.fromisoformat(last_day))

    @property
    def timeframe(self) -> str:
        """The range as the service writes it, such as ``2020-01-01 2020-12-31``."""
        return f"{self.first_day} {self.last_day}"


@dataclass(frozen=True)
class SearchOptions:
    """Region, topic filter and search type. The defaults are Vietnam, all topics, web search."""

    geo: str = "VN"
    cat: int = 0
    gprop: str = ""


@dataclass(frozen=True)
class Locale:
    """Language and time zone offset (in minutes) sent with each request."""

    hl: str = "VN"
    tz: int = 360


DEFAULT_OPTIONS = SearchOptions()
DEFAULT_LOCALE = Locale()
