"""Minimal edge-case inputs for each query, with hand-computed expected results.

All rows are synthetic test data. IDs are assigned in row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from searchtide.plans.common import ANCHOR_KEYWORD

YEAR = "2020-01-01 2020-12-31"
BOTH_YEARS = "2019-01-01 2020-12-31"
LATEST = "2020-07-01 2021-06-30"
DEC = date(2019, 12, 1)
JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)
HEADERS = {"c01": "A/B", "c02": "C"}


@dataclass(frozen=True)
class Example:
    expected: Sequence[tuple]
    trend_facts: Sequence[tuple] = ()
    legacy_facts: Sequence[tuple] = ()
    keyword_sheet: Sequence[tuple] = ()
    interest_responses: Sequence[tuple] = ()
    interest_feed: Sequence[tuple] = ()
    month_lookups: Sequence[tuple] = ()


def date_at(days: int) -> date:
    """Return the date `days` days after 2020-01-01."""
    return JAN + timedelta(days)


def timestamp_at(days: int, **offsets: int) -> datetime:
    return datetime(2020, 1, 1, tzinfo=timezone.utc) + timedelta(days, **offsets)


def series(
    keyword: str, values: dict[int, int | None], category: str | None = "C"
) -> list[tuple]:
    return [(keyword, date_at(days), value, category) for days, value in values.items()]


def make_response(
    keywords: list,
    points: dict | None,
    timeframe: str = YEAR,
    status: str = "ok",
    minute: int = 0,
) -> tuple:
    timeline = points and [
        (timestamp_at(days), scores, False) for days, scores in points.items()
    ]
    return (
        timestamp_at(600, minutes=minute),
        keywords,
        timeframe,
        "VN",
        0,
        "",
        status,
        timeline or None,
    )


def make_event(
    keyword: str,
    ts: datetime | None,
    value: int | None,
    is_partial: bool | None,
    arrival_ts: datetime,
) -> tuple:
    return (arrival_ts, keyword, "C", ts, value, is_partial)


_HISTORY = {0: 10, 1: 10, 2: 10, 3: 30, 4: 30, 5: 30}
_ELEVEN_KEYWORDS = [f"k{index:02d}" for index in range(11)]

_AUDIT_FACTS = [
    *series("a", {0: 5, 7: None}),
    *series("a", {0: 6, 7: 0}),
    *series("a", {0: 100, 7: 101}, "D"),
    ("b", None, -1, "C"),
    *series("b", {0: 1}, None) * 2,
]

_POLLED_EVENTS = [
    make_event("a", timestamp_at(30, hours=23), 10, True, timestamp_at(40)),
    make_event("a", timestamp_at(30, hours=23), 20, False, timestamp_at(40)),
    make_event("a", timestamp_at(30, hours=23), 30, False, timestamp_at(40)),
    make_event("a", timestamp_at(30, hours=23), 40, True, timestamp_at(41)),
    make_event("a", timestamp_at(31), 10, None, timestamp_at(41)),
    make_event("a", timestamp_at(31), None, False, timestamp_at(40)),
    make_event("a", timestamp_at(0), 0, False, timestamp_at(40)),
    *[make_event("a", None, 7, False, timestamp_at(40))] * 2,
]

EXAMPLES = {
    "moving_average": Example(
        trend_facts=[
            *series("a", {0: 10, 27: 20, 28: None}),
            *series("a", {27: 99, 28: 60}, "D"),
        ],
        expected=[
            ("a", date_at(0), 10, 1, 10.0),
            ("a", date_at(27), 20, 2, 15.0),
            ("a", date_at(28), 60, 2, 40.0),
        ],
    ),
    "interest_spikes": Example(
        trend_facts=[
            *series("84 days", _HISTORY | {84: 40}),
            *series("85 days", _HISTORY | {85: 100}),
            *series("under double", dict.fromkeys(range(6), 30) | {6: 59}),
            *series("under 20 more", dict.fromkeys(range(6), 1) | {6: 20}),
        ],
        expected=[("84 days", date_at(84), 40, 20.0, 6)],
    ),
    "series_gaps": Example(
        trend_facts=[
            *series("a", {0: 1, 7: 1, 10: None, 15: 0}),
            *series("a", {11: 1, 40: 1}, None),
        ],
        expected=[("a", "C", date_at(8), date_at(14), 7, "2020-01-09 2020-01-15")],
    ),
    "resample_to_weeks": Example(
        trend_facts=series("a", {3: 7, 4: 10, 10: 30, 25: 50}),
        expected=[
            ("a", date_at(-3), 1, 7.0),
            ("a", date_at(4), 2, 20.0),
            ("a", date_at(11), 0, 30.0),
            ("a", date_at(18), 0, 40.0),
            ("a", date_at(25), 1, 50.0),
        ],
    ),
    "seasonal_index": Example(
        trend_facts=[*series("a", {30: 20, 31: 10, 366: 40}), *series("zero", {0: 0})],
        expected=[
            ("a", 1, 2, 30.0, 1.5),
            ("a", 2, 1, 10.0, 0.5),
            ("zero", 1, 1, 0.0, None),
        ],
    ),
    "trend_slopes": Example(
        trend_facts=[
            *series("a", {1: 0, 2: 3, 3: 3}),
            *series("flat", {5: 4, 9: 4}),
            *series("one", {0: 1}),
        ],
        expected=[("a", 3, 1.5, -1.0, 0.75), ("flat", 2, 0.0, 4.0, None)],
    ),
    "correlate_with_leaders": Example(
        trend_facts=[
            *series("up", {n: n for n in range(-1, 26)}),
            *series("down", {n: 60 - 2 * n for n in range(26)}),
            *series("25 dates", {n: n for n in range(-1, 25)}),
            *series("sixth", dict.fromkeys(range(26), 1)),
            *series("fourth", {0: 27}),
            *series("fifth", {0: 26}),
        ],
        expected=[
            ("up", "down", 26, -1.0),
            ("down", "up", 26, -1.0),
            ("up", "sixth", 26, None),
            ("down", "sixth", 26, None),
        ],
    ),
    "rescale_by_anchor": Example(
        interest_responses=[
            make_response(["a", ANCHOR_KEYWORD], {0: [1, 1]}),
            make_response(
                ["a", ANCHOR_KEYWORD, "a"], {0: [None, 40, 1], 7: [100, 10, 2]}
            ),
            make_response(["a", ANCHOR_KEYWORD], {0: [5, 0]}),
        ],
        expected=[("a", 2, 2, date_at(7), 250.0)],
    ),
    "stitch_ranges": Example(
        interest_responses=[
            make_response(["a"], {0: [5], 200: [10], 207: [20]}, BOTH_YEARS),
            make_response(["a"], {200: [50], 207: [70], 400: [100]}, LATEST),
            make_response(["zero"], {200: [0]}, BOTH_YEARS),
            make_response(["zero"], {200: [9]}, LATEST),
        ],
        expected=[
            *[
                ("a", date_at(days), "old", value, 0.25)
                for days, value in {0: 5.0, 200: 10.0, 207: 20.0}.items()
            ],
            ("a", date_at(400), "new", 25.0, 0.25),
        ],
    ),
    "refetch_drift": Example(
        interest_responses=[
            make_response(["a", "b"], {0: [1, 9, 50], 7: [None, 4]}, minute=1),
            make_response(["a", "b"], {0: [1, 2, 0], 7: [3, 5], 14: [1, 1]}),
            make_response(["a", "b"], None, minute=1),
            make_response(["b", "a"], {0: [1, 1]}),
        ],
        expected=[(1, 2, 3, 2, 7), (3, 1, 0, 0, None)],
    ),
    "unanswered_keywords": Example(
        keyword_sheet=[("new", "new"), ("down", "blank"), ("dull", "fine")],
        interest_responses=[
            make_response(["new"], {0: [1]}, BOTH_YEARS),
            make_response(["down"], None, status="throttled"),
            make_response(["blank"], {0: [1]}),
            make_response(["blank"], None),
            make_response(["dull"], {0: [0, 5]}),
            make_response(["fine"], {0: [1]}),
            make_response(["fine"], None, status="error"),
        ],
        expected=[
            ("new", "never_asked", 2, 0),
            ("down", "failed", 1, 1),
            ("blank", "empty", 1, 2),
            ("dull", "no_interest", 1, 1),
        ],
    ),
    "unpivot_responses": Example(
        interest_responses=[
            make_response(["a", "a"], {0: [0]}),
            make_response(["b"], {1: [1, 2]}),
            make_response(["c"], {0: [1]}, status="error"),
        ],
        expected=[
            (1, 1, 1, "a", "2020-01-01 00:00:00", date_at(0), 0),
            (1, 1, 2, "a", "2020-01-01 00:00:00", date_at(0), None),
            (2, 1, 1, "b", "2020-01-02 00:00:00", date_at(1), 1),
        ],
    ),
    "rank_all_keywords": Example(
        trend_facts=[
            *series("a", {-1: 0, 0: 1, 365: 3}),
            *series("B", {0: 4}),
            *series("c", {0: 2, 366: None}),
        ],
        expected=[
            (2019, "a", 0, 1, 1, None),
            (2020, "B", 4, 1, 1, 0.4),
            (2020, "a", 4, 2, 1, 0.8),
            (2020, "c", 2, 3, 3, 1.0),
        ],
    ),
    "monthly_leaderboards": Example(
        trend_facts=[
            *[(keyword, date_at(-1), 1, "C") for keyword in _ELEVEN_KEYWORDS],
            *series("k10", {30: 2, 60: 3}),
        ],
        expected=[
            *[
                (DEC, rank, keyword, 1, None)
                for rank, keyword in enumerate(_ELEVEN_KEYWORDS[:10], start=1)
            ],
            (JAN, 1, "k10", 2, 11),
            (MAR, 1, "k10", 3, None),
        ],
    ),
    "top_keywords_per_category": Example(
        trend_facts=[
            *[(keyword, JAN, 1, "C") for keyword in _ELEVEN_KEYWORDS],
            ("k10", JAN, 0, "D"),
            ("k10", JAN, 9, None),
        ],
        expected=[
            *[
                (2020, "C", rank, keyword, 1, 1 / 11)
                for rank, keyword in enumerate(_ELEVEN_KEYWORDS[:10], start=1)
            ],
            (2020, "D", 1, "k10", 0, None),
        ],
    ),
    "peak_chart_series": Example(
        trend_facts=[
            *series("a", {0: 1, 30: 3, 31: 4, 60: 1}),
            *series("b", {-1: None, 0: 2}),
        ],
        expected=[
            (2020, position, keyword, name, value)
            for position, keyword, values in [
                (0, "a", (1, 9, 4)),
                (1, "a", (2, 9, 4)),
                (2, "b", (3, 2, 2)),
            ]
            for name, value in zip(("rank", "total", "peak_total"), values)
        ],
    ),
    "category_rollup": Example(
        trend_facts=[
            *series("a", {30: 1, 31: 2}),
            ("a", JAN, None, None),
            ("b", None, 9, "C"),
        ],
        expected=[
            ("month", "C", 2020, 1, 1, 1, 1),
            ("month", "C", 2020, 2, 1, 1, 2),
            ("month", None, 2020, 1, 1, 1, None),
            ("year", "C", 2020, None, 2, 1, 3),
            ("year", None, 2020, None, 1, 1, None),
            ("category", "C", None, None, 2, 1, 3),
            ("category", None, None, None, 1, 1, None),
            ("all", None, None, None, 3, 1, 3),
        ],
    ),
    "year_over_year_change": Example(
        trend_facts=[
            *series("a", {-1: 4, 0: 5}),
            *series("b", {-365: 4, 365: 1}),
            *series("c", {-1: 0, 0: 0}),
            *series("d", {-366: 9, -1: None, 0: 0}),
            *series("e", {-1: 2, 366: 9}),
        ],
        expected=[
            ("a", 4, 5, 1, 0.25, "up"),
            ("b", 4, 1, -3, -0.75, "down"),
            ("c", 0, 0, 0, None, "same"),
            ("d", None, 0, 0, None, "new"),
            ("e", 2, None, -2, -1.0, "gone"),
        ],
    ),
    "month_over_month_change": Example(
        trend_facts=series("a", {-1: 5, 0: 1, 30: 2, 59: None, 60: 4}),
        expected=[
            ("a", DEC, 5, None, 5),
            ("a", JAN, 3, -2, 3),
            ("a", FEB, None, None, 3),
            ("a", MAR, 4, None, 7),
        ],
    ),
    "lookup_month_totals": Example(
        trend_facts=[
            *series("a", {30: 1, 31: 2, 59: 4, 60: None}),
            ("a", FEB, 8, None),
        ],
        month_lookups=[
            ("a", "2020/2"),
            ("a", "2020/02"),
            ("a", "2020/3"),
            ("a", "2020/13"),
            (None, "2020/1"),
        ],
        expected=[
            (1, "a", FEB, 14),
            (2, "a", FEB, 14),
            (3, "a", MAR, None),
            (4, "a", None, None),
            (5, None, JAN, None),
        ],
    ),
    "category_own_month_grid": Example(
        trend_facts=[
            *series("a", {-1: 9, 0: 1, 30: None, 366: 9}),
            ("a", JAN, 9, None),
            ("a", None, 9, "D"),
        ],
        expected=[
            ("C", "a", JAN, 2, 1),
            *[("C", "a", date(2020, month, 1), 0, 0) for month in range(2, 13)],
            *[("D", "a", date(2020, month, 1), 0, 0) for month in range(1, 13)],
        ],
    ),
    "category_overlap": Example(
        trend_facts=[
            *_AUDIT_FACTS,
            ("A", None, None, "D"),
            ("z", JAN, 1, "E"),
        ],
        expected=[("C", "D", 2, 2, 1, 1 / 3)],
    ),
    "fact_quality_profile": Example(
        trend_facts=_AUDIT_FACTS,
        expected=[
            ("C", 5, 2, 1, 1, 1, 1, 2, 1),
            ("D", 2, 1, 0, 0, 0, 1, 0, 0),
            (None, 2, 1, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "double_count_audit": Example(
        trend_facts=_AUDIT_FACTS, expected=[("a", 2, 212, 206, 5)]
    ),
    "catalog_coverage": Example(
        trend_facts=_AUDIT_FACTS,
        keyword_sheet=[("a", "a"), (None, "a")],
        expected=[
            ("A_B", "a", 1, 0, None, None, "not_loaded"),
            ("C", "a", 2, 4, date_at(0), date_at(7), "loaded"),
            ("C", "b", 0, 1, None, None, "unlisted"),
            ("D", "a", 0, 2, date_at(0), date_at(7), "unlisted"),
        ],
    ),
    "reconcile_legacy_facts": Example(
        trend_facts=[
            *series("a", {0: 0, 1: 2, 2: 3}, "A_B"),
            *series("a", {0: 1, 1: 5}, "A/B"),
        ],
        legacy_facts=[
            (date_at(days), "['a']  ", value, "A/B ")
            for days, value in [(0, 1), (1, 5), (2, 0), (3, 1), (4, 1)]
        ],
        expected=[("a", 1, 1, 1, 2)],
    ),
    "approx_heavy_keywords": Example(
        trend_facts=[
            ("a", None, 9986, None),
            *series("a tenth of 1%", {0: 10, 1: -5}),
            *series("less", {0: 4}),
        ],
        expected=[("a", 9986, 10_000), ("a tenth of 1%", 10, 10_000)],
    ),
    "union_batches": Example(
        trend_facts=[("a", JAN, 1, "A_B")],
        legacy_facts=[(JAN, "['a'] ", 1, "A/B ")],
        expected=[(1, "a", JAN, 1, "A_B", False), (1, "a", JAN, 1, "A/B", True)],
    ),
    "lookup_top_months": Example(
        trend_facts=[
            *[(keyword, date_at(30), 1, "C") for keyword in _ELEVEN_KEYWORDS],
            ("k00", DEC, 5, "C"),
            ("k10", DEC, 9, "C"),
        ],
        expected=[
            *[(rank, _ELEVEN_KEYWORDS[rank - 1], 1, JAN, 1) for rank in range(1, 11)],
            (1, "k00", 1, DEC, 5),
        ],
    ),
    "category_monthly_totals": Example(
        trend_facts=[*_AUDIT_FACTS, ("a", FEB, None, "C")],
        expected=[
            ("C", "a", JAN, 11),
            ("C", "a", FEB, None),
            ("D", "a", JAN, 201),
            (None, "b", JAN, 2),
        ],
    ),
    "stream_ingest_keep_first": Example(
        interest_feed=_POLLED_EVENTS,
        expected=[
            (1, "a", date_at(30), 10, "C"),
            (6, "a", FEB, None, "C"),
            (7, "a", JAN, 0, "C"),
            (8, "a", None, 7, "C"),
            (9, "a", None, 7, "C"),
        ],
    ),
    "stream_latest_values": Example(
        interest_feed=_POLLED_EVENTS,
        expected=[
            ("a", "C", timestamp_at(30, hours=23), 3, 30, True),
            ("a", "C", timestamp_at(31), 5, 10, False),
            ("a", "C", timestamp_at(0), 7, 0, True),
        ],
    ),
    "stream_monthly_totals": Example(
        interest_feed=_POLLED_EVENTS, expected=[("C", "a", JAN, 2, 30)]
    ),
    "stream_top_with_peak_month": Example(
        interest_feed=[
            *_POLLED_EVENTS,
            make_event("B", timestamp_at(60), 20, True, timestamp_at(70)),
            make_event("a", timestamp_at(0, seconds=-1), 1, False, timestamp_at(9)),
        ],
        expected=[
            (2020, 1, "B", 20, MAR),
            (2020, 2, "a", 20, JAN),
            (2019, 1, "a", 1, DEC),
        ],
    ),
    "stream_interest_bursts": Example(
        interest_feed=[
            make_event("a", ts, value, False, timestamp_at(40))
            for ts, value in zip(
                [
                    timestamp_at(0),
                    timestamp_at(7),
                    timestamp_at(7),
                    timestamp_at(10),
                    timestamp_at(14, microseconds=1),
                ],
                [50, 60, 70, 49, 55],
            )
        ],
        expected=[
            ("a", timestamp_at(0), timestamp_at(7), 2, 70),
            (
                "a",
                timestamp_at(14, microseconds=1),
                timestamp_at(14, microseconds=1),
                1,
                55,
            ),
        ],
    ),
    "stream_partial_settlement": Example(
        interest_feed=[
            make_event("a", timestamp_at(0), 90, False, timestamp_at(20)),
            make_event("a", timestamp_at(0), 91, False, timestamp_at(20)),
            *[
                make_event("a", timestamp_at(0), 1, True, arrival_ts)
                for arrival_ts in (
                    timestamp_at(6, microseconds=-1),
                    timestamp_at(6),
                    timestamp_at(20),
                    timestamp_at(21),
                )
            ],
        ],
        expected=[
            (3, "a", 1, None, None),
            (4, "a", 1, 1, 90),
            (5, "a", 1, 1, 90),
            (6, "a", 1, None, None),
        ],
    ),
    "stream_load_responses": Example(
        keyword_sheet=[("a", "a"), ("a", None)],
        interest_responses=[
            make_response(["a"], {0: [1], 7: [2]}, minute=1),
            make_response(["a"], {0: [3], 7: [None]}, BOTH_YEARS),
            make_response(["a", "b"], {14: [1, 1]}),
            make_response(["b"], {0: [1]}),
        ],
        expected=[
            ("a", date_at(0), "A_B", 3, 2),
            ("a", date_at(0), "C", 3, 2),
            ("a", date_at(7), "A_B", 2, 1),
            ("a", date_at(7), "C", 2, 1),
        ],
    ),
    "stream_fetch_health": Example(
        interest_responses=[
            make_response(["a"], {0: [None]}),
            make_response(["a"], None, minute=59),
            make_response(["a"], None, status="throttled", minute=60),
            make_response(["a"], {0: [1]}, status="OK", minute=60),
        ],
        expected=[
            (timestamp_at(600), 2, 1, 1, 0, 0),
            (timestamp_at(600, hours=1), 2, 0, 0, 1, 1),
        ],
    ),
}
