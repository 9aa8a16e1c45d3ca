"""Test gap filling in stored series against hand-computed results."""

import pytest

from searchtide.jobs.refetching import refetch_series_gaps
from tests.support import make_responses, assert_rows, collect_multiset, day, make_facts

STORED_ROWS = [
    ("phim", "2020-01-05", 10, "Film"),
    ("phim", "2020-01-05", 99, "Film"),
    ("phim", "2020-01-12", None, "Film"),
    ("phim", "2020-02-16", 20, "Film"),
    ("phim", "2020-01-05", 0, "News"),
    ("phim", "2020-02-16", 0, "News"),
    ("tết", "2020-01-05", 1, "News"),
    ("tết", "2020-01-13", 1, "News"),
]

REQUESTED_TIMEFRAME = "2019-12-30 2020-02-22"
SCORES = {
    "2020-01-05": [15],
    "2020-01-12": [3],
    "2020-01-12 05:00": [77],
    "2020-01-19": [-1],
    "2020-01-26": [2**31 - 1],
    "2020-02-16": [5],
}


@pytest.fixture
def refetch(spark, open_table, reports):
    open_table().append(make_facts(spark, STORED_ROWS))
    responses = make_responses(
        spark,
        [
            (["phim"], REQUESTED_TIMEFRAME, {"2020-01-05": [1]}),
            (["phim"], REQUESTED_TIMEFRAME, SCORES),
        ],
    )
    return lambda: refetch_series_gaps(open_table(), responses, reports, margin_days=7)


def test_responses_are_rescaled_using_overlapping_dates(refetch, reports):
    gap_start = day("2020-01-06")
    expected = [
        ("phim", "Film", gap_start, day("2020-01-12"), "filled", 5, 1.5),
        ("phim", "Film", gap_start, day("2020-01-19"), "filled", -2, 1.5),
        ("phim", "News", gap_start, None, "unusable", None, None),
        ("tết", "News", gap_start, None, "unanswered", None, None),
    ]
    assert_rows(refetch(), expected)
    expected_requests = [
        (["phim"], REQUESTED_TIMEFRAME),
        (["tết"], "2019-12-30 2020-01-19"),
    ]
    assert_rows(
        reports.read("gap_requests"),
        [(*request, "VN", 0, "", "VN", 360) for request in expected_requests],
    )
    expected_open_gaps = [
        ("phim", "Film", day("2020-01-20"), day("2020-02-15"), "partly_filled"),
        ("phim", "News", gap_start, day("2020-02-15"), "unusable"),
        ("tết", "News", gap_start, day("2020-01-12"), "unanswered"),
    ]
    assert_rows(reports.read("open_gaps"), expected_open_gaps)


def test_refetch_is_atomic_and_idempotent(spark, refetch, open_table, stop_at_commit):
    with stop_at_commit():
        refetch()
    assert collect_multiset(open_table().read()) == collect_multiset(
        make_facts(spark, STORED_ROWS)
    )
    expected = [
        *STORED_ROWS[:2],
        ("phim", "2020-01-12", 5, "Film"),
        *STORED_ROWS[3:],
        ("phim", "2020-01-19", -2, "Film"),
    ]
    for _ in range(2):
        refetch()
        assert collect_multiset(open_table().read()) == collect_multiset(
            make_facts(spark, expected)
        )
