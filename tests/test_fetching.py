"""Tests for fetching responses, using a fake client that logs its calls to a directory."""

import json
import time
import uuid
from collections import Counter
from datetime import datetime

import pytest

from searchtide.jobs.fetching import fetch_responses
from searchtide.operators.catalog import (
    get_non_blank_cells,
    plan_single_keyword_requests,
)
from searchtide.search import DateRange, Locale
from searchtide.sources.client import ClientError, Point, ResponseTable
from searchtide.streaming.responses import FetchHealth, ResponseFacts
from tests.support import assert_rows, day, make_sheet

YEAR_RANGE = DateRange.of_years(2020)
KEYWORDS = ["a", "bb", "ccc", "no data", "xxxx", "yyyyy"]


def make_recording_client(log_dir, failing_keyword=None):
    def client(request):
        (keyword,) = request.keywords
        if keyword == failing_keyword:
            raise ConnectionError("the service is down")
        start_time = time.time()
        time.sleep(0.1)
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps([keyword, start_time, time.time()])
        )
        return (
            []
            if keyword == "no data"
            else [Point(datetime(2020, 1, 5), [len(keyword)])]
        )

    return client


def calls(log_dir):
    return [json.loads(file.read_text()) for file in log_dir.iterdir()]


@pytest.fixture
def notes(tmp_path_factory):
    return tmp_path_factory.mktemp("calls")


@pytest.fixture
def sheet(spark):
    return make_sheet(spark, ["Film", "News"], [(keyword, "a") for keyword in KEYWORDS])


@pytest.fixture
def landed(spark, tmp_path):
    return lambda: ResponseTable(spark, str(tmp_path / "responses"))


@pytest.mark.parametrize(
    "pace", [{}, {"requests_per_commit": 5}], ids=["by default", "in two commits"]
)
def test_restart_fetches_only_missing_responses(sheet, landed, notes, reports, pace):
    requests = plan_single_keyword_requests(get_non_blank_cells(sheet), YEAR_RANGE)
    with pytest.raises(ClientError, match="the service is down"):
        fetch_responses(
            requests, make_recording_client(notes, "yyyyy"), landed(), reports, **pace
        )
    assert landed().read().count() == 5

    for _ in range(2):
        fetch_responses(
            requests, make_recording_client(notes), landed(), reports, **pace
        )
    assert Counter(keyword for keyword, *_ in calls(notes)) == Counter(KEYWORDS)
    assert_rows(
        landed().read().select("response_id"),
        [(response_id,) for response_id in range(1, 7)],
    )


def test_fetch_fails_fast_when_service_is_down(sheet, landed, notes, reports):
    def failing_client(request):
        (notes / uuid.uuid4().hex).write_text(json.dumps([request.hl, request.tz]))
        raise ConnectionError("too many requests")

    requests = plan_single_keyword_requests(get_non_blank_cells(sheet), YEAR_RANGE)
    with pytest.raises(ClientError, match="too many requests"):
        fetch_responses(
            requests,
            failing_client,
            landed(),
            reports,
            max_simultaneous=1,
            locale=Locale("fr", -60),
        )
    assert calls(notes) == [["fr", -60]] * 3


def test_streams_read_only_committed_responses(
    spark, sheet, landed, reports, tmp_path, stop_at_commit
):
    def fetch(keywords, score):
        cells_df = get_non_blank_cells(
            make_sheet(spark, ["Film"], [(keyword,) for keyword in keywords])
        )
        points = [Point(datetime(2020, 1, 5), [score])]
        fetch_responses(
            plan_single_keyword_requests(cells_df, YEAR_RANGE),
            lambda _: points,
            landed(),
            reports,
        )

    def run_streams():
        jobs = ResponseFacts(spark, f"{tmp_path}/facts", sheet), FetchHealth(
            spark, f"{tmp_path}/health"
        )
        for job in jobs:
            job.follow(landed()).awaitTermination()
        return [job.result() for job in jobs]

    with stop_at_commit():
        fetch(["bb", "ccc"], score=1)
    assert all(result_df.isEmpty() for result_df in run_streams())

    fetch(["a", "bb", "ccc"], score=2)
    facts_df, health_df = run_streams()
    films_df = facts_df.filter("trend_type = 'Film'").select(
        "keyword", "value", "response_id"
    )
    assert_rows(films_df, [("a", 2, 3), ("bb", 2, 4), ("ccc", 2, 5)])
    assert (
        sum(row.n_responses for row in health_df.collect())
        == landed().read().count()
        == 3
    )
