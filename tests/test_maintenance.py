"""Test the stored output and idempotency of merges, repairs and the monthly summary."""

import pytest

from searchtide.jobs import staging
from searchtide.jobs.summary import MonthlySummary
from searchtide.plans.storage import MAINTAIN_MONTHLY_TOTALS_SQL
from searchtide.schemas import FEED, LEGACY_FACTS, STAGED_ROWS
from searchtide.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    make_facts,
    make_df,
    collect_tuples,
)

WEEK = "2020-01-05"

STAGED = [
    (5, 1, "phim", WEEK, " 7 ", "Film"),
    (2, 1, "", None, None, None),
    (3, 2, "phim", WEEK, "8", "Film"),
    (4, 2, "phim", WEEK, "<1", "Film"),
]


@pytest.fixture
def stored(spark, open_table):
    rows = [
        ("phim", WEEK, None, "Film_TV"),
        ("phim", WEEK, 40, "Film_TV"),
        ("phim", "2019-01-06", 3, None),
    ]
    open_table().append(make_facts(spark, rows))
    return sorted(collect_tuples(open_table().read()))


def test_each_staged_row_is_either_accepted_or_quarantined(spark, reports):
    staging.validate_and_quarantine_rows(make_df(spark, STAGED_ROWS, STAGED), reports)
    assert_rows(
        reports.read("typed_rows").select("line_id", "value"),
        [(5, 7), (2, None), (3, 8)],
    )
    assert_rows(
        reports.read("quarantine"), [(*STAGED[3], day(WEEK), None, "bad_value")]
    )


def test_batch_with_invalid_row_is_rejected(
    spark, stored, open_table, reports, stop_at_commit
):
    staged_df = make_df(spark, STAGED_ROWS, STAGED)
    with stop_at_commit():
        staging.append_valid_batches(staged_df, open_table(), reports)
    staging.append_valid_batches(staged_df, open_table(), reports)
    appended_rows = [(4, "", None, None, None), (5, "phim", day(WEEK), 7, "Film")]
    assert_rows(open_table().read(), stored + appended_rows)
    assert_rows(reports.read("refused_batches").select(STAGED_ROWS.names), STAGED[2:])


def test_summary_resumes_and_ignores_duplicate_loads(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    def open_summary():
        return MonthlySummary(spark, str(tmp_path))

    facts = Inputs(spark, awkward_dir).facts()
    with stop_at_commit(2):
        open_summary().catch_up(facts, steps=4)
    n_applied = facts.filter(
        f"id <= {open_summary().applied_id} AND date IS NOT NULL"
    ).count()
    assert 0 < n_applied < facts.count() / 2
    assert open_summary().read().selectExpr("sum(n_rows)").first()[0] == n_applied

    open_summary().catch_up(facts, steps=2)
    version = open_summary().version
    open_summary().apply_load(facts)
    assert open_summary().version == version
    assert_matches_sql(open_summary().read(), MAINTAIN_MONTHLY_TOTALS_SQL, awkward_dir)
