"""Tests for the standard reports, using a small table with hand-computed results."""

from pathlib import Path

import pytest

from searchtide.jobs import reporting, workflows
from searchtide.operators import leaderboards
from searchtide.operators.dedup import deduplicate_facts
from searchtide.schemas import LEGACY_FACTS
from searchtide.sources.reports import ReportFolder
from tests.awkward_tables import CATEGORIES, KEYWORDS
from tests.support import (
    assert_rows,
    collect_multiset,
    day,
    make_facts,
    make_df,
    parse_utc_timestamp,
    collect_tuples,
)

LOADED_ROWS = [
    ("bóng đá", "2019-06-02", 100, "Sports"),
    ("bóng đá", "2019-06-09", 90, "Sports"),
    ("bóng đá", "2020-01-05", 40, "Sports"),
    ("bóng đá", "2020-03-01", 60, "Sports"),
    ("covid", "2020-02-02", 50, "News"),
    ("covid", "2020-10-04", 50, "News"),
    ("covid", "2020-02-02", 99, "News"),
    ("phim", "2020-01-05", 30, "Film"),
    ("phim", "2020-01-05", 15, "News"),
    ("phim", "2019-12-29", 20, "Film"),
    ("tết", "2020-01-26", 0, "News"),
    ("o'neil", "2020-05-03", None, "Film"),
    ("xổ số", None, 7, "News"),
    ("xổ số", None, 7, "News"),
    ("zoom", "2020-04-05", 5, None),
    ("zoom", "2020-04-05", 5, None),
]


@pytest.fixture(scope="module")
def facts(spark):
    return deduplicate_facts(make_facts(spark, LOADED_ROWS))


def test_deduplicates_only_on_full_non_null_key(facts):
    assert sorted(row[0] for row in collect_tuples(facts)) == [
        n for n in range(1, 17) if n != 7
    ]


def test_top_keywords_includes_null_dates_and_sorts_null_totals_last(facts):
    assert collect_tuples(leaderboards.top_keywords(facts)) == [
        (1, "bóng đá", 290),
        (2, "covid", 100),
        (3, "phim", 65),
        (4, "xổ số", 14),
        (5, "zoom", 10),
        (6, "tết", 0),
        (7, "o'neil", None),
    ]


def test_keyword_category_pairs_are_ranked_globally(facts):
    assert collect_tuples(leaderboards.top_keyword_categories(facts, 4)) == [
        (1, "bóng đá", "Sports", 290),
        (2, "covid", "News", 100),
        (3, "phim", "Film", 50),
        (4, "phim", "News", 15),
    ]


@pytest.mark.parametrize(
    ("within_year", "peak"), [(False, "2019-06-01"), (True, "2020-03-01")]
)
def test_within_year_flag_limits_peak_month_to_ranked_year(facts, within_year, peak):
    expected = [
        (1, "bóng đá", 100, day(peak)),
        (2, "covid", 100, day("2020-02-01")),
        (3, "phim", 45, day("2020-01-01")),
    ]
    assert_rows(leaderboards.top_with_peak_month(facts, 2020, 3, within_year), expected)


def test_tied_peak_months_produce_separate_rows(facts):
    expected = [
        (2020, 1, "bóng đá", 100, day("2020-03-01"), 60),
        (2020, 2, "covid", 100, day("2020-02-01"), 50),
        (2020, 3, "covid", 100, day("2020-10-01"), 50),
        (2020, 4, "phim", 45, day("2020-01-01"), 45),
    ]
    assert_rows(
        leaderboards.yearly_top_keywords_with_peak_ties(facts, [2020], 3), expected
    )


def test_compare_years_pads_shorter_leaderboard_with_nulls(facts):
    expected = [
        (1, "bóng đá", 100, day("2020-03-01"), "bóng đá", 190, day("2019-06-01")),
        (2, "covid", 100, day("2020-02-01"), "phim", 20, day("2019-12-01")),
        (3, "phim", 45, day("2020-01-01"), None, None, None),
    ]
    assert_rows(leaderboards.compare_years(facts, 2020, 2019, 3), expected)


def test_chart_axis_may_start_below_zero(facts):
    chart_df = leaderboards.top_chart_series(facts, [2020, 2018])
    assert_rows(
        chart_df.select("total", "y_min", "y_max"),
        [(n, -200, 300) for n in (100, 100, 45, 10, 0)],
    )


def test_leaderboard_is_written_as_single_sorted_csv_with_header(
    facts, reports, many_tasks
):
    reporting.save_top_with_peak_month(facts, 2020, reports, k=3)
    (file,) = Path(reports.location("top_with_peak_month_2020")).glob("*.csv")
    assert file.read_text("utf-8").splitlines() == [
        "rank,keyword,total,peak_month",
        "1,bóng đá,100,2019-06-01",
        "2,covid,100,2020-02-01",
        "3,phim,45,2020-01-01",
    ]


def test_month_matrix_partitions_by_category_and_preserves_names(spark, reports):
    categories = [name for name in CATEGORIES if name is not None] + [
        "..",
        "2020",
        "a=b",
    ]
    facts_df = make_facts(
        spark, [("phim", "2020-01-05", 1, name) for name in categories]
    )
    saved_df = reporting.save_category_month_matrix(facts_df, 2020, reports)
    assert_rows(saved_df.select("trend_type"), [(name,) for name in categories])
    assert len(
        list(Path(reports.location("category_month_matrix_2020")).glob("sheet=*"))
    ) == len(categories)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_report_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        *KEYWORDS,
        None,
        '"',
        "\r",
        "\\",
        "#",
        "\0",
        "null",
        "\ufeff",
        "\uffff\uffff",
    ]
    rows = [
        (
            text,
            0.1 + 0.2,
            day("0001-01-01"),
            parse_utc_timestamp("2020-03-08 02:30:00.000001"),
        )
        for text in texts
    ]
    report_df = make_df(
        spark, "text string, share double, day date, at timestamp", rows
    )
    assert collect_multiset(
        ReportFolder(spark, str(tmp_path), file_format).save("odd", report_df)
    ) == collect_multiset(report_df)


def test_report_is_overwritten_only_on_successful_write(spark, reports):
    with pytest.raises(FileNotFoundError):
        reports.read("numbers")
    reports.save("numbers", spark.range(5))
    reports.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        reports.save(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert_rows(reports.read("numbers"), [(0,), (1,)])
    assert_rows(reports.save("numbers", spark.range(1)), [(0,)])


def test_legacy_reports_handle_empty_year(spark, reports):
    rows = [
        (1, day("2020-01-26"), "['covid']".ljust(100), 30, "News/Events".ljust(100)),
        (2, day("2020-01-19"), '["covid"]'.ljust(100), 15, None),
        (3, day("2020-01-19"), None, 99, None),
    ]
    leaderboard_df = workflows.report_on_legacy_table(
        make_df(spark, LEGACY_FACTS, rows), 2020, reports
    )
    assert_rows(leaderboard_df, [(2020, 1, "covid", 45, day("2020-01-01"), 45)])
    assert_rows(
        reports.read("keyword_month_pivot_2020").select("keyword", "m01"),
        [("covid", 22.5)],
    )
