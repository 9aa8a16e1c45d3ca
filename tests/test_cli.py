from datetime import datetime

import pytest

from searchtide import cli
from searchtide.session import register_pickle_by_value
from searchtide.sources.client import Point
from searchtide.sources.database import FactDatabase
from searchtide.streaming.responses import FetchHealth
from tests.support import assert_rows, day, make_facts

register_pickle_by_value(__name__)

LOAD_COMMAND = (
    "load replace --sheet @sheet --responses @landed --table @facts --reports @reports"
)


def made_up_client(request):
    return [Point(datetime(2020, 3, 1), [len(keyword) for keyword in request.keywords])]


def made_up_weekly_client(_request):
    return [Point(datetime(2020, 3, 1), [100]), Point(datetime(2020, 3, 8), [50])]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands ``@`` to the temp directory."""
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_sheet_to_reports_end_to_end(spark, run, tmp_path, reports):
    (tmp_path / "sheet.csv").write_text(
        "row_pos,Film,News\n0,phim,covid\n1,,tết\n", "utf-8"
    )
    common_args = "--sheet @sheet.csv --responses @landed --dates 2020-01-01 2020-12-31 --reports @reports"
    assert run(f"fetch {common_args} --client {__name__}:made_up_client") == 0
    assert run("stream fetch-health @landed --state @health") == 0
    assert (
        sum(
            row.n_answered
            for row in FetchHealth(spark, f"{tmp_path}/health").result().collect()
        )
        == 3
    )

    assert run(f"jobs 1 2 {common_args} --table @facts --year 2020") == 0
    expected = [(1, "covid", 5), (2, "phim", 4), (3, "tết", 3)]
    assert_rows(
        reports.read("top_with_peak_month_2020"),
        [(*row, day("2020-03-01")) for row in expected],
    )


def test_publishes_rebuilt_table_and_reports_from_database(
    spark, run, settings, open_table, reports
):
    database = FactDatabase.in_process(spark)
    settings({"spark.searchtide.jdbc.url": database.url})
    for keywords in (["old", "older"], ["new"]):
        open_table().start_over(
            make_facts(
                spark, [(keyword, "2020-03-01", 5, "Film") for keyword in keywords]
            )
        )
        assert run(f"publish {database.table} --table @facts") == 0
    assert_rows(database.read().select("id", "keyword"), [(1, "new")])
    assert (
        run(f"jobs 4 --database-table {database.table} --reports @reports --year 2020")
        == 0
    )
    assert_rows(reports.read("top_chart_2020"), [(2020, 1, "new", 5, -195, 205)])


def test_fill_gaps_fetches_and_backfills_missing_dates(spark, run, open_table):
    rows = [("phim", "2020-03-01", 12, "Film"), ("phim", "2020-03-15", 9, "Film")]
    open_table().append(make_facts(spark, rows))
    client_spec = f"{__name__}:made_up_weekly_client"
    assert (
        run(
            f"fill-gaps --table @facts --responses @landed --reports @reports --client {client_spec}"
        )
        == 0
    )
    assert_rows(
        open_table().read().filter("id = 3"),
        [(3, "phim", day("2020-03-08"), 6, "Film")],
    )


def test_migrates_existing_facts(run, small_dir, open_table, reports):
    assert (
        run(f"create --table @facts --start-from {small_dir}/trend_facts.parquet") == 0
    )
    initial_count = open_table().read().count()
    assert (
        run(
            f"merge legacy {small_dir}/legacy_facts.parquet --table @facts --reports @reports"
        )
        == 0
    )
    assert (
        open_table().read().count()
        == initial_count + reports.read("legacy_changes").count()
    )
    assert run("tidy --table @facts --remove-duplicates") == 0
    assert open_table().is_deduplicated


def test_lists_queries_and_saves_results(run, small_dir, reports, capsys):
    assert run("list") == 0
    assert "top_keywords " in capsys.readouterr().out
    assert (
        run(
            f"query distinct_categories --data {small_dir} --reports @reports --format parquet"
        )
        == 0
    )
    assert reports.read("distinct_categories").count() > 0


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("jobs 99 --table @facts --reports @reports --year 2020", "Choose job numbers"),
        (f"{LOAD_COMMAND} --dates 2020-01-01 2020-12-31", "missing or unreadable"),
        (f"{LOAD_COMMAND} --dates 2020-12-31 2020-01-01", "after its end"),
        ("tidy --table @facts", "no fact table"),
        ("query nonsense --data @data", "no query"),
    ],
)
def test_invalid_commands_exit_with_error_message(run, capsys, line, message):
    assert run(line) == 2
    assert message in capsys.readouterr().err
