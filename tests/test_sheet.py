from pathlib import Path

import pytest
from searchtide.jobs.reporting import export_time_by_keyword
from searchtide.operators import catalog
from searchtide.search import DateRange, SearchOptions
from searchtide.sources.inputs import Inputs
from searchtide.sources.sheet import (
    KeywordSheet,
    SheetError,
    read_sheet_csv,
    read_sheet_tables,
    write_sheet_csv,
)
from tests.support import assert_rows, collect_multiset, make_sheet

YEAR_RANGE = DateRange.of_years(2020)


@pytest.fixture
def sheet(spark):
    rows = [
        ("bóng đá", "covid", "phim"),
        ("tennis", "tết", "NaN"),
        (None, "Covid", None),
        ("bơi", "xổ số", None),
        (None, "bão", None),
        (None, "2020", None),
    ]
    return make_sheet(spark, ["Sports", "News/Events", "Film"], rows)


def test_blanks_are_dropped_per_cell_or_per_row(sheet):
    assert catalog.get_non_blank_cells(sheet).count() == 11
    expected = [
        ("Sports", "bóng đá"),
        ("Sports", "tennis"),
        ("News/Events", "covid"),
        ("News/Events", "tết"),
        ("Film", "phim"),
    ]
    assert_rows(
        catalog.get_complete_row_cells(sheet).select("trend_type", "keyword"), expected
    )


def test_plan_requests_uses_given_batch_size_date_range_and_options(sheet):
    date_range = DateRange.parse("2021-04-01", "2021-06-30")
    options = SearchOptions("TH", 16, "news")
    requests_df = catalog.plan_requests(
        catalog.get_non_blank_cells(sheet), date_range, 2, options
    )
    request_params = ("2021-04-01 2021-06-30", "TH", 16, "news")
    assert_rows(
        requests_df.filter("column_name = 'c01'"),
        [
            ("c01", 1, "Sports", ["bóng đá", "tennis"], *request_params),
            ("c01", 2, "Sports", ["bơi"], *request_params),
        ],
    )


@pytest.mark.parametrize("size", [0, 6])
def test_plan_requests_rejects_out_of_range_batch_size(sheet, size):
    with pytest.raises(ValueError, match="from 1 to 5"):
        catalog.plan_requests(catalog.get_non_blank_cells(sheet), YEAR_RANGE, size)


def test_edge_case_sheet_round_trips_through_csv(spark, awkward_dir, tmp_path):
    original = Inputs(spark, awkward_dir).sheet()
    write_sheet_csv(
        KeywordSheet(original.rows.repartition(3), original.headers),
        str(tmp_path / "s"),
    )
    sheet = read_sheet_csv(spark, str(tmp_path / "s"))
    assert sheet.headers == original.headers
    assert collect_multiset(sheet.rows) == collect_multiset(
        original.rows.replace("", None)
    )


def test_empty_sheet_round_trip_preserves_headers(spark, tmp_path):
    write_sheet_csv(make_sheet(spark, ["Film"], []), str(tmp_path / "s"))
    sheet = read_sheet_csv(spark, str(tmp_path / "s"))
    assert sheet.headers == {"c01": "Film"} and sheet.rows.isEmpty()


def test_spreadsheet_export_is_read_as_strings(spark, tmp_path):
    file = tmp_path / "sheet.csv"
    file.write_bytes('\ufeffNăm,"a, b"\r\n2020,NaN\r\n007,\r\n ,"x\ny"\r\n'.encode())
    sheet = read_sheet_csv(spark, str(file))
    assert sheet.headers == {"c01": "Năm", "c02": "a, b"}
    assert_rows(sheet.rows, [(1, "2020", "NaN"), (2, "007", None), (3, " ", "x\ny")])


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    "contents",
    [
        [],
        [b""],
        [b"PK\x03\x04\xff\xfe\x00"],
        [b"row_pos,Film\nfirst,phim\n"],
        [b"row_pos,Film\n0,phim,surplus\n"],
        [b"row_pos,Film\n0,phim\n", b"row_pos,News\n1,covid\n"],
        [b"Film\nphim\n", b"Film\ncovid\n"],
    ],
    ids=[
        "no file",
        "empty",
        "binary",
        "no position",
        "surplus cell",
        "two headers",
        "no order",
    ],
)
def test_unreadable_files_raise_sheet_error(spark, tmp_path, contents):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content)
    with pytest.raises(SheetError, match="keyword sheet"):
        read_sheet_csv(spark, str(tmp_path))


def test_missing_paths_raise_sheet_error(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    with pytest.raises(SheetError, match="missing or unreadable"):
        read_sheet_csv(spark, missing_path)
    with pytest.raises(SheetError, match="missing or unreadable"):
        read_sheet_tables(spark, missing_path, missing_path)
