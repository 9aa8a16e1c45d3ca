import pytest
from pyspark.sql import functions as F

from searchtide.functions import dates, parsing, text
from searchtide.functions.arrays import array_mean, array_median
from searchtide.functions.filters import columns_equal
from searchtide.search import DateRange
from tests.support import day, make_df, parse_utc_timestamp, collect_tuples


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, data_type="string"):
        input_df = make_df(spark, f"given {data_type}", [(value,) for value in cases])
        results = [
            row[0] for row in collect_tuples(input_df.select(column_fn(F.col("given"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_parse_day_requires_valid_date_in_strict_format(check):
    invalid = [
        None,
        "",
        "2021-02-29",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "0000-01-01",
    ]
    check(
        parsing.parse_day, {"2020-02-29": day("2020-02-29"), **dict.fromkeys(invalid)}
    )


def test_time_component_is_validated_and_dropped(check):
    invalid = ["2020-01-05 24:00:00", "2020-01-05 10:00", "2020-01-05T10:00:00"]
    valid = dict.fromkeys([" 2020-01-05 ", "2020-01-05 23:59:59"], day("2020-01-05"))
    check(parsing.parse_day_of_moment, {**valid, **dict.fromkeys(invalid)})


def test_parse_integer_returns_null_for_malformed_or_out_of_range_input(check):
    invalid = [None, "", "12.0", "<1", "NaN", "2147483648", "４２", "\t1"]
    check(
        parsing.parse_integer,
        {" +007 ": 7, "-2147483648": -(2**31), **dict.fromkeys(invalid)},
    )


def test_month_keys_and_labels(check):
    march = day("2020-03-01")
    check(
        parsing.parse_month_key,
        {"2020/3": march, "2020/03": march, "2020/13": None, "03/2020": None},
    )
    check(dates.month_key, {march: "2020/3", None: None}, "date")
    check(dates.month_label, {march: "03/2020", None: None}, "date")


def test_month_index_round_trips_to_month_start(check):
    cases = {
        day("2019-12-31"): day("2019-12-01"),
        day("2020-01-15"): day("2020-01-01"),
        None: None,
    }
    check(
        lambda column: dates.month_index_to_date(dates.month_index(column)),
        cases,
        "date",
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_utc_functions_ignore_session_time_zone(check, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    # The second timestamp falls in the Los Angeles DST gap if read as local time.
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2020-03-08 02:30:00",
        "2040-12-31 23:00:00",
    ]
    check(
        dates.utc_day,
        {parse_utc_timestamp(ts): day(ts[:10]) for ts in timestamps},
        "timestamp",
    )
    check(
        dates.utc_text,
        {parse_utc_timestamp(ts): ts[:19] for ts in timestamps},
        "timestamp",
    )
    check(
        dates.utc_hour,
        {parse_utc_timestamp(ts): parse_utc_timestamp(ts[:13]) for ts in timestamps},
        "timestamp",
    )


def test_legacy_keyword_is_unwrapped_only_once(check):
    cases = {
        "['covid']   ": "covid",
        '["o\'neil"]': "o'neil",
        "['['a']']": "['a']",
        "[' a\\n ']": " a\\n ",
        "['']": "",
        "[']": "[']",
        "['a\"]": "['a\"]",
        " plain\t ": " plain\t",
        None: None,
    }
    check(text.unwrap_legacy_keyword, cases)


def test_fold_spelling_normalizes_case_accents_and_whitespace(check):
    cases = {
        " BÓNG\u00a0\tĐá\n": "bong da",
        "te\u0302\u0301t": "tet",
        "İ": "i",
        "\u3000": "",
        "a\x1fb": "a\x1fb",
    }
    check(text.fold_spelling, cases)


def test_sanitize_category_replaces_forward_slashes(check):
    check(
        text.sanitize_category,
        {"Film/TV/Stage": "Film_TV_Stage", "a\\b": "a\\b", None: None},
    )


def test_array_statistics(check):
    check(
        array_median,
        {(9, 1, 2): 2.0, (2**31 - 1, 2**31 - 2): 2**31 - 1.5, (): None},
        "array<int>",
    )
    check(array_mean, {(9, 1, 2): 4.0, (): None}, "array<int>")


def test_columns_equal_accepts_unescaped_values(check):
    check(
        lambda _: columns_equal(given="o'neil\\"),
        {"o'neil\\": True, "O'neil\\": False, None: None},
    )


def test_date_range_rejects_start_after_end():
    assert DateRange.of_years(2019, 2020).timeframe == "2019-01-01 2020-12-31"
    with pytest.raises(ValueError, match="after its end"):
        DateRange.parse("2020-12-31", "2020-01-01")
