"""Property-based tests for invariants over arbitrary facts and sheets."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from searchtide.operators import catalog, series, totals
from searchtide.operators.dedup import deduplicate_facts, get_keyword_points
from searchtide.sources.reports import ReportFolder
from searchtide.sources.sheet import read_sheet_csv, write_sheet_csv
from tests.support import (
    collect_multiset,
    make_facts,
    make_df,
    make_sheet,
    collect_tuples,
)

# Every example runs Spark jobs, so shrinking a failure would take many minutes.
fast_settings = settings(
    max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)

facts_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "á", ""]),
        st.none() | st.dates(date(2019, 12, 20), date(2020, 2, 10)),
        st.none() | st.integers(-1, 3),
        st.sampled_from([None, "Film", "News"]),
    ),
    min_size=20,
    max_size=80,
)


@fast_settings
@given(facts_strategy)
def test_deduplication_is_idempotent_and_independent_of_partitioning(spark, rows):
    facts = make_facts(spark, rows)
    assert collect_multiset(
        deduplicate_facts(deduplicate_facts(facts.repartition(3)))
    ) == collect_multiset(deduplicate_facts(facts))


@fast_settings
@given(facts_strategy)
def test_all_time_peaks_match_flagged_peak_months(spark, rows):
    facts = make_facts(spark, rows).filter("value IS NOT NULL")
    flagged_df = totals.keyword_peak_months(facts).filter("is_all_time_peak")
    assert collect_multiset(
        flagged_df.select("keyword", "peak_month", "peak_total")
    ) == collect_multiset(totals.all_time_peaks(facts))


@fast_settings
@given(facts_strategy)
def test_prorating_preserves_keyword_totals(spark, rows):
    points = get_keyword_points(make_facts(spark, rows))
    difference = Counter()
    for keyword, _, value in collect_tuples(points):
        difference[keyword] += value
    for keyword, *_, total in collect_tuples(series.prorate_weeks_to_months(points)):
        difference[keyword] -= total
    assert list(difference.values()) == pytest.approx([0] * len(difference), abs=1e-9)


@fast_settings
@given(
    st.lists(st.none() | st.text(max_size=2), min_size=8, max_size=30),
    st.integers(1, 5),
)
def test_concatenated_batches_match_non_null_cells(spark, cells, batch_size):
    sheet = make_sheet(spark, ["Film"], [(cell,) for cell in cells])
    batches = [
        row[-1]
        for row in sorted(
            collect_tuples(
                catalog.batch_keywords(catalog.get_non_blank_cells(sheet), batch_size)
            )
        )
    ]
    assert sum(batches, []) == [cell for cell in cells if cell is not None]
    assert all(len(batch) == batch_size for batch in batches[:-1])


edge_case_text_strategy = st.text('a ,"\\\r\n\t#', min_size=1, max_size=6)


@settings(fast_settings, max_examples=20)
@given(
    st.lists(
        st.tuples(edge_case_text_strategy, edge_case_text_strategy),
        min_size=10,
        max_size=30,
    )
)
def test_sheet_csv_round_trips_special_characters(spark, tmp_path_factory, rows):
    sheet = make_sheet(spark, list(rows[0]), rows[1:])
    path = str(tmp_path_factory.mktemp("sheet") / "csv")
    write_sheet_csv(sheet, path)
    loaded_sheet = read_sheet_csv(spark, path)
    assert (loaded_sheet.headers, collect_multiset(loaded_sheet.rows)) == (
        sheet.headers,
        collect_multiset(sheet.rows),
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.none() | edge_case_text_strategy, edge_case_text_strategy),
        min_size=50,
        max_size=100,
    )
)
def test_saved_report_round_trips_special_characters(spark, tmp_path_factory, rows):
    reports = ReportFolder(spark, str(tmp_path_factory.mktemp("reports")))
    assert collect_multiset(
        reports.save("texts", make_df(spark, "first string, last string", rows))
    ) == Counter(rows)
