"""Large tables produce the same results while the shuffle partition count scales with input size."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from searchtide.functions.bundles import pack_rows_by_key, unpack_rows
from searchtide.functions.tasks import ROWS_PER_TASK_SETTING
from searchtide.models.classification import classify_keywords
from searchtide.models.decomposition import decompose_series
from searchtide.operators import gaps, series
from searchtide.operators.dedup import deduplicate_facts, get_keyword_points
from searchtide.plans.index import all_queries
from searchtide.search import DEFAULT_OPTIONS
from searchtide.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    make_facts,
    get_executed_plan,
    make_df,
    collect_tuples,
)

QUERIES = all_queries()
ROWS_PER_TASK = 1000

# A task that writes more shuffle partitions than this buffers all its rows in memory.
STREAMED_TASKS = 200


@pytest.fixture
def run(spark, small_dir, awkward_dir, settings):
    """Check a query against its reference SQL using small partitions and return its result on the ordinary tables."""

    def run_query(name, rows_per_task=ROWS_PER_TASK):
        query = QUERIES[name]
        for data_dir, task_size in [(awkward_dir, 100), (small_dir, rows_per_task)]:
            settings({ROWS_PER_TASK_SETTING: task_size})
            if query.sql:
                assert_matches_sql(
                    result_df := query.run(spark, data_dir), query.sql, data_dir
                )
        return result_df if query.sql else query.run(spark, small_dir)

    return run_query


@pytest.fixture
def run_widely(spark, small_dir, settings):
    """Run a query with more than STREAMED_TASKS partitions, check it against its SQL and return the result."""

    def run_query(name):
        settings(
            {
                ROWS_PER_TASK_SETTING: Inputs(spark, small_dir).facts().count()
                // (STREAMED_TASKS + 1)
            }
        )
        query = QUERIES[name]
        result_df = query.run(spark, small_dir)
        if query.sql:
            assert_matches_sql(result_df, query.sql, small_dir)
        return result_df

    return run_query


def assert_scan_is_streamed(df):
    """Assert that the scan rebalances into at most STREAMED_TASKS partitions and later shuffles use more.

    This avoids buffering rows in the scan stage and still lets Spark split large partitions.
    """
    plan = get_executed_plan(df)
    *later_shuffles, (n_first_partitions, shuffle_origin) = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan
    )
    assert int(n_first_partitions) <= STREAMED_TASKS and shuffle_origin.startswith(
        "REBALANCE"
    )
    assert min(int(n_partitions) for n_partitions, _ in later_shuffles) > STREAMED_TASKS
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])


def assert_shuffles_scale_out(df):
    """Assert that no aggregate or sort precedes the first shuffle and all shuffles exceed the session's 4 partitions."""
    plan = get_executed_plan(df)
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
    assert (
        min(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan))) > 4
    )


def max_rows_per_file(df):
    return max(
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in df.inputFiles()
    )


def max_partition_total(df, value_col):
    return max(
        total
        for _, total in collect_tuples(
            df.groupBy(F.spark_partition_id()).agg(F.sum(value_col))
        )
    )


def sundays(n_weeks):
    return [date(2020, 1, 5) + timedelta(weeks=week) for week in range(n_weeks)]


def test_stitch_ranges_scales_out(run):
    assert_shuffles_scale_out(run("stitch_ranges"))


def test_classification_aggregates_votes_in_small_partitions(
    spark, small_dir, settings, capsys
):
    facts = Inputs(spark, small_dir).facts()
    expected = sorted(collect_tuples(classify_keywords(facts)))
    settings({ROWS_PER_TASK_SETTING: 100})
    result_df = classify_keywords(facts)
    assert sorted(collect_tuples(result_df)) == expected
    result_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(keyword#\d+, \d+\), REPARTITION_BY_NUM", plan
    )
    assert not re.search(r"hashpartitioning\(keyword#\d+, label", plan)


def test_streaming_load_colocates_facts_by_keyword_and_year(run):
    result_df = run("stream_load_responses")
    key_files_df = result_df.selectExpr(
        "keyword", "year(date) AS year", "input_file_name()"
    ).distinct()
    assert (
        key_files_df.count()
        == key_files_df.select("keyword", "year").distinct().count()
    )
    assert (
        len(result_df.inputFiles()) > 4 * key_files_df.select("year").distinct().count()
    )


def test_series_gaps_scales_out(run):
    assert_shuffles_scale_out(run("series_gaps"))


def test_detect_level_shifts_scales_out_with_same_results(run, spark, small_dir):
    expected_df = QUERIES["detect_level_shifts"].run(spark, small_dir)
    result_df = run("detect_level_shifts")
    assert sorted(collect_tuples(result_df)) == sorted(collect_tuples(expected_df))
    assert_shuffles_scale_out(result_df)


def test_moving_average_scales_out(run):
    assert_shuffles_scale_out(run("moving_average"))


def test_moving_average_streams_scan_with_many_partitions(run_widely):
    assert_scan_is_streamed(run_widely("moving_average"))


def test_decompose_series_scales_out_with_same_points(run, spark, small_dir):
    expected_df = (
        QUERIES["decompose_series"]
        .run(spark, small_dir)
        .select("keyword", "date", "value")
    )
    result_df = run("decompose_series").select("keyword", "date", "value")
    assert sorted(collect_tuples(result_df)) == sorted(collect_tuples(expected_df))
    assert_shuffles_scale_out(result_df)


def test_decompose_series_streams_scan_with_many_partitions(
    run_widely, spark, small_dir
):
    expected = collect_tuples(QUERIES["decompose_series"].run(spark, small_dir))
    result_df = run_widely("decompose_series")
    assert_rows(result_df, expected)
    assert_scan_is_streamed(result_df)


def test_decompose_series_bounds_partition_bytes_for_long_keywords(spark, settings):
    points = [
        (f"{number:ế<255}", week, number % 100)
        for number in range(500)
        for week in sundays(4)
    ]
    facts = make_facts(spark, [(*point, "Film") for point in points])
    settings({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})

    decomposed_df = decompose_series(get_keyword_points(facts))
    assert_rows(decomposed_df.select("keyword", "date", "value"), points)
    assert (
        max_partition_total(decomposed_df, F.octet_length("keyword"))
        <= 100 * ROWS_PER_TASK * 2
    )


def test_interest_spikes_scales_out(run):
    assert_shuffles_scale_out(run("interest_spikes"))


def test_interest_spikes_streams_scan_with_many_partitions(run_widely):
    assert_scan_is_streamed(run_widely("interest_spikes"))


def test_pack_rows_emits_one_row_per_key_and_round_trips(spark):
    keys = [("a", 1), ("A", 1), ("a", 2), ("a", None), (None, 1), (None, None), ("", 1)]
    rows = [
        (*key, value, text)
        for value, text in [(1, "x"), (1, "x"), (None, "y")]
        for key in keys
    ]
    df = make_df(
        spark, "keyword string, part int, value int, text string", rows
    ).coalesce(1)
    packed_df = pack_rows_by_key(df, "keyword", "part")
    assert packed_df.count() == len(keys)
    assert collect_multiset(
        unpack_rows(packed_df, "keyword", "part")
    ) == collect_multiset(df)


def test_interest_spikes_shuffles_packed_rows_with_many_partitions(spark, settings):
    *baseline_weeks, spike_week = sundays(20)
    reloaded_rows = [
        (keyword, week, 90, "Film")
        for week in [*baseline_weeks, spike_week]
        for keyword in "ab"
    ]
    original_rows = [
        (keyword, week, 10, "Film") for week in baseline_weeks for keyword in "ab"
    ]
    original_rows += [
        ("a", spike_week, 50, None),
        ("b", spike_week, None, "Film"),
        ("b", None, 70, "Film"),
    ]
    facts = make_facts(spark, reloaded_rows, first_id=1000).unionByName(
        make_facts(spark, original_rows)
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    spikes = series.interest_spikes(
        get_keyword_points(facts, n_tasks=STREAMED_TASKS + 1)
    )
    assert_rows(
        spikes, [("a", spike_week, 50, 10.0, 12), ("b", spike_week, 90, 10.0, 12)]
    )
    plan_nodes = re.findall("Exchange|Generate|MapInArrow", get_executed_plan(spikes))
    assert plan_nodes == ["Exchange", "Generate", "Exchange", "Exchange", "MapInArrow"]


def test_seasonal_index_scales_out(run):
    assert_shuffles_scale_out(run("seasonal_index"))


def test_resample_to_weeks_scales_out(run):
    assert_shuffles_scale_out(run("resample_to_weeks"))


def test_trend_slopes_scales_out(run):
    assert_shuffles_scale_out(run("trend_slopes"))


def test_trend_slopes_streams_scan_with_many_partitions(run_widely):
    assert_scan_is_streamed(run_widely("trend_slopes"))


def test_trend_slopes_sizes_partitions_for_both_aggregation_hash_tables(
    spark, settings
):
    first_week, second_week = sundays(2)
    keywords = [f"keyword {number}" for number in range(4 * ROWS_PER_TASK)]
    rows = [
        (keyword, *point, "Film")
        for keyword in keywords
        for point in [(first_week, 3), (second_week, 17)]
    ]
    settings({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})

    slopes_df = series.trend_slopes(
        get_keyword_points(make_facts(spark, rows)), origin=first_week
    )
    assert_rows(slopes_df, [(keyword, 2, 2.0, 3.0, 1.0) for keyword in keywords])
    assert 2 * max_partition_total(slopes_df, "n_points") <= 1.25 * ROWS_PER_TASK


def test_deduplication_scales_out(run, spark, small_dir):
    run("backfill_with_restart")
    run("dedup_keep_first")
    assert_shuffles_scale_out(deduplicate_facts(Inputs(spark, small_dir).facts()))


def test_fill_gaps_scales_out(run, spark, small_dir):
    run("refetch_series_gaps")
    inputs = Inputs(spark, small_dir)
    gaps_df = gaps.add_gap_timeframe(
        QUERIES["series_gaps"].run(spark, small_dir), gaps.DEFAULT_MARGIN_DAYS
    )
    assert_shuffles_scale_out(
        gaps.fill_gaps(gaps_df, inputs.facts(), inputs.gap_responses(), DEFAULT_OPTIONS)
    )


def test_response_deduplication_scales_out(run):
    assert_shuffles_scale_out(run("unpivot_responses"))


def test_partitioning_facts_by_year_bounds_rows_per_file(
    run, spark, small_dir, open_table
):
    assert max_rows_per_file(run("store_facts_by_year", rows_per_task=500)) <= 1500
    table = open_table()
    table.create_if_absent(start_from=Inputs(spark, small_dir).path("trend_facts"))
    table.rewrite([2019], table.read([]))
    assert max_rows_per_file(table.read()) <= 1500
