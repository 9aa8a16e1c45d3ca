"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from searchtide.operators import leaderboards, series, totals
from searchtide.operators.catalog import get_non_blank_cells
from searchtide.operators.dedup import deduplicate_facts, get_keyword_points
from searchtide.operators.responses import get_latest_series
from searchtide.plans.common import YEAR_RANGE
from searchtide.sources.inputs import Inputs
from tests.support import get_executed_plan


@pytest.fixture
def inputs(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return Inputs(spark, small_dir)


def test_response_filters_are_pushed_down(inputs):
    plan = get_executed_plan(get_latest_series(inputs.responses(), YEAR_RANGE))
    assert (
        "EqualTo(timeframe,2020-01-01 2020-12-31)" in plan
        and "EqualTo(status,ok)" in plan
    )
    assert "partial_max_by" in plan


def test_top_with_peak_month_uses_two_scans_for_large_k(inputs, many_tasks):
    plan = get_executed_plan(
        leaderboards.top_with_peak_month(inputs.facts(), 2020, k=40)
    )
    assert plan.count("FileScan") == 2
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan
    assert not re.search("SortMergeJoin|Python|Cartesian|NestedLoop", plan)


def test_window_group_limit_is_applied_before_shuffle(inputs):
    plan = get_executed_plan(
        leaderboards.top_chart_series(inputs.facts(), [2019, 2020])
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_deduplication_uses_partial_aggregation_before_first_shuffle(inputs):
    for df in (
        deduplicate_facts(inputs.facts()),
        series.moving_average(get_keyword_points(inputs.facts())),
    ):
        pre_shuffle_plan = get_executed_plan(df).rpartition("Exchange")[2]
        assert (
            "HashAggregate" in pre_shuffle_plan and "partial_min_by" in pre_shuffle_plan
        )


def test_skew_join_splits_hot_key_when_joining_an_aggregate(
    spark, inputs, many_tasks, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    keyword = F.when(F.col("id") % 50 > 0, "hot").otherwise(F.col("id").cast("string"))
    month_key = F.when(F.col("id") % 50 > 0, "2020/3").otherwise("2020/4")
    lookups_df = (
        spark.range(50_000)
        .select("id", keyword, month_key)
        .toDF("lookup_id", "keyword", "month_key")
    )
    assert "skew=true" in get_executed_plan(
        totals.lookup_month_totals(lookups_df, inputs.facts())
    )
