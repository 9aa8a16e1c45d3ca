from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from searchtide.operators.ordering import (
    add_row_numbers,
    add_running_minima,
    add_running_totals,
)
from tests.support import assert_rows, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    sort_keys = rng.sample(range(-(2**61), 2**61), 2000)
    return [
        (rng.choice(groups), sort_key, rng.randint(-5, 50)) for sort_key in sort_keys
    ]


@pytest.fixture
def table(spark, rows):
    return make_df(spark, "team string, place bigint, amount int", rows)


def scan(rows, accumulate, grouped):
    state = defaultdict(lambda: None)
    for row in sorted(rows, key=lambda row: -row[1]):
        group = row[0] if grouped else None
        state[group] = accumulate(state[group], row[2])
        yield (*row, state[group])


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_are_consecutive(table, rows, within):
    numbered_df = add_row_numbers(table, "number", [F.desc("place")], within)
    assert_rows(numbered_df, scan(rows, lambda count, _: (count or 0) + 1, within))


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_accumulate_across_partitions(table, rows, within):
    totals_df = add_running_totals(
        table, {"so_far": F.col("amount")}, [F.desc("place")], within
    )
    assert_rows(
        totals_df, scan(rows, lambda total, amount: (total or 0) + amount, within)
    )


def test_running_minima_ignore_nulls(table, rows):
    def update_min(acc, amount):
        return min(filter(None, [acc, amount if amount > 47 else None]), default=None)

    sparse_amount = F.when(F.col("amount") > 47, F.col("amount"))
    minima_df = add_running_minima(
        table, {"low": sparse_amount}, [F.desc("place")], ["team"]
    )
    assert_rows(minima_df, scan(rows, update_min, grouped=True))


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("team", F.lit("hot"))
    numbered_df = add_row_numbers(skewed_df, "number", ["id"], within=["team"])
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("number"), F.max("number")
    )
    assert (
        max(n_rows for _, n_rows, _ in collect_tuples(partition_stats_df))
        < 0.35 * 20_000
    )
