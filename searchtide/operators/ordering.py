"""Row numbers and running aggregates over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the
rows evenly, so a large group spans many tasks. Each partition is scanned independently and then
combined with the aggregate of the preceding partitions. The partitions are materialized first,
because range boundaries are sampled and must not change between the two passes.

Every ``order_by`` must uniquely order the rows within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchtide.functions.tasks import row_index_in_partition
from searchtide.workspace import materialize

SortOrder = Sequence[Column | str]

_PARTITION_ID_COLUMN = "_slice"


def add_row_numbers(
    df: DataFrame, name: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 in each ``within`` group."""
    if within:
        return add_running_totals(df, {name: F.lit(1)}, order_by, within)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = _materialize_with_partition_id(
        ordered.withColumn(name, row_index_in_partition() + 1)
    )
    return partitioned.withColumn(
        name, F.col(name) + _preceding_partitions_total(partitioned, F.lit(1))
    ).drop(_PARTITION_ID_COLUMN)


def add_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total per group for each of ``amounts``, which must be non-null integers."""
    partitioned = _materialize_with_partition_id(
        df.repartitionByRange(*within, *order_by)
    )
    if within:
        return _add_grouped_running_aggregates(
            partitioned,
            amounts,
            order_by,
            within,
            F.sum,
            lambda local_sum, offset: local_sum + F.zeroifnull(offset),
        )
    running_totals = {
        name: F.sum(amount).over(_cumulative_window(order_by, within))
        + _preceding_partitions_total(partitioned, amount)
        for name, amount in amounts.items()
    }
    return (
        _repartition_by_partition_id(partitioned)
        .withColumns(running_totals)
        .drop(_PARTITION_ID_COLUMN)
    )


def add_running_minima(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: SortOrder,
    within: Sequence[str],
) -> DataFrame:
    """Add an inclusive running minimum per group for each of ``values``, ignoring nulls."""
    partitioned = _materialize_with_partition_id(
        df.repartitionByRange(*within, *order_by)
    )
    return _add_grouped_running_aggregates(
        partitioned, values, order_by, within, F.min, F.least
    )


def _materialize_with_partition_id(partitioned: DataFrame) -> DataFrame:
    return materialize(
        partitioned.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id())
    )


def _is_single_partition(partitioned: DataFrame) -> bool:
    """Return whether at most one partition was materialized, so no carry-over is needed."""
    return len(partitioned.inputFiles()) <= 1


def _repartition_by_partition_id(partitioned: DataFrame) -> DataFrame:
    """Repartition by stored partition ID, since a window's hash shuffle could send several IDs to one task."""
    return (
        partitioned
        if _is_single_partition(partitioned)
        else partitioned.repartitionById(
            len(partitioned.inputFiles()), _PARTITION_ID_COLUMN
        )
    )


def _cumulative_window(order_by: SortOrder, within: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(_PARTITION_ID_COLUMN, *within).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_partitions_total(partitioned: DataFrame, amount: Column) -> Column:
    """Sum ``amount`` over the partitions preceding each row's. Collects one total per partition to the driver."""
    if _is_single_partition(partitioned):
        return F.lit(0)
    totals = dict(
        partitioned.groupBy(_PARTITION_ID_COLUMN).agg(F.sum(amount)).collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        _PARTITION_ID_COLUMN,
    )


def _add_grouped_running_aggregates(
    partitioned: DataFrame,
    values: Mapping[str, Column],
    order_by: SortOrder,
    within: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    local_aggs = {
        name: aggregate(value).over(_cumulative_window(order_by, within))
        for name, value in values.items()
    }
    if _is_single_partition(partitioned):
        return partitioned.withColumns(local_aggs).drop(_PARTITION_ID_COLUMN)

    group_keys = [_PARTITION_ID_COLUMN, *within]
    partial_aggs = partitioned.groupBy(*group_keys).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = F.struct(
        *[aggregate(F.col(name)).over(preceding_window).alias(name) for name in values]
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    carry_over = partial_aggs.select(
        F.struct(*group_keys).alias("_piece"),
        preceding_aggs.alias("_carried"),
        F.count("*").over(preceding_window).alias("_earlier_pieces"),
    ).filter(F.col("_earlier_pieces") > 0)

    running_aggs = {
        name: combine(local_agg, F.col("_carried")[name])
        for name, local_agg in local_aggs.items()
    }
    join_condition = F.struct(*group_keys) == F.col("_piece")
    joined = _repartition_by_partition_id(partitioned).join(
        F.broadcast(carry_over), join_condition, "left"
    )
    return joined.withColumns(running_aggs).drop(
        _PARTITION_ID_COLUMN, *carry_over.columns
    )
