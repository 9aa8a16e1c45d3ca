"""Helpers for partition sizing, repartitioning and indexing rows within a partition.

Spark sizes partitions by compressed bytes. A fact row takes about 3 bytes on disk but 100 in a sort or a
hash table, so default-sized partitions exceed task memory. Steps that buffer rows therefore count and
repartition them first. Data that fits in a single task is not repartitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.bundles import pack_rows_by_key, unpack_rows

ROWS_PER_TASK_SETTING = "spark.searchtide.rowsPerTask"
_ROWS_PER_TASK = 1_000_000

_STREAMED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_STREAMED_TASKS = 200

# Estimated row size in a hash table: with a string of typical length, and excluding the string.
_ROW_BYTES, _BARE_ROW_BYTES = 100, 72

_ID_BLOCK_BITS = 8

# monotonically_increasing_id() stores the row index within its partition in this many low bits.
_ROW_NUMBER_BITS = 33


def estimate_num_partitions(df: DataFrame, weight: Column | None = None) -> int:
    """Estimate the partitions needed to fit in task memory, counting each row as ``weight`` rows."""
    rows_per_partition = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK))
    )
    num_rows = (
        df.count() if weight is None else df.agg(F.zeroifnull(F.sum(weight))).first()[0]
    )
    num_partitions = math.ceil(num_rows / rows_per_partition)
    return (
        1
        if num_partitions <= 1
        else max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def text_size_factor(column: str) -> Column:
    """Estimate a row's memory use relative to a typical row from its string length. Always at least 1."""
    return F.greatest((F.octet_length(column) + _BARE_ROW_BYTES) / _ROW_BYTES, F.lit(1))


def repartition_by_keys(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, so aggregations and windows that include them need no further shuffle."""
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def repartition_by_quarter(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Add a ``quarter`` column derived from ``date`` and repartition by ``keys`` and quarter.

    This spreads a skewed keyword across partitions while adjacent points stay colocated and compress well.
    """
    return repartition_by_keys(
        df.withColumn("quarter", F.trunc("date", "quarter")),
        num_partitions,
        *keys,
        "quarter",
    )


def repartition_by_id_block(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``block`` column grouping 256 consecutive ids and repartition by it, preserving row locality."""
    return repartition_by_keys(
        df.withColumn("block", F.shiftright("id", _ID_BLOCK_BITS)),
        num_partitions,
        "block",
    )


def repartition_scan_by_quarter(
    df: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Variant of ``repartition_by_quarter`` for input partitions of any size. Requires an ``id`` column.

    A map task only streams its shuffle output up to the bypass merge threshold (200 partitions by default);
    above that, it buffers all its rows first. Rows are therefore first shuffled by id block into that many
    partitions, which adaptive query execution splits to its advisory size. That size is measured in
    compressed bytes, which undercount repeated keys, so rows are packed by key before the shuffle.
    """
    bypass_threshold = int(
        df.sparkSession.conf.get(_STREAMED_TASKS_SETTING, str(_STREAMED_TASKS))
    )
    if not 0 < bypass_threshold < num_partitions:
        return repartition_by_quarter(df, num_partitions, *keys)
    keys = (*keys, "quarter")
    packed_rows = pack_rows_by_key(
        df.withColumn("quarter", F.trunc("date", "quarter")), *keys
    )
    rows_with_block = packed_rows.withColumn(
        "block", F.shiftright(F.array_min("id"), _ID_BLOCK_BITS)
    )
    rebalanced_rows = rows_with_block.hint("rebalance", bypass_threshold, "block").drop(
        "block"
    )
    return unpack_rows(
        repartition_by_keys(rebalanced_rows, num_partitions, *keys), *keys
    )


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_NUMBER_BITS - 1)
