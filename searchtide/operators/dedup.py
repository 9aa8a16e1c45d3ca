"""Deduplicate observations, keeping the first occurrence.

These operators use hash aggregation, so any number of duplicates takes the memory of a single row.
Inputs too large for one task are first repartitioned by keyword and quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.functions.tasks import (
    repartition_by_keys,
    repartition_by_quarter,
    repartition_scan_by_quarter,
    estimate_num_partitions,
    text_size_factor,
)
from searchtide.schemas import FACT_KEY

# On pre-partitioned input, the partial and final aggregation hash tables are built in the same task.
_TABLES_PER_AGGREGATION = 2


def has_full_key() -> Column:
    return all_not_null("date", "trend_type")


def first_by_id(column: Column | str = "value") -> Column:
    """Return an aggregate that selects the value from a group's lowest-id row, even if it is null."""
    return F.min_by(column, "id")


def deduplicate_facts(facts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Keep the row with the lowest id per keyword, date and category, regardless of its value.

    If ``existing`` is given, rows whose key it already contains are dropped. Rows with a null date
    or category are never treated as duplicates and are always kept.
    """
    df = facts.withColumn("is_stored", F.lit(False))
    if existing is not None:
        existing_keys = existing.filter(has_full_key()).select(
            *FACT_KEY, F.lit(True).alias("is_stored")
        )
        df = df.unionByName(existing_keys, allowMissingColumns=True)
    df = df.withColumn("own_group", F.when(~has_full_key(), F.col("id")))
    df = repartition_by_quarter(
        df, estimate_num_partitions(df), "keyword", "trend_type", "own_group"
    )
    non_key_cols = [name for name in facts.columns if name not in ("id", *FACT_KEY)]
    deduplicated = df.groupBy(*FACT_KEY, "quarter", "own_group").agg(
        F.min("id").alias("id"),
        F.bool_or("is_stored").alias("is_stored"),
        *[first_by_id(name).alias(name) for name in non_key_cols],
    )
    return deduplicated.filter(~F.col("is_stored")).select(facts.columns)


def get_keyword_points(facts: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return ``(keyword, date, value)`` rows with the first value loaded per keyword and date.

    Reloads and additional categories do not affect the result. A keyword has at most one point per
    day, so the date range bounds the size of per-keyword windows and arrays. These need no further
    shuffle, as the output is partitioned by keyword. ``n_tasks`` sets the parallelism and defaults
    to an estimate based on the input size.
    """
    n_tasks = n_tasks or estimate_num_partitions(
        facts, _TABLES_PER_AGGREGATION * text_size_factor("keyword")
    )
    observed = facts.filter(all_not_null("date", "value")).select(
        "id", "keyword", "date", "value"
    )
    observed = repartition_scan_by_quarter(observed, n_tasks, "keyword")
    points = (
        observed.groupBy("keyword", "quarter", "date")
        .agg(first_by_id().alias("value"))
        .drop("quarter")
    )
    return (
        repartition_by_keys(points, n_tasks, "keyword")
        if n_tasks > 1
        else points.repartition("keyword")
    )
