"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null

# A million rows with a few numeric columns produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_on_keys_and_date(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join on the keys and ``date``.

    Both sides must be partitioned on those keys by ``repartition_by_quarter``. Dates are compared with
    ``datediff`` because an additional equi-join key would trigger another shuffle.
    """
    aliases = {name: f"_right_{name}" for name in (*on, "quarter", "date")}
    condition = [F.col(name) == F.col(aliases[name]) for name in (*on, "quarter")]
    condition.append(F.datediff("date", aliases["date"]) == 0)
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        "quarter", *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that is much larger in memory than on disk, such as timelines."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and mark it for broadcast if it has at most ``max_rows`` rows.

    Larger inputs are left to be shuffled. Adaptive query execution (AQE) would make the same
    decision only after shuffling the wide side of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique keys. Null keys never match.

    AQE broadcasts the lookup if it is small and otherwise splits skewed partitions across tasks.
    Skew join optimization requires both sides to come directly from a shuffle, which is not the
    case if the lookup was just aggregated on the join key. Null-safe equality requires a different
    partitioning from that aggregation, so the optimization still applies.
    """
    return join_null_safe(df, lookup.filter(all_not_null(*on)), on, how)
