"""Aggregates over numeric arrays with no null elements. Each returns null for an empty array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(None).cast("double"), lambda acc, x: F.zeroifnull(acc) + x
    )


def array_mean(numbers: Column) -> Column:
    return F.try_divide(array_sum(numbers), F.array_size(numbers))


def array_median(numbers: Column) -> Column:
    """Return the median, averaging the two middle values if the array has even length."""
    sorted_numbers = F.sort_array(numbers)
    size = F.array_size(numbers)
    lower = F.get(sorted_numbers, F.shiftright(size - 1, 1))
    upper = F.get(sorted_numbers, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
