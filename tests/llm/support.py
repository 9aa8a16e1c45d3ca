"""Synthetic corpus helpers and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "x", "\0", "🎵 é", "y" * 100_000]


def generate_words(
    rng: Random, n_words: int, syllables: str = "ka lo mi ne su ra te vo"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus ``extra_columns``."""
    internal_columns = (
        "measured",
        "accepted",
        "found",
        "words",
        "spans",
        "items",
        "fits",
        "row",
        "count",
        "a.b",
    )
    return df.withColumns(
        {name: F.lit("mine") for name in (*internal_columns, *extra_columns)}
    )


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by the first column of ``df``: scalars for one column, tuples for several."""
    sorted_rows = sorted(
        df.select(df.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
