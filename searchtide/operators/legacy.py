"""Clean and reconcile the legacy table, whose loader padded strings and stored keywords as stringified lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.functions.text import sanitize_category, unwrap_legacy_keyword
from searchtide.schemas import FACT_KEY, FACTS


def clean_legacy_facts(legacy: DataFrame) -> DataFrame:
    """Unwrap keywords, trim padding and select the fact table's columns. Categories keep their slashes."""
    cleaned_cols = {
        "keyword": unwrap_legacy_keyword("keyword"),
        "trend_type": F.rtrim("trend_type"),
    }
    return legacy.withColumns(cleaned_cols).select(FACTS.names)


def normalize_categories(facts: DataFrame) -> DataFrame:
    """Normalize category names to the format used by the main loaders."""
    return facts.withColumn("trend_type", sanitize_category("trend_type"))


def union_with_legacy(facts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union the facts and cleaned legacy rows by column name, adding an ``is_legacy`` flag."""
    cleaned = clean_legacy_facts(legacy).withColumn("is_legacy", F.lit(True))
    return facts.withColumn("is_legacy", F.lit(False)).unionByName(cleaned)


def reconcile_legacy_facts(facts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Count the observations per keyword that match, differ or exist in only one of the two tables.

    Only positive values are compared, because the legacy loader dropped zeros. Duplicates within a
    table resolve to the first value loaded.
    """

    def first_value(condition: Column) -> Column:
        return F.min_by("value", F.when(condition, F.col("id")))

    combined = normalize_categories(union_with_legacy(facts, legacy))
    observations = (
        combined.filter(all_not_null(*FACT_KEY) & (F.col("value") > 0))
        .groupBy(*FACT_KEY)
        .agg(
            first_value(~F.col("is_legacy")).alias("main"),
            first_value(F.col("is_legacy")).alias("legacy"),
        )
    )
    return observations.groupBy("keyword").agg(
        F.count_if(F.col("main") == F.col("legacy")).alias("n_equal"),
        F.count_if(F.col("main") != F.col("legacy")).alias("n_different"),
        F.count_if(F.col("legacy").isNull()).alias("n_main_only"),
        F.count_if(F.col("main").isNull()).alias("n_legacy_only"),
    )
