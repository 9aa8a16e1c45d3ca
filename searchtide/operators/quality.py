"""Data quality checks for the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.operators.dedup import first_by_id, has_full_key
from searchtide.schemas import FACT_KEY, MAX_SCORE, MIN_SCORE


def fact_quality_profile(facts: DataFrame) -> DataFrame:
    """Return exact counts of nulls, zeros, out-of-range values, duplicates and conflicts per category."""
    value = F.col("value")
    checks = {
        "null_dates": F.col("date").isNull(),
        "null_values": value.isNull(),
        "zero_values": value == 0,
        "out_of_range": ~value.between(MIN_SCORE, MAX_SCORE),
    }
    observations = facts.groupBy(*FACT_KEY).agg(
        F.count("*").alias("copies"),
        (F.min(value) != F.max(value)).alias("conflicts"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    return observations.groupBy("trend_type").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("keyword").alias("n_keywords"),
        *[F.sum(name).alias(name) for name in checks],
        F.sum(F.when(has_full_key(), F.col("copies") - 1).otherwise(0)).alias(
            "duplicate_rows"
        ),
        F.count_if(has_full_key() & F.col("conflicts")).alias("conflicting_keys"),
    )


def double_count_audit(facts: DataFrame) -> DataFrame:
    """Return each keyword's total as stored, deduplicated by fact key, and deduplicated by date."""
    observations = (
        facts.filter(all_not_null("date", "value", "trend_type"))
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("value").alias("stored"),
            F.min("id").alias("id"),
            first_by_id().alias("first"),
        )
    )
    is_first_for_date = (
        F.row_number().over(Window.partitionBy("keyword", "date").orderBy("id")) == 1
    )
    # Each keyword now has one row per date and category; the window and aggregation share one shuffle.
    return (
        observations.repartition("keyword")
        .withColumn("once", F.when(is_first_for_date, F.col("first")))
        .groupBy("keyword")
        .agg(
            F.count_distinct("trend_type").alias("n_categories"),
            F.sum("stored").alias("stored_total"),
            F.sum("first").alias("deduped_total"),
            F.sum("once").alias("once_total"),
        )
    )


def catalog_coverage(catalog_cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each category and keyword in the catalog or facts as ``loaded``, ``not_loaded`` or ``unlisted``."""
    catalog_rows = catalog_cells.select(
        "trend_type", "keyword", F.lit(True).alias("is_cell")
    )
    fact_rows = facts.filter(all_not_null("trend_type")).select(
        "trend_type", "keyword", "date", F.lit(False).alias("is_cell")
    )
    status = (
        F.when(F.col("n_rows") == 0, "not_loaded")
        .when(F.col("n_cells") == 0, "unlisted")
        .otherwise("loaded")
    )
    return (
        fact_rows.unionByName(catalog_rows, allowMissingColumns=True)
        .groupBy("trend_type", "keyword")
        .agg(
            F.count_if("is_cell").alias("n_cells"),
            F.count_if(~F.col("is_cell")).alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("status", status)
    )
