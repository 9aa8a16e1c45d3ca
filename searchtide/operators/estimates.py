"""Summary statistics across all keywords: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.operators.totals import totals, yearly_totals

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_keyword_sketches(
    facts: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the keywords with positive interest, per category and month."""
    active = facts.filter(all_not_null("date", "trend_type") & (F.col("value") > 0))
    # Hash the keyword first, because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("keyword"), precision)
    return active.groupBy(
        "trend_type", F.year("date").alias("year"), F.month("date").alias("month_no")
    ).agg(sketch.alias("sketch"))


def estimate_active_keywords(sketches: DataFrame) -> DataFrame:
    """Estimate active keyword counts per category, by month and by year (null ``month_no``)."""
    yearly_sketches = sketches.groupBy("trend_type", "year").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(yearly_sketches, allowMissingColumns=True).select(
        "trend_type",
        "year",
        "month_no",
        F.hll_sketch_estimate("sketch").alias("n_keywords"),
    )


def estimate_total_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of keyword totals per year and category.

    The relative rank error is at most ``1 / accuracy``.
    """
    keyword_totals = yearly_totals(
        facts.filter(all_not_null("value", "trend_type")), "trend_type", "keyword"
    )
    category_stats = keyword_totals.groupBy("year", "trend_type").agg(
        F.count("*").alias("n_keywords"),
        F.percentile_approx("total", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return category_stats.withColumns(quantile_cols).drop("quantiles")


def find_heavy_hitters(facts: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the keywords with at least ``1 / share_denominator`` of all positive interest.

    Partial aggregation before the shuffle makes exact totals as cheap as a sketch followed by a
    second counting pass.
    """
    keyword_totals = totals(facts.filter(F.col("value") > 0), "keyword")
    grand_total = facts.filter(F.col("value") > 0).agg(F.sum("value")).scalar()
    with_grand_total = keyword_totals.withColumn("grand_total", grand_total)
    return with_grand_total.filter(
        F.col("total").cast("decimal(19)") * share_denominator >= F.col("grand_total")
    )
