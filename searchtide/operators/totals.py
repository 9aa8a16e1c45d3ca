"""Search interest totals by keyword, category and month.

Rows are not deduplicated, so a keyword loaded under two categories counts twice. A weekly value is
attributed entirely to the month of its date. Sums ignore nulls and are null if all values are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.dates import (
    MONTH_NUMBERS,
    in_years,
    month_index_to_date,
    month_index,
    month_key,
    month_label,
    month_start,
)
from searchtide.functions.filters import all_not_null
from searchtide.functions.parsing import parse_month_key
from searchtide.operators.joins import join_lookup, join_null_safe


def totals(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the sum of ``value`` per group as ``total``."""
    return facts.groupBy(*group_cols).agg(F.sum("value").alias("total"))


def monthly_totals(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the ``total`` per group and ``month``, excluding rows with a null date."""
    return totals(
        facts.filter(all_not_null("date")), *group_cols, month_start().alias("month")
    )


def yearly_totals(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the ``total`` per group and ``year``, excluding rows with a null date."""
    return totals(
        facts.filter(all_not_null("date")), F.year("date").alias("year"), *group_cols
    )


def labelled_monthly_totals(facts: DataFrame) -> DataFrame:
    """Return each keyword's monthly totals, with the month in every format used by reports."""
    return monthly_totals(facts, "keyword").select(
        "keyword",
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("month_no"),
        month_label("month").alias("month_label"),
        month_key("month").alias("month_key"),
        "total",
    )


def lookup_month_totals(lookups: DataFrame, facts: DataFrame) -> DataFrame:
    """Look up the total for each ``(keyword, month_key)``; unmatched lookups get a null total."""
    month = parse_month_key(F.col("month_key"))
    lookup_keys = lookups.select("lookup_id", "keyword", month.alias("month"))
    return join_lookup(
        lookup_keys, monthly_totals(facts, "keyword"), ["keyword", "month"], "left"
    )


def peak_month_by_total(total: str = "total") -> Column:
    """Build an aggregate selecting the month with the largest total (nulls last, earliest on ties)."""
    return F.max_by("month", F.struct(total, -F.unix_date("month")))


def all_time_peaks(facts: DataFrame) -> DataFrame:
    """Return each keyword's single ``peak_month`` across all years, with its ``peak_total``."""
    months_by_keyword = monthly_totals(facts, "keyword").groupBy("keyword")
    return months_by_keyword.agg(
        peak_month_by_total().alias("peak_month"), F.max("total").alias("peak_total")
    )


def keyword_peak_months(facts: DataFrame) -> DataFrame:
    """Return each keyword's peak months per year, including ties, and flag the all-time peak."""
    monthly = monthly_totals(facts.filter(all_not_null("value")), "keyword").select(
        "keyword",
        F.year("month").alias("year"),
        F.col("month").alias("peak_month"),
        F.col("total").alias("peak_total"),
    )
    rank_window = Window.partitionBy("keyword").orderBy(
        F.desc("peak_total"), "peak_month"
    )
    year_window = Window.partitionBy("keyword", "year")
    return (
        monthly.withColumn("is_all_time_peak", F.row_number().over(rank_window) == 1)
        .withColumn("year_peak", F.max("peak_total").over(year_window))
        .filter(F.col("peak_total") == F.col("year_peak"))
        .withColumn("n_tied", F.count("*").over(year_window).cast("int"))
        .select(*monthly.columns, "n_tied", "is_all_time_peak")
    )


def year_over_year_change(
    facts: DataFrame, base_year: int, comparison_year: int
) -> DataFrame:
    """Compute each keyword's change between two years, including keywords present in only one."""
    observed = facts.filter(
        in_years([base_year, comparison_year]) & all_not_null("value")
    )
    keyword_totals = observed.groupBy("keyword").agg(
        *[
            F.sum(F.when(in_years([year]), F.col("value"))).alias(f"total_{year}")
            for year in (base_year, comparison_year)
        ]
    )
    base_total = F.col(f"total_{base_year}")
    comparison_total = F.col(f"total_{comparison_year}")
    change = F.zeroifnull(comparison_total) - F.zeroifnull(base_total)
    status = (
        F.when(base_total.isNull(), "new")
        .when(comparison_total.isNull(), "gone")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    growth = F.when(base_total > 0, change / base_total)
    return keyword_totals.withColumns(
        {"change": change, "growth": growth, "status": status}
    )


def month_over_month_change(facts: DataFrame) -> DataFrame:
    """Compute ``change`` and ``year_to_date`` for each keyword from its first month to its last.

    Missing months in that range are filled in with a null total.
    """
    monthly = totals(
        facts.filter(all_not_null("date", "value")),
        "keyword",
        month_index().alias("held"),
    )
    next_observed_month = F.lead("held").over(
        Window.partitionBy("keyword").orderBy("held")
    )
    intervals = monthly.withColumn(
        "until", F.coalesce(next_observed_month - 1, F.col("held"))
    )
    filled = intervals.withColumn(
        "index", F.explode(F.sequence("held", "until"))
    ).select(
        "keyword",
        month_index_to_date(F.col("index")).alias("month"),
        F.when(F.col("index") == F.col("held"), F.col("total")).alias("total"),
    )
    keyword_window = Window.partitionBy("keyword").orderBy("month")
    ytd_window = Window.partitionBy("keyword", F.year("month")).orderBy("month")
    return filled.withColumns(
        {
            "change": F.col("total") - F.lag("total").over(keyword_window),
            "year_to_date": F.sum(F.zeroifnull("total")).over(ytd_window),
        }
    )


def category_rollup(facts: DataFrame) -> DataFrame:
    """Roll up row counts, distinct keyword counts and totals by category, year and month.

    Sums are not grouped by keyword, so they shuffle very little. For the distinct counts, each
    keyword is shuffled once per category and year, with its months encoded as a bitmask.
    """
    dimensions = ["trend_type", "year", "month_no"]
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    grain = F.get(F.lit(["all", "category", "year", "month"]), depth).alias("grain")
    dated_facts = facts.filter(all_not_null("date")).withColumns(
        {"year": F.year("date"), "month_no": F.month("date")}
    )

    monthly_sums = dated_facts.groupBy(dimensions).agg(
        F.count("*").alias("n_rows"), F.sum("value").alias("total")
    )
    rollup_sums = monthly_sums.rollup(dimensions).agg(
        grain, F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total")
    )

    month_bitmasks = dated_facts.groupBy("keyword", "trend_type", "year").agg(
        F.bit_or(F.expr("shiftleft(1, month_no)")).alias("months")
    )
    keyword_months = month_bitmasks.withColumn(
        "month_no", F.explode(F.lit(list(MONTH_NUMBERS)))
    ).filter(F.bit_get("months", "month_no") == 1)
    monthly_counts = keyword_months.groupBy(dimensions).agg(
        F.lit("month").alias("grain"), F.count("*").alias("n_keywords")
    )
    latest_keyword_months = keyword_months.filter(
        F.expr("shiftright(months, month_no) = 1")
    )
    rollup_counts = latest_keyword_months.groupingSets(
        [dimensions[:2], dimensions[:1], []], *dimensions
    ).agg(grain, F.count_distinct("keyword").alias("n_keywords"))
    metrics = join_null_safe(
        monthly_counts.unionByName(rollup_counts),
        rollup_sums,
        ["grain", *dimensions],
        "inner",
    )
    return metrics.select("grain", *dimensions, "n_rows", "n_keywords", "total")
