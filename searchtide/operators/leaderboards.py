"""Keyword rankings, peak months and chart data.

Ranks start at 1. Rows are sorted by total descending, nulls last, with ties broken by keyword in code
point order. Peak months are computed in a second scan filtered to the top keywords, which shuffles
far less data than aggregating monthly totals for all keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtide.functions.dates import in_years, month_start
from searchtide.functions.filters import all_not_null
from searchtide.operators.joins import join_lookup
from searchtide.operators.ordering import add_running_totals
from searchtide.operators.totals import (
    peak_month_by_total,
    monthly_totals,
    totals,
    yearly_totals,
)
from searchtide.workspace import materialize

# Padding on a chart's y-axis, below the minimum and above the maximum total.
AXIS_MARGIN = 200


def top_k(
    df: DataFrame,
    k: int,
    ties: Sequence[str] = ("keyword",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows by ``total``, overall or per group, with their ``rank``.

    Spark applies the limit in each task before the shuffle, so few rows are ranked. For groups, this
    requires ``k`` to be at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    if k < 1:
        raise ValueError("A leaderboard holds at least one row")
    sort_order = [F.desc_nulls_last("total"), *map(F.asc_nulls_last, ties)]
    candidates = df if within else df.orderBy(*sort_order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_order))
    other_cols = [name for name in df.columns if name not in within]
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select(*within, F.col("rank").cast("bigint"), *other_cols)
    )


def top_keywords(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords by total interest."""
    return top_k(totals(facts, "keyword"), k)


def top_keyword_categories(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the overall top ``k`` keyword and category pairs by total interest."""
    group_keys = ["keyword", "trend_type"]
    return top_k(totals(facts, *group_keys), k, ties=group_keys)


def top_with_peak_month(
    facts: DataFrame, year: int, k: int = 10, peak_within_year: bool = False
) -> DataFrame:
    """Return a year's top keywords with their peak month, choosing the earliest on ties.

    The peak is computed over all years unless ``peak_within_year`` is set.
    """
    year_facts = facts.filter(in_years([year]))
    facts_for_peak = year_facts if peak_within_year else facts
    return (
        _add_peak_month(top_keywords(year_facts, k), facts_for_peak, ["keyword"])
        .orderBy("rank")
        .limit(k)
    )


def top_keyword_month_totals(facts: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Return monthly totals across all years for the top keywords of ``year``."""
    return _join_month_totals(
        top_keywords(facts.filter(in_years([year])), k), facts, ["keyword"]
    )


def yearly_top_keywords(facts: DataFrame, years: Sequence[int], k: int) -> DataFrame:
    """Return the top ``k`` keywords for each year in ``years``."""
    return top_k(
        yearly_totals(facts.filter(in_years(years)), "keyword"), k, within=["year"]
    )


def yearly_top_keywords_with_peak_month(
    facts: DataFrame, years: Sequence[int], k: int
) -> DataFrame:
    """Return each year's top keywords with their peak month in that year, choosing the earliest on ties."""
    leaderboard = yearly_top_keywords(facts, years, k)
    return _add_peak_month(
        leaderboard, facts.filter(in_years(years)), ["year", "keyword"]
    )


def yearly_top_keywords_with_peak_ties(
    facts: DataFrame, years: Sequence[int], k: int
) -> DataFrame:
    """Return each year's top keywords, with one row per month tied for their peak in that year.

    ``rank`` is a row number, so it can exceed ``k``. Keywords with only null values are excluded.
    """
    valid_facts = facts.filter(in_years(years) & all_not_null("value"))
    leaderboard = yearly_top_keywords(valid_facts, years, k).drop("rank")
    month_totals = _join_month_totals(
        leaderboard, valid_facts, ["year", "keyword"]
    ).repartition("year")
    peak_total = F.max("month_total").over(Window.partitionBy("year", "keyword"))
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("total"), "keyword", "month"
    )
    return (
        month_totals.withColumn("peak_total", peak_total)
        .filter(F.col("month_total") == F.col("peak_total"))
        .withColumn("rank", F.row_number().over(rank_window).cast("bigint"))
        .select(
            "year",
            "rank",
            "keyword",
            "total",
            F.col("month").alias("peak_month"),
            "peak_total",
        )
    )


def compare_years(facts: DataFrame, year_a: int, year_b: int, k: int = 5) -> DataFrame:
    """Align two years' leaderboards by rank, padding the shorter one with nulls."""
    leaderboard = yearly_top_keywords_with_peak_month(facts, [year_a, year_b], k)
    pivoted = leaderboard.groupBy("rank").agg(
        *[
            F.max(F.when(F.col("year") == year, F.col(name))).alias(f"{name}_{suffix}")
            for suffix, year in (("a", year_a), ("b", year_b))
            for name in ("keyword", "total", "peak_month")
        ]
    )
    return pivoted.orderBy("rank").limit(k)


def top_chart_series(
    facts: DataFrame, years: Sequence[int], k: int = 5, margin: int = AXIS_MARGIN
) -> DataFrame:
    """Return each year's top keywords with the chart's axis bounds, ``y_min`` and ``y_max``."""
    year_window = Window.partitionBy("year")
    return yearly_top_keywords(facts, years, k).withColumns(
        {
            "y_min": F.min("total").over(year_window) - margin,
            "y_max": F.max("total").over(year_window) + margin,
        }
    )


def peak_chart_series(facts: DataFrame, years: Sequence[int], k: int = 5) -> DataFrame:
    """Unpivot each year's top keywords into rank, total and peak total series indexed by ``position``."""
    leaderboard = yearly_top_keywords_with_peak_ties(facts, years, k)
    return leaderboard.withColumn("position", F.col("rank") - 1).unpivot(
        ["year", "position", "keyword"],
        ["rank", "total", "peak_total"],
        "series",
        "value",
    )


def top_keywords_per_category(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top keywords per year and category, with their ``share`` of the category total."""
    group_keys = ["year", "trend_type"]
    keyword_totals = yearly_totals(
        facts.filter(all_not_null("value", "trend_type")), "trend_type", "keyword"
    )
    category_totals = keyword_totals.groupBy(*group_keys).agg(
        F.sum("total").alias("whole")
    )
    leaderboard = top_k(keyword_totals, k, within=group_keys).join(
        category_totals, group_keys
    )
    return leaderboard.withColumn("share", F.try_divide("total", "whole")).drop("whole")


def rank_all_keywords(facts: DataFrame) -> DataFrame:
    """Rank all keywords per year, with the cumulative share of the year's interest at each rank.

    ``rank`` is unique within a year; ``tied_rank`` is the same for equal totals.
    """
    keyword_totals = yearly_totals(facts.filter(all_not_null("value")), "keyword")
    ranked = add_running_totals(
        keyword_totals,
        {"rank": F.lit(1), "total_so_far": F.col("total")},
        order_by=[F.desc("total"), "keyword"],
        within=["year"],
    )
    # Integer totals have low cardinality: at most about the square root of the year's sum.
    year_total = F.sum(F.sum("total")).over(Window.partitionBy("year"))
    tied_ranks = ranked.groupBy("year", "total").agg(
        F.min("rank").alias("tied_rank"), year_total.alias("whole")
    )
    share = F.try_divide("total_so_far", "whole").alias("cumulative_share")
    return join_lookup(ranked, tied_ranks, ["year", "total"]).select(
        *keyword_totals.columns, "rank", "tied_rank", share
    )


def monthly_leaderboards(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top keywords with their rank among all keywords in the previous month.

    The previous rank is computed by counting the keywords that sort at or above each one, which
    avoids a full sort per month. Both broadcasts contain at most ``k`` rows per calendar month.
    """
    keyword_totals = materialize(
        monthly_totals(facts.filter(all_not_null("value")), "keyword")
    )
    leaderboard = top_k(keyword_totals, k, within=["month"]).withColumn(
        "before", F.add_months("month", -1)
    )
    previous_totals = keyword_totals.withColumnRenamed("month", "before")
    leader_previous_totals = previous_totals.join(
        F.broadcast(leaderboard), ["before", "keyword"], "left_semi"
    )

    comparison_totals = previous_totals.withColumnsRenamed(
        {"keyword": "rival", "total": "rival_total"}
    )
    ranks_at_or_above = (F.col("rival_total") > F.col("total")) | (
        (F.col("rival_total") == F.col("total")) & (F.col("rival") <= F.col("keyword"))
    )
    previous_ranks = (
        comparison_totals.join(F.broadcast(leader_previous_totals), "before")
        .filter(ranks_at_or_above)
        .groupBy("before", "keyword")
        .agg(F.count("*").alias("previous_rank"))
    )
    return leaderboard.join(previous_ranks, ["before", "keyword"], "left").select(
        "month", "rank", "keyword", "total", "previous_rank"
    )


def _join_month_totals(
    leaderboard: DataFrame, facts: DataFrame, on: list[str]
) -> DataFrame:
    """Return monthly totals per leaderboard entry. Broadcasts at most ``k`` rows per requested year."""
    facts_with_year = facts.withColumn("year", F.year("date")).select(
        *on, "date", "value"
    )
    return (
        facts_with_year.filter(all_not_null("date"))
        .join(F.broadcast(leaderboard), on)
        .groupBy(*leaderboard.columns, month_start().alias("month"))
        .agg(F.sum("value").alias("month_total"))
    )


def _add_peak_month(
    leaderboard: DataFrame, facts: DataFrame, on: list[str]
) -> DataFrame:
    grouped = (
        _join_month_totals(leaderboard, facts, on)
        .repartition("rank")
        .groupBy(*leaderboard.columns)
    )
    return grouped.agg(peak_month_by_total(total="month_total").alias("peak_month"))
