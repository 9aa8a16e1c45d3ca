"""Workflows that combine load and reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from searchtide.functions.filters import all_not_null
from searchtide.jobs import loads, reporting
from searchtide.jobs.loads import LoadSource
from searchtide.operators.legacy import clean_legacy_facts
from searchtide.search import DateRange
from searchtide.sources.fact_table import FactTable
from searchtide.sources.reports import ReportFolder


def reload_and_rank_pairs(
    source: LoadSource, year: int, table: FactTable, reports: ReportFolder
) -> DataFrame:
    """Rebuild the table from one year's series, then save its top keyword and category pairs."""
    loads.load_replacing(source, DateRange.of_years(year), table, reports)
    return reporting.save_top_keyword_categories(table.read(), reports)


def reload_and_report(
    source: LoadSource, year: int, table: FactTable, reports: ReportFolder
) -> DataFrame:
    """Rebuild the table from ``year`` and the previous year, then save the charts for both.

    Also saves and returns the category-by-month matrix for ``year``.
    """
    years = [year - 1, year]
    loads.load_replacing(source, DateRange.of_years(*years), table, reports)
    reporting.save_top_charts(table.read(years), years, reports)
    return reporting.save_category_month_matrix(table.read(), year, reports)


def append_and_rank_keywords(
    source: LoadSource, year: int, table: FactTable, reports: ReportFolder
) -> DataFrame:
    """Append one year's positive values, then save the table's top keywords."""
    loads.load_positive(source, DateRange.of_years(year), table, reports)
    return reporting.save_top_keywords(table.read(), reports)


def report_on_legacy_table(
    legacy: DataFrame, year: int, reports: ReportFolder
) -> DataFrame:
    """Save a legacy table's monthly mean pivot for ``year`` and top keywords for it and the prior year.

    Returns the top keywords with their peak months, including ties.
    """
    facts = clean_legacy_facts(legacy.filter(all_not_null("keyword")))
    reporting.save_keyword_month_pivot(facts, year, reports)
    return reporting.save_peak_ties(facts, [year - 1, year], reports)
