"""Standard report jobs. Each overwrites its previous output and returns the saved rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import columns_equal
from searchtide.functions.text import safe_folder_name
from searchtide.jobs.loads import LoadSource
from searchtide.operators import alignment, leaderboards, matrices
from searchtide.operators.catalog import batch_keywords, get_non_blank_cells
from searchtide.search import DateRange
from searchtide.sources.pages import read_pages, save_pages
from searchtide.sources.reports import ReportFolder
from searchtide.workspace import temporary_steps


def save_top_keywords(
    facts: DataFrame, reports: ReportFolder, k: int = 10
) -> DataFrame:
    return reports.save("top_keywords", leaderboards.top_keywords(facts, k))


def save_top_keyword_categories(
    facts: DataFrame, reports: ReportFolder, k: int = 10
) -> DataFrame:
    return reports.save(
        "top_keyword_categories", leaderboards.top_keyword_categories(facts, k)
    )


def save_top_with_peak_month(
    facts: DataFrame, year: int, reports: ReportFolder, k: int = 10
) -> DataFrame:
    report = leaderboards.top_with_peak_month(facts, year, k)
    return reports.save(f"top_with_peak_month_{year}", report)


def save_year_comparison(
    facts: DataFrame, year_a: int, year_b: int, reports: ReportFolder, k: int = 5
) -> DataFrame:
    report = leaderboards.compare_years(facts, year_a, year_b, k)
    return reports.save(f"compare_{year_a}_{year_b}", report)


def save_top_charts(
    facts: DataFrame, years: Sequence[int], reports: ReportFolder, k: int = 5
) -> DataFrame:
    """Save chart data for the top keywords, one file per year."""
    chart_data = leaderboards.top_chart_series(facts, years, k)
    return reports.save(
        _build_report_name("top_chart", years),
        chart_data,
        split_by=F.col("year"),
        sort_by=["rank"],
    )


def save_peak_charts(
    facts: DataFrame, years: Sequence[int], reports: ReportFolder, k: int = 5
) -> DataFrame:
    """Save chart data for rank, total and peak total, one file per year."""
    chart_data = leaderboards.peak_chart_series(facts, years, k)
    name = _build_report_name("peak_chart", years)
    return reports.save(
        name, chart_data, split_by=F.col("year"), sort_by=["position", "series"]
    )


def save_peak_ties(
    facts: DataFrame, years: Sequence[int], reports: ReportFolder, k: int = 5
) -> DataFrame:
    """Save each year's top keywords with all their tied peak months, one file per year."""
    ranked_keywords = leaderboards.yearly_top_keywords_with_peak_ties(facts, years, k)
    return reports.save(
        _build_report_name("peak_ties", years),
        ranked_keywords,
        split_by=F.col("year"),
        sort_by=["rank"],
    )


@temporary_steps()
def save_category_month_matrix(
    facts: DataFrame, year: int, reports: ReportFolder
) -> DataFrame:
    """Save the month matrix, partitioned by category."""
    matrix = matrices.category_month_matrix(facts, year)
    name = f"category_month_matrix_{year}"
    return reports.save(
        name, matrix, split_by=safe_folder_name("trend_type"), sort_by=["rank"]
    )


def save_keyword_month_pivot(
    facts: DataFrame, year: int, reports: ReportFolder
) -> DataFrame:
    pivot = matrices.keyword_month_pivot(facts, year)
    return reports.save(f"keyword_month_pivot_{year}", pivot, sort_by=["keyword"])


@temporary_steps()
def export_category_series(
    source: LoadSource, period: DateRange, reports: ReportFolder
) -> DataFrame:
    """Export the series requested in full keyword batches, partitioned by sheet column.

    The output is in long format, one row per timestamp and keyword; see ``export_time_by_keyword`` for wide.
    """
    aligned_points = alignment.explode_aligned_points(
        _build_category_series(source, period)
    )
    folder_name_cases = [
        F.when(
            columns_equal(column_name=name),
            safe_folder_name(F.lit(name), F.lit(header)),
        )
        for name, header in source.sheet.headers.items()
    ]
    folder_name = F.coalesce(*folder_name_cases, "column_name")
    return reports.save(
        "category_series", aligned_points, split_by=folder_name, file_format="parquet"
    )


@temporary_steps()
def export_time_by_keyword(
    source: LoadSource,
    period: DateRange,
    reports: ReportFolder,
    page_width: int = alignment.DEFAULT_PAGE_WIDTH,
) -> DataFrame:
    """Export each sheet column's series with a row per timestamp and a column per keyword, then read it back.

    A category's keyword count can exceed a table's column limit, so keywords are split into pages as needed.
    """
    pages = alignment.paginate_keywords(
        _build_category_series(source, period), page_width
    )
    save_pages(reports, "time_by_keyword", pages, source.sheet.headers)
    return read_pages(reports, "time_by_keyword")


def _build_category_series(source: LoadSource, period: DateRange) -> DataFrame:
    batches = batch_keywords(get_non_blank_cells(source.sheet))
    return alignment.category_series(batches, source.responses, period, source.options)


def _build_report_name(prefix: str, years: Sequence[int]) -> str:
    return "_".join([prefix, *map(str, years)])
