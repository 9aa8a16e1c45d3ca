"""From the wide keyword sheet to cells and to the requests that fetch them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.text import has_overlong_text, sanitize_category
from searchtide.operators.ordering import add_row_numbers
from searchtide.search import (
    DEFAULT_OPTIONS,
    MAX_KEYWORDS_PER_REQUEST,
    DateRange,
    SearchOptions,
)
from searchtide.sources.sheet import KeywordSheet

# Placeholder that spreadsheet exports write for a blank cell.
BLANK_MARKER = "NaN"


def unpivot_sheet(sheet: KeywordSheet, raw_headers: bool = False) -> DataFrame:
    """Unpivot the sheet to one row per cell, including blank cells.

    Columns: ``category_pos`` (1-based), ``column_name``, ``row_pos``, ``trend_type``, ``keyword``
    and ``row_complete``, which is true if the cell's row has no blanks. ``trend_type`` is the
    sanitized header stored in the fact table, or the original header if ``raw_headers`` is set.
    """
    column_names = list(sheet.headers)
    header = _text_at(list(sheet.headers.values()), "place")
    rows = sheet.rows.select(
        "row_pos", F.array(*column_names).cast("array<string>").alias("cells")
    )
    n_non_null = F.array_size(F.array_compact("cells"))
    cells = rows.withColumn("row_complete", n_non_null == len(column_names)).select(
        "*", F.posexplode("cells").alias("place", "keyword")
    )
    return cells.select(
        (F.col("place") + 1).alias("category_pos"),
        _text_at(column_names, "place").alias("column_name"),
        "row_pos",
        (header if raw_headers else sanitize_category(header)).alias("trend_type"),
        "keyword",
        "row_complete",
    )


def get_non_blank_cells(sheet: KeywordSheet) -> DataFrame:
    """Return the sheet's non-blank cells, including duplicate keywords."""
    return unpivot_sheet(sheet).filter(F.col("keyword").isNotNull())


def get_complete_row_cells(sheet: KeywordSheet) -> DataFrame:
    """Return cells from rows with no blanks, using raw headers and excluding ``NaN`` placeholders."""
    cells = unpivot_sheet(sheet, raw_headers=True)
    return cells.filter(F.col("row_complete") & (F.col("keyword") != BLANK_MARKER))


def get_valid_keyword_categories(cells: DataFrame) -> DataFrame:
    """Collect each keyword's distinct ``trend_types``, skipping cells whose text is too long to store."""
    valid_cells = cells.filter(~has_overlong_text())
    # The collected set is bounded: a keyword has at most one category per sheet column.
    return valid_cells.groupBy("keyword").agg(
        F.collect_set("trend_type").alias("trend_types")
    )


def batch_keywords(
    cells: DataFrame, batch_size: int = MAX_KEYWORDS_PER_REQUEST
) -> DataFrame:
    """Split each column's cells into numbered batches in row order. Only the last may be partial."""
    if not 1 <= batch_size <= MAX_KEYWORDS_PER_REQUEST:
        raise ValueError(
            f"A request holds from 1 to {MAX_KEYWORDS_PER_REQUEST} keywords"
        )
    keywords = cells.select("column_name", "trend_type", "row_pos", "keyword")
    numbered = add_row_numbers(keywords, "place", ["row_pos"], within=["column_name"])
    batch_no = F.ceil(F.col("place") / batch_size).alias("batch_no")
    sorted_cells = F.sort_array(F.collect_list(F.struct("place", "keyword")))
    return numbered.groupBy("column_name", batch_no, "trend_type").agg(
        sorted_cells["keyword"].alias("keywords")
    )


def plan_requests(
    cells: DataFrame,
    period: DateRange,
    batch_size: int = MAX_KEYWORDS_PER_REQUEST,
    options: SearchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build one request per batch of sheet keywords.

    The service scales scores within a request, so the batch size changes the values it returns.
    """
    return batch_keywords(cells, batch_size).withColumns(
        _request_param_columns(period, options)
    )


def plan_single_keyword_requests(
    cells: DataFrame, period: DateRange, options: SearchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build one request per distinct keyword, as required by the fact table loads."""
    keywords = (
        cells.select("keyword").distinct().select(F.array("keyword").alias("keywords"))
    )
    return keywords.withColumns(_request_param_columns(period, options))


def _text_at(texts: list[str], index_col: str) -> Column:
    return F.get(F.lit(texts).cast("array<string>"), index_col)


def _request_param_columns(
    period: DateRange, options: SearchOptions
) -> dict[str, Column]:
    return {
        "timeframe": F.lit(period.timeframe),
        "geo": F.lit(options.geo),
        "cat": F.lit(options.cat),
        "gprop": F.lit(options.gprop),
    }
