"""The keyword sheet: one column per category, one keyword per cell."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.functions.tasks import row_index_in_partition
from searchtide.schemas import SHEET_HEADERS, sheet_schema
from searchtide.sources.csv_options import CSV_READ_OPTIONS, csv_field

# Characters that appear when a binary or non-UTF-8 file is decoded as UTF-8.
_INVALID_TEXT_CHARS = {"\0", "\ufffd"}


class SheetError(ValueError):
    """The keyword sheet is missing, unreadable or not shaped like a sheet."""


@dataclass(frozen=True)
class KeywordSheet:
    """A keyword sheet's rows and category headers.

    ``rows`` holds ``row_pos`` and the cell columns; blank cells are null. ``headers`` maps each cell
    column, in sheet order, to its raw category name. Categories are not used as column names because
    they may be duplicated and may contain any character.
    """

    rows: DataFrame
    headers: Mapping[str, str]


def read_sheet_tables(
    spark: SparkSession, rows_path: str, headers_path: str | None
) -> KeywordSheet:
    """Read a sheet stored as two Parquet tables. Column names sort in sheet order.

    If only the keywords are needed, ``headers_path`` may be None; column names are then used as headers.
    """
    with _wrap_read_errors(headers_path or rows_path):
        if headers_path:
            headers_df = spark.read.schema(SHEET_HEADERS).parquet(headers_path)
            # Safe to collect: this is metadata, with one row per sheet column.
            headers = dict(sorted(headers_df.collect()))
        else:
            headers = {
                name: name
                for name in spark.read.parquet(rows_path).drop("row_pos").columns
            }
    with _wrap_read_errors(rows_path):
        return KeywordSheet(
            spark.read.schema(sheet_schema(headers)).parquet(rows_path), headers
        )


def read_sheet_csv(spark: SparkSession, path: str) -> KeywordSheet:
    """Read a sheet from UTF-8 CSV files whose header is ``row_pos`` followed by the categories.

    ``row_pos`` is optional for a single file, such as a spreadsheet export. Cells are read as strings,
    so ``2020`` and ``NaN`` remain keywords; empty cells become null. The header is read as a data row
    because Spark would rename duplicate and empty headers.
    """
    with _wrap_read_errors(path):
        raw_df = spark.read.options(**CSV_READ_OPTIONS).csv(path, header=False)
        header_row = (
            [text or "" for text in raw_df.first() or ()] if raw_df.columns else []
        )
        if not header_row or set("".join(header_row)) & _INVALID_TEXT_CHARS:
            raise SheetError(
                f"The keyword sheet {path} does not start with a header line of text"
            )

        if header_row[0] == "row_pos":
            position_col, *cell_cols = raw_df.columns
            row_pos = F.col(position_col).try_cast("bigint")
        elif len(raw_df.inputFiles()) == 1:
            cell_cols = raw_df.columns
            row_pos = F.nullif(F.col("line_no"), F.lit(0))
        else:
            raise SheetError(
                f"The keyword sheet {path} has several files, so it needs a row_pos column"
            )
        indexed_df = raw_df.withColumn("line_no", row_index_in_partition()).withColumn(
            "row_pos", row_pos
        )
        if (
            len(
                indexed_df.filter(~all_not_null("row_pos"))
                .select(raw_df.columns)
                .distinct()
                .take(2)
            )
            > 1
        ):
            raise SheetError(
                f"The keyword sheet {path} has differing headers, or rows without a position"
            )

    pad_width = max(2, len(str(len(cell_cols))))
    column_names = [f"c{index:0{pad_width}d}" for index in range(1, len(cell_cols) + 1)]
    cell_exprs = [
        F.nullif(raw_col, F.lit("")).alias(name)
        for raw_col, name in zip(cell_cols, column_names)
    ]
    rows_df = indexed_df.filter(all_not_null("row_pos")).select("row_pos", *cell_exprs)
    return KeywordSheet(
        rows_df, dict(zip(column_names, header_row[-len(column_names) :]))
    )


def write_sheet_csv(sheet: KeywordSheet, path: str) -> None:
    """Write a sheet to a new folder in the CSV format that ``read_sheet_csv`` expects.

    Spark's CSV writer rejects duplicate column names, so the lines are formatted here and the header
    is prepended to the first line of each task's file.
    """
    header_line = ",".join(
        _quoted(header) for header in ["row_pos", *sheet.headers.values()]
    )
    if "\r" in header_line:
        # Readers infer the line separator from the first line break, and skip blank lines.
        header_line = "\n" + header_line
    line_expr = F.concat_ws(
        ",", F.col("row_pos").cast("string"), *map(csv_field, sheet.headers)
    )
    header_expr = F.when(row_index_in_partition() == 0, header_line)
    if sheet.rows.isEmpty():
        lines_df = sheet.rows.sparkSession.range(1, numPartitions=1).select(
            F.lit(header_line)
        )
    else:
        # Sorting also prevents Spark from formatting a small sheet's lines before partitioning them.
        lines_df = sheet.rows.sortWithinPartitions("row_pos").select(
            F.concat_ws("\n", header_expr, line_expr)
        )
    lines_df.write.option("maxRecordsPerFile", 0).text(path)


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


@contextmanager
def _wrap_read_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise SheetError(
            f"The keyword sheet {path} is missing or unreadable"
        ) from error
