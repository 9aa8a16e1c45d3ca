"""Read and write wide timestamp-by-keyword tables as one CSV file per page::

    <edition>/csv/column_name=c01/page_no=1/part-*.txt

Each page has a different header, which Spark's CSV writer does not support. Pages are therefore
serialized and parsed with column expressions, so a single job writes or reads all of them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import utc_text
from searchtide.functions.text import sanitize_category
from searchtide.sources.csv_options import csv_field
from searchtide.sources.reports import ReportFolder

_QUOTED_FIELD_PATTERN = r',"((?:[^"]++|"")*+)"'


def save_pages(
    reports: ReportFolder, name: str, pages: DataFrame, headers: Mapping[str, str]
) -> None:
    """Save the output of ``alignment.paginate_keywords``, superseding all earlier pages of the report."""

    def format_line(line: Column) -> Column:
        return F.concat_ws(
            ",", _format_timestamp(line["ts"]), F.array_join(line["scores"], ",", "")
        )

    header_line = F.concat_ws(",", F.lit("ts"), F.transform("keywords", csv_field))
    csv_text = F.concat_ws("\n", header_line, F.transform("lines", format_line))
    with reports.new_edition(name, "csv", headers=dict(headers)) as version_dir:
        files_df = pages.select("column_name", "page_no", csv_text.alias("value"))
        files_df.write.partitionBy("column_name", "page_no").text(
            f"{version_dir.path}/csv"
        )


def read_pages(reports: ReportFolder, name: str) -> DataFrame:
    """Parse each saved data line into its category, ``page_no``, ``ts``, ``keywords`` and ``scores``."""
    version_dir, metadata = reports.current(name)
    csv_dir = version_dir / "csv"
    schema = "value string, column_name string, page_no int"
    if any(entry.startswith("column_name=") for entry in csv_dir.names()):
        files_df = reports.spark.read.schema(schema).text(csv_dir.path, wholetext=True)
    else:
        files_df = reports.spark.createDataFrame([], schema)

    headers = F.from_json(F.lit(json.dumps(metadata["headers"])), "map<string, string>")
    escaped_keywords = F.regexp_extract_all("value", F.lit(_QUOTED_FIELD_PATTERN))
    # Only the header is quoted, so data lines start after the last quote, even if keywords contain newlines.
    body = F.btrim(F.substring_index("value", '"', -1), F.lit("\n"))
    pages = files_df.withColumns(
        {
            "trend_type": sanitize_category(headers[F.col("column_name")]),
            "keywords": F.transform(
                escaped_keywords,
                lambda field: F.replace(field, F.lit('""'), F.lit('"')),
            ),
        }
    )
    lines_df = pages.withColumn("line", F.explode(F.split(body, "\n")))
    ts, scores_text = (F.split("line", ",", 2)[i] for i in (0, 1))
    scores = F.transform(
        F.split(scores_text, ","), lambda field: F.nullif(field, F.lit("")).cast("int")
    )
    parsed_df = lines_df.withColumns({"ts": ts.cast("timestamp"), "scores": scores})
    return parsed_df.select(
        "column_name", "trend_type", "page_no", "ts", "keywords", "scores"
    )


def _format_timestamp(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.format_string(".%06d", micros))
    return F.concat_ws("", utc_text(ts), fraction, F.lit("Z"))
