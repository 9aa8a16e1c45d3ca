"""Parsing and validation of observations staged as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.functions.parsing import parse_day_of_moment, parse_integer
from searchtide.functions.text import has_overlong_text


def validate_staged_rows(staged: DataFrame) -> DataFrame:
    """Add the parsed ``date`` and ``value``, and the first validation error as ``problem``.

    ``problem`` is null for valid rows. A missing date or value is allowed and parses to null;
    unparseable text is an error.
    """
    parsed = staged.withColumns(
        {
            "date": parse_day_of_moment(F.col("date_text")),
            "value": parse_integer(F.col("value_text")),
        }
    )
    validation_error = (
        F.when(~all_not_null("keyword"), "no_keyword")
        .when(has_overlong_text(), "too_long")
        .when(all_not_null("date_text") & ~all_not_null("date"), "bad_date")
        .when(all_not_null("value_text") & ~all_not_null("value"), "bad_value")
    )
    return parsed.withColumn("problem", validation_error)


def summarize_batch_validation(validated: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_bad`` and ``first_bad_line`` for each batch of validated rows."""
    return validated.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"),
        F.count("problem").alias("n_bad"),
        F.min(F.when(all_not_null("problem"), F.col("line_id"))).alias(
            "first_bad_line"
        ),
    )
