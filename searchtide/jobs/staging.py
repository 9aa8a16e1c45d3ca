"""Validate and ingest observations staged as raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.operators.ordering import add_row_numbers
from searchtide.operators.staging import (
    summarize_batch_validation,
    validate_staged_rows,
)
from searchtide.sources.fact_table import FactTable
from searchtide.sources.reports import ReportFolder
from searchtide.workspace import materialize

_TYPED_ROW_COLUMNS = ["line_id", "keyword", "date", "value", "trend_type"]


def validate_and_quarantine_rows(staged: DataFrame, reports: ReportFolder) -> DataFrame:
    """Save valid rows as ``typed_rows``, and invalid rows with their raw text as ``quarantine``.

    Returns all saved rows, with values cast where possible and validation errors in ``problem``.
    """
    validated = validate_staged_rows(staged)
    valid_rows = validated.filter(~all_not_null("problem")).select(_TYPED_ROW_COLUMNS)
    saved_valid = reports.save("typed_rows", valid_rows, file_format="parquet")
    quarantined = reports.save(
        "quarantine", validated.filter(all_not_null("problem")), file_format="parquet"
    )
    return saved_valid.unionByName(
        quarantined.select(*_TYPED_ROW_COLUMNS, "problem"), allowMissingColumns=True
    )


def append_valid_batches(
    staged: DataFrame, table: FactTable, reports: ReportFolder
) -> DataFrame:
    """Append fully valid batches, and save all rows of rejected batches as ``refused_batches``.

    New ids are assigned in batch and line order. Valid batches are committed atomically, so an
    interrupted job stores none. The append is not idempotent: resubmitting a committed batch duplicates
    it. Returns each batch's validation result, with the id range and total value appended.
    """
    table.create_if_absent()
    validated = validate_staged_rows(staged)
    batch_results = materialize(summarize_batch_validation(validated))
    rejected_batches = batch_results.filter(F.col("n_bad") > 0)
    reports.save(
        "refused_batches",
        validated.join(rejected_batches, "batch_id", "left_semi"),
        file_format="parquet",
    )

    accepted = validated.join(rejected_batches, "batch_id", "left_anti").select(
        "batch_id", *_TYPED_ROW_COLUMNS
    )
    numbered = add_row_numbers(accepted, "id", ["batch_id", "line_id"])
    facts = numbered.withColumn("id", F.col("id") + table.highest_id())
    table.append(facts)

    append_stats = facts.groupBy("batch_id").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum("value").alias("total"),
    )
    return batch_results.join(append_stats, "batch_id", "left").fillna({"total": 0})
