"""Backfill a list of user-entered date ranges as incremental loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from searchtide.functions.dates import timeframe
from searchtide.functions.filters import columns_equal, all_not_null
from searchtide.functions.parsing import parse_day
from searchtide.jobs.loads import LoadSource, add_without_duplicates
from searchtide.operators.catalog import get_non_blank_cells
from searchtide.operators.joins import broadcast_if_small
from searchtide.operators.loading import prepare_load
from searchtide.operators.responses import (
    filter_successful_responses,
    filter_single_keyword_responses,
    get_latest_per_key,
)
from searchtide.schemas import FACTS
from searchtide.sources.fact_table import FactTable
from searchtide.sources.reports import ReportFolder
from searchtide.workspace import materialize, temporary_steps

logger = logging.getLogger(__name__)

BACKFILLED_FACTS = StructType([*FACTS, StructField("run_id", LongType())])


class BackfillTable(FactTable):
    """Fact table that tracks which run loaded each row. It can also be opened as a plain ``FactTable``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, BACKFILLED_FACTS)

    @property
    def finished_runs(self) -> list[int]:
        return self.notes.get("finished_runs", [])


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add each run's ``timeframe`` and, if its date range is invalid, a rejection ``reason``."""
    start_date = parse_day(F.col("from_date"))
    end_date = parse_day(F.col("to_date"))
    reason = (
        F.when(start_date.isNull(), "bad_from_date")
        .when(end_date.isNull(), "bad_to_date")
        .when(start_date > end_date, "reversed_range")
    )
    return runs.withColumns(
        {"reason": reason, "timeframe": timeframe(start_date, end_date)}
    )


@temporary_steps()
def backfill(
    runs: DataFrame, source: LoadSource, table: BackfillTable, reports: ReportFolder
) -> None:
    """Load valid runs in ``run_id`` order and save invalid ones to the ``rejected_runs`` report.

    The responses are scanned once for all runs. Each run's rows and completion marker are committed
    atomically, so a restart resumes from the interrupted run.
    """
    validated_runs = validate_runs(runs)
    reports.save(
        "rejected_runs", validated_runs.filter(all_not_null("reason")).drop("timeframe")
    )
    table.create_if_absent()

    pending_runs = validated_runs.filter(
        ~all_not_null("reason") & ~F.col("run_id").isin(table.finished_runs)
    )
    series = materialize(_build_run_series(pending_runs, source))
    cells = get_non_blank_cells(source.sheet)
    runs_with_responses = series.groupBy("run_id").agg(F.lit(True).alias("is_answered"))
    for run in (
        pending_runs.join(runs_with_responses, "run_id", "left")
        .orderBy("run_id")
        .toLocalIterator()
    ):
        finished_runs = [*table.finished_runs, run.run_id]
        if run.is_answered:
            with temporary_steps():
                load = prepare_load(
                    cells,
                    series.filter(columns_equal(run_id=run.run_id)),
                    table.highest_id(),
                )
                facts = load.facts.withColumn("run_id", F.lit(run.run_id))
                add_without_duplicates(table, facts, finished_runs=finished_runs)
        else:
            table.record(finished_runs=finished_runs)
        logger.info("Finished run %d", run.run_id)


def _build_run_series(runs: DataFrame, source: LoadSource) -> DataFrame:
    """Return the latest series per run and keyword, sorted by ``run_id`` to enable data skipping."""
    # A duplicate date range adds no new rows, so keep only the first run for each timeframe.
    first_runs = runs.groupBy("timeframe").agg(F.min("run_id").alias("run_id"))
    single_keyword_responses = filter_single_keyword_responses(
        filter_successful_responses(source.responses, None, source.options)
    )
    run_responses = single_keyword_responses.join(
        broadcast_if_small(first_runs), "timeframe"
    )
    latest_series = get_latest_per_key(
        run_responses, ["run_id", "keyword"], timeline=F.col("timeline")
    )
    return latest_series.sortWithinPartitions("run_id")
