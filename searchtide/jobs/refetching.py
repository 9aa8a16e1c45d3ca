"""Build refetch requests for gaps in the stored series and fill the gaps from the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.jobs.maintenance import upsert_values
from searchtide.operators import gaps
from searchtide.operators.series import series_gaps
from searchtide.schemas import FACT_KEY
from searchtide.search import DEFAULT_LOCALE, DEFAULT_OPTIONS, Locale, SearchOptions
from searchtide.sources.fact_table import FactTable
from searchtide.sources.reports import ReportFolder
from searchtide.workspace import materialize, temporary_steps


def refetch_series_gaps(
    table: FactTable,
    responses: DataFrame,
    reports: ReportFolder,
    margin_days: int = gaps.DEFAULT_MARGIN_DAYS,
    options: SearchOptions = DEFAULT_OPTIONS,
    locale: Locale = DEFAULT_LOCALE,
) -> DataFrame:
    """Save a request for each gap to ``gap_requests`` and fill the gaps that already have responses.

    Remaining gaps are saved to ``open_gaps``. The filled values are upserted in a single commit and no
    longer count as gaps, so the job is safe to rerun after an interruption or when more responses arrive.
    Returns the outcome for each gap, as produced by ``gaps.fill_gaps``.
    """
    with temporary_steps() as materialize_result:
        detected_gaps = materialize(
            gaps.add_gap_timeframe(series_gaps(table.read()), margin_days)
        )
        reports.save(
            "gap_requests",
            gaps.gap_requests(detected_gaps, options, locale),
            file_format="parquet",
        )
        fill_results = materialize_result(
            gaps.fill_gaps(detected_gaps, table.read(), responses, options)
        )
        reports.save("open_gaps", gaps.open_gaps(fill_results))
        filled_rows = fill_results.filter(all_not_null("value"))
        upsert_values(
            filled_rows.select(*FACT_KEY, F.col("value").alias("new_value")), table
        )
    return fill_results.drop("gap_end")
