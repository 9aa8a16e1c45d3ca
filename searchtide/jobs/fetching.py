"""Fetch series from the trend service and store the responses for downstream loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.filters import all_not_null
from searchtide.operators.ordering import add_row_numbers
from searchtide.operators.responses import has_points, is_ok
from searchtide.schemas import REQUEST_KEY
from searchtide.search import DEFAULT_LOCALE, Locale
from searchtide.sources.client import Client, ClientError, ResponseTable, send_requests
from searchtide.sources.reports import ReportFolder
from searchtide.workspace import materialize, temporary_steps

logger = logging.getLogger(__name__)

REQUESTS_PER_COMMIT = 5_000


@temporary_steps()
def fetch_responses(
    requests: DataFrame,
    client: Client,
    landed: ResponseTable,
    reports: ReportFolder,
    max_simultaneous: int = 8,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
    locale: Locale = DEFAULT_LOCALE,
) -> None:
    """Send each distinct request once, skipping those that already have a successful response stored.

    Responses are committed in batches of ``requests_per_commit``, so a killed job loses at most one batch.
    On a client error, all responses received so far are committed before ``ClientError`` is raised. A
    restart sends only the remaining requests. The ``empty_answers`` report lists keywords with no data.
    """
    if max_simultaneous < 1 or requests_per_commit < 1:
        raise ValueError("max_simultaneous and requests_per_commit must be at least 1")
    key_columns = list(REQUEST_KEY)
    landed.create_if_absent()
    id_offset = landed.notes.get("last_response_id", 0)

    distinct_requests = requests.select(key_columns).distinct()
    completed_requests = landed.read().filter(is_ok()).select(key_columns).distinct()
    pending_requests = add_row_numbers(
        distinct_requests.join(completed_requests, key_columns, "left_anti"),
        "turn",
        key_columns,
    )
    num_pending = pending_requests.count()
    for batch_offset in range(0, num_pending, requests_per_commit):
        batch_end = min(batch_offset + requests_per_commit, num_pending)
        batch = pending_requests.filter(
            F.col("turn").between(batch_offset + 1, batch_end)
        )
        batch_with_ids = batch.withColumn("response_id", F.col("turn") + id_offset)
        # Reserve the ids up front so they are not reused if the responses are never committed.
        landed.record(last_response_id=id_offset + batch_end)
        _commit_responses(
            send_requests(batch_with_ids, client, max_simultaneous, locale),
            landed,
            id_offset + batch_offset,
        )
        logger.info("Landed %d of %d answers", batch_end, num_pending)

    empty_responses = (
        landed.read()
        .filter(is_ok() & ~has_points())
        .join(distinct_requests, key_columns, "left_semi")
    )
    reports.save(
        "empty_answers",
        empty_responses.select(F.explode("keywords").alias("keyword"), "timeframe"),
    )


@temporary_steps()
def _commit_responses(
    attempts: DataFrame, landed: ResponseTable, after_id: int
) -> None:
    """Commit the responses and release unused trailing ids, then raise the first error, if any."""
    attempts = materialize(attempts)
    has_failed = all_not_null("error")
    last_id, first_failure = attempts.agg(
        F.max(F.when(~has_failed, F.col("response_id"))),
        F.min(F.when(has_failed, F.struct("keywords", "error"))),
    ).first()
    landed.append(attempts.filter(~has_failed), last_response_id=last_id or after_id)
    if first_failure:
        raise ClientError(
            f"The request for {first_failure.keywords} failed: {first_failure.error}"
        )
