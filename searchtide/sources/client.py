"""Send requests to the trend service through a user-supplied client.

A client is any picklable callable that takes a ``Request`` and returns a list of ``Point``; an empty
list means the service has no data. It runs on the executors. Client exceptions fail the job, but only
after the other responses are persisted. The client handles authentication, rate limiting and retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from searchtide.functions.dates import month_partition_key, utc_day
from searchtide.schemas import REQUEST_KEY, RESPONSES, STATUS_OK
from searchtide.search import Locale
from searchtide.session import register_pickle_by_value
from searchtide.sources.stored_table import StoredTable

register_pickle_by_value(__name__)

# Circuit breaker: at this limit a task assumes the service is down or throttling and stops sending.
_MAX_CONSECUTIVE_ERRORS = 3

_ATTEMPTS_SCHEMA = StructType([*RESPONSES, StructField("error", StringType())])


class ClientError(RuntimeError):
    """The client raised an error for at least one request."""


class Request(NamedTuple):
    keywords: Sequence[str]
    timeframe: str
    geo: str
    cat: int
    gprop: str
    hl: str
    tz: int


class Point(NamedTuple):
    """A time series point with one score per keyword. Naive timestamps are treated as UTC."""

    ts: datetime
    scores: Sequence[int]
    is_partial: bool = False


Client = Callable[[Request], Iterable[Point]]


class ResponseTable(StoredTable):
    """Landing table for responses, partitioned by fetch month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            RESPONSES,
            "fetch_month",
            month_partition_key(utc_day("fetched_at")),
        )


def send_requests(
    requests: DataFrame, client: Client, max_concurrency: int, locale: Locale
) -> DataFrame:
    """Send requests, which must have a ``response_id``, and return each response or client ``error``.

    Runs ``max_concurrency`` tasks, each sending its requests sequentially. Every action on the
    result resends the requests, so write it once and read it back for downstream processing.
    """
    arrow_schema = to_arrow_schema(_ATTEMPTS_SCHEMA)
    hl = locale.hl
    tz = locale.tz

    def send_request(row: dict) -> dict:
        try:
            points = client(Request(*(row[key] for key in REQUEST_KEY), hl, tz))
            result = {"timeline": [tuple(point) for point in points]}
        except Exception as error:
            result = {"error": repr(error)}
        return {
            **row,
            "fetched_at": datetime.now(timezone.utc),
            "status": STATUS_OK,
            **result,
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        consecutive_errors = 0
        for batch in batches:
            attempts = []
            for row in batch.to_pylist():
                if consecutive_errors < _MAX_CONSECUTIVE_ERRORS:
                    attempts.append(send_request(row))
                    consecutive_errors = (
                        consecutive_errors + 1 if "error" in attempts[-1] else 0
                    )
            yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

    pending_df = requests.select("response_id", *REQUEST_KEY)
    return pending_df.repartition(max_concurrency, "response_id").mapInArrow(
        process_partition, _ATTEMPTS_SCHEMA
    )
