"""Base class for streaming jobs.

Events can arrive months late and must not be dropped, so a watermark could never evict state from
Spark's state store. State is kept in a stored table instead, to which each micro-batch appends one row
per key. Derived tables are then recomputed for the affected groups, and changed rows are appended too.
Both steps are idempotent, so replaying a batch after a restart neither loses nor duplicates data.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from searchtide.sources.folders import Folder
from searchtide.sources.stored_table import STREAM_ALL_FILES_OPTIONS, StoredTable
from searchtide.workspace import temporary_steps

# Limit the micro-batch size when a job starts with a large backlog.
_DEFAULT_RATE_LIMITS = {"maxBytesPerTrigger": 64 * 2**30}
_COMMITS_PER_BATCH = 1000


class StreamJob(ABC):
    """Ingests Parquet files as they arrive, storing its tables and checkpoint under ``root``."""

    source_schema: StructType

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables: list[StoredTable] = []

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch of source rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output. While the job runs, this snapshot stays readable for one more batch."""

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every ``trigger_interval``. If omitted, process the available files and stop."""
        rate_limits = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else _DEFAULT_RATE_LIMITS
        )
        reader = self.spark.readStream.schema(self.source_schema).options(
            **rate_limits, **STREAM_ALL_FILES_OPTIONS
        )
        return self._start(
            reader.parquet(self._file_pattern(source_path)),
            self.absorb,
            trigger_interval,
        )

    def follow(
        self, table: StoredTable, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Like ``start``, but stream from an append-only stored table. Only committed changes are read."""

        def process_commits(commits_df: DataFrame) -> None:
            min_version, max_version = commits_df.agg(
                F.min("version"), F.max("version")
            ).first()
            self.absorb(table.written_since(min_version - 1, until=max_version))

        return self._start(
            table.commits(_COMMITS_PER_BATCH), process_commits, trigger_interval
        )

    def catch_up(
        self, source_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Ingest all available files that have not been processed yet, and return the result."""
        self.start(source_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        trigger_interval: str | None,
    ) -> StreamingQuery:
        def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with temporary_steps():
                process_batch(batch_df)
            for table in self.tables:
                table.discard_own_superseded()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.root}/progress").start()

    def _open_table(
        self, name: str, schema_ddl: str, partition_expr: Column, rebalance: bool = True
    ) -> StoredTable:
        schema = StructType.fromDDL(schema_ddl)
        table = StoredTable(
            self.spark, f"{self.root}/{name}", schema, "part", partition_expr, rebalance
        )
        self.tables.append(table)
        return table

    def _file_pattern(self, path: str) -> str:
        """Convert a single-file path to a glob, since file streams only accept folders or glob patterns."""
        if not Folder(self.spark, path).is_file():
            return path
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", path[:-1]) + f"[{path[-1]}]"
