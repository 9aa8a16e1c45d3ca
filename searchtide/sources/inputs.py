"""Read input tables from a data directory using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchtide import schemas
from searchtide.sources.sheet import KeywordSheet, read_sheet_tables


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def sheet(self, with_headers: bool = True) -> KeywordSheet:
        headers_path = self.path("sheet_headers") if with_headers else None
        return read_sheet_tables(self.spark, self.path("keyword_sheet"), headers_path)

    def facts(self) -> DataFrame:
        return self._read("trend_facts", schemas.FACTS)

    def legacy_facts(self) -> DataFrame:
        return self._read("legacy_facts", schemas.LEGACY_FACTS)

    def responses(self) -> DataFrame:
        return self._read("interest_responses", schemas.RESPONSES)

    def gap_responses(self) -> DataFrame:
        return self._read("gap_responses", schemas.RESPONSES)

    def feed(self) -> DataFrame:
        return self._read("interest_feed", schemas.FEED)

    def staged_rows(self) -> DataFrame:
        return self._read("staged_rows", schemas.STAGED_ROWS)

    def load_runs(self) -> DataFrame:
        return self._read("load_runs", schemas.LOAD_RUNS)

    def month_lookups(self) -> DataFrame:
        return self._read("month_lookups", schemas.MONTH_LOOKUPS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
