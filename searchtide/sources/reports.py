"""Versioned report storage.

Each save writes a new numbered version (an ``edition-*`` directory) without deleting earlier ones.
Readers see the latest committed version::

    <root>/<report>/edition-000002/parquet/part-*.parquet
    <root>/<report>/edition-000002/csv/part-*.csv
    <root>/<report>/edition-000002/_report.json

The CSV files are a human-readable export. Programs read the Parquet files, which are lossless and splittable.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from searchtide.sources.csv_options import CSV_WRITE_OPTIONS
from searchtide.sources.folders import Folder

logger = logging.getLogger(__name__)

_METADATA_FILE = "_report.json"
_LOSSLESS_FORMAT = "parquet"
_SHEET = "sheet"


class ReportFolder:
    """A directory of named, versioned reports, exported as CSV with a header by default."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "csv"):
        self.spark = spark
        self._root = Folder(spark, root)
        self._file_format = file_format

    def save(
        self,
        name: str,
        df: DataFrame,
        split_by: Column | None = None,
        sort_by: Sequence[str] = (),
        file_format: str | None = None,
    ) -> DataFrame:
        """Save a new version of a report and return a DataFrame backed by the saved files.

        ``split_by`` partitions the output into one directory per value; sanitize free text with
        ``safe_folder_name``. All columns stay in the files. ``sort_by`` sorts rows within each file.
        """
        file_format = file_format or self._file_format
        partition_cols = [] if split_by is None else [_SHEET]

        def build_writer(df: DataFrame) -> DataFrameWriter:
            output_df = df.withColumn(_SHEET, split_by) if partition_cols else df
            sorted_df = (
                output_df.sortWithinPartitions(*partition_cols, *sort_by)
                if sort_by
                else output_df
            )
            return sorted_df.write.partitionBy(*partition_cols)

        with self.new_edition(
            name, file_format, schema=df.schema.jsonValue()
        ) as version_dir:
            build_writer(df).parquet(f"{version_dir.path}/{_LOSSLESS_FORMAT}")
            saved_df = self._read(version_dir, df.schema)
            if file_format != _LOSSLESS_FORMAT:
                options = CSV_WRITE_OPTIONS if file_format == "csv" else {}
                build_writer(saved_df).save(
                    f"{version_dir.path}/{file_format}", file_format, **options
                )
        return saved_df

    @contextmanager
    def new_edition(self, name: str, file_format: str, **metadata) -> Iterator[Folder]:
        """Yield a new version directory and commit it on success. Write data under ``<file_format>/``."""
        version_dir = self._edition(
            name, max(self._edition_numbers(name), default=0) + 1
        )
        yield version_dir
        version_dir.publish_text(
            _METADATA_FILE, json.dumps({"format": file_format, **metadata})
        )
        logger.info("Saved %s in %s/%s", name, version_dir.path, file_format)

    def current(self, name: str) -> tuple[Folder, dict]:
        """Return the directory and metadata of the report's latest committed version."""
        version_dir = self._current_edition(name)
        return version_dir, json.loads(version_dir.read_text(_METADATA_FILE))

    def read(self, name: str) -> DataFrame:
        version_dir, metadata = self.current(name)
        return self._read(version_dir, StructType.fromJson(metadata["schema"]))

    def location(self, name: str) -> str:
        """Return the path to the current version's files in the format requested at save time."""
        version_dir, metadata = self.current(name)
        return f"{version_dir.path}/{metadata['format']}"

    def _read(self, version_dir: Folder, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{version_dir.path}/{_LOSSLESS_FORMAT}")
            .select(schema.names)
        )

    def _current_edition(self, name: str) -> Folder:
        for version in sorted(self._edition_numbers(name), reverse=True):
            version_dir = self._edition(name, version)
            if (version_dir / _METADATA_FILE).exists():
                return version_dir
        raise FileNotFoundError(
            f"No report {name!r} has been saved in {self._root.path}"
        )

    def _edition_numbers(self, name: str) -> list[int]:
        matches = [
            re.fullmatch(r"edition-(\d+)", entry)
            for entry in (self._root / name).names()
        ]
        return [int(match[1]) for match in matches if match]

    def _edition(self, name: str, version: int) -> Folder:
        return self._root / f"{name}/edition-{version:06d}"
