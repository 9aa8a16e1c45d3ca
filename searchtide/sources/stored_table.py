"""A versioned Parquet table with atomic commits.

Spark's append and overwrite modes expose partial writes when a job is interrupted. Here, each change
is written to a new folder and committed by a numbered manifest that lists the table's folders::

    <root>/data/00000002-<random>/year=2020/part-*.parquet
    <root>/_versions/00000002.json

A change has no effect until its manifest exists. Only one writer is supported at a time; a commit
fails if another job has committed first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchtide.sources.folders import Folder

Partition = int | None

# By default, a file stream skips files more than a week older than the newest file it has seen.
STREAM_ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = "unsplit"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has modified the table since this job opened it."""


class StoredTable:
    """A snapshot of the table when it was opened, plus the commits made through this instance.

    ``partition_expr`` is a low-cardinality integer expression, such as a year or a month. It is
    derived from the rows and is not part of the schema. With ``rebalance``, rows are shuffled before
    each write so that each partition gets a small number of evenly sized files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_name: str,
        partition_expr: Column,
        rebalance: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, root)
        self._versions = self._root / "_versions"
        self._partition_name = partition_name
        self._partition = partition_expr
        self._rebalance = rebalance
        self._own_writes: dict[str, set[str]] = {}
        self._previous_folders: set[str] = set()

        self.version = self._latest_version()
        manifest = self._describe(self.version)
        self.notes: dict = manifest["notes"]
        self._folders: dict[str, Partition | str] = manifest["folders"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def has_files(self) -> bool:
        return bool(self._folders)

    def create_if_absent(self, start_from: str | None = None) -> None:
        """Create the table if it does not exist.

        With ``start_from``, the table starts as a shallow, copy-on-write clone of those Parquet
        files: they are read in place and never modified.
        """
        if not self.exists:
            initial_folders = (
                {Folder(self.spark, start_from).full_path: _UNPARTITIONED}
                if start_from
                else {}
            )
            self._publish(initial_folders, {})

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Pruned partitions' folders are never listed."""
        if partitions is None:
            return self._scan(self._folders)
        df = self._scan_for(partitions)
        return (
            df.filter(self._lies_in(partitions))
            if self._folders_of({_UNPARTITIONED})
            else df
        )

    def written_since(self, version: int, until: int | None = None) -> DataFrame:
        """Read the files added after ``version``. For appends, these contain only the new rows.

        ``until`` is the inclusive end version, which may be newer than this instance's snapshot.
        """
        return self._scan(self._folders_since(version, until))

    def commits(self, commits_per_batch: int) -> DataFrame:
        """Return a stream with the ``version`` of every past and future commit."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=commits_per_batch, **STREAM_ALL_FILES_OPTIONS
        )
        manifests_df = reader.text(self._versions.path, wholetext=True)
        return manifests_df.select(
            F.substring_index("_metadata.file_name", ".", 1)
            .cast("int")
            .alias("version")
        )

    def partitions_written_since(self, version: int) -> set[Partition] | None:
        """Return the partitions written after ``version``, or None if any added files are unpartitioned."""
        partitions = set(self._folders_since(version).values())
        return None if _UNPARTITIONED in partitions else partitions

    def only_grew_since(self, version: int) -> bool:
        """Return whether every file in ``version`` is still part of the table."""
        return self._describe(version)["folders"].keys() <= self._folders.keys()

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def folders(self, partition: Partition) -> list[str]:
        """Return a partition's folders, oldest first."""
        return sorted(self._folders_of({partition}))

    def size_of(self, folder: str) -> int:
        return (self._root / folder).size()

    @property
    def is_fragmented(self) -> bool:
        """Whether any partition spans more than one folder."""
        return len(set(self._folders.values())) < len(self._folders)

    def record(self, **notes) -> None:
        """Record ``notes`` in a metadata-only commit."""
        self._publish(self._folders, {**self.notes, **notes})

    def merge_folders(
        self, folder_names: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the given folders, applying ``transform`` to their combined rows."""
        retained_folders = {
            name: key for name, key in self._folders.items() if name not in folder_names
        }
        df = self._scan({name: self._folders[name] for name in folder_names})
        self._commit(retained_folders, transform(df), self._lasting_notes())

    def spread_for_writing(self, df: DataFrame) -> DataFrame:
        """Hook to repartition a file scan for a write that sorts within each task. No-op by default."""
        return df

    def append(self, df: DataFrame, **notes) -> set[Partition]:
        return self.rewrite((), df, **notes)

    def replace(self, df: DataFrame, **notes) -> set[Partition]:
        """Overwrite the table with a corrected version of its data, preserving existing notes."""
        return self._commit({}, df, {**self._lasting_notes(), **notes})

    def start_over(self, df: DataFrame) -> set[Partition]:
        """Overwrite the table with unrelated data and clear the notes, resetting job progress."""
        return self._commit({}, df, {})

    def rewrite(
        self, partitions: Collection[Partition], df: DataFrame, **notes
    ) -> set[Partition]:
        """Atomically drop ``partitions`` and append ``df``. Return the partitions written.

        ``notes`` are small JSON metadata values stored with the commit and carried into later ones.
        Jobs record their progress there so that it is always consistent with the data.
        """
        dropped_partitions = set(partitions)
        unpartitioned_folders = self._folders_of({_UNPARTITIONED})
        if dropped_partitions and unpartitioned_folders:
            retained_df = self.spread_for_writing(
                self._scan(unpartitioned_folders).filter(~self._lies_in(partitions))
            )
            df = retained_df.unionByName(df.select(self.schema.names))
            dropped_partitions.add(_UNPARTITIONED)
        retained_folders = {
            name: key
            for name, key in self._folders.items()
            if key not in dropped_partitions
        }
        return self._commit(retained_folders, df, {**self._lasting_notes(), **notes})

    def discard_own_superseded(self) -> None:
        """Delete folders written by this instance that neither of the last two versions references."""
        referenced_folders = {*self._folders, *self._previous_folders}
        for write_folder, partition_folders in list(self._own_writes.items()):
            for folder in partition_folders - referenced_folders:
                (self._root / folder).remove()
            partition_folders &= referenced_folders
            if not partition_folders:
                (self._root / write_folder).remove()
                del self._own_writes[write_folder]

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference, for cleanup by a retention policy."""
        active_writes = {name.rpartition("/")[0] for name in self._folders}
        unused = []
        for folder in (f"data/{name}" for name in (self._root / "data").names()):
            unused += (
                self._parts_of(folder).keys() - self._folders
                if folder in active_writes
                else [folder]
            )
        return [f"{self._root.path}/{name}" for name in sorted(unused)]

    def _lasting_notes(self) -> dict:
        """Return the notes to carry into the next commit."""
        return self.notes

    def _commit(
        self, retained_folders: Mapping, df: DataFrame, notes: dict
    ) -> set[Partition]:
        new_folders = self._write(df)
        self._publish({**retained_folders, **new_folders}, notes)
        return set(new_folders.values())

    def _write(self, df: DataFrame) -> dict[str, Partition]:
        write_folder = f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        output_df = typed_df.withColumn(self._partition_name, self._partition)
        if self._rebalance:
            output_df = output_df.hint("rebalance", self._partition_name)
        output_df.write.partitionBy(self._partition_name).parquet(
            f"{self._root.path}/{write_folder}"
        )
        partition_folders = self._parts_of(write_folder)
        self._own_writes[write_folder] = set(partition_folders)
        return partition_folders

    def _parts_of(self, write_folder: str) -> dict[str, Partition]:
        """Map each partition folder under ``write_folder`` to its partition value."""
        partition_folders = {}
        for entry in (self._root / write_folder).names():
            column, _, value = entry.partition("=")
            if column == self._partition_name:
                partition_folders[f"{write_folder}/{entry}"] = (
                    None if value == _NULL_PARTITION else int(value)
                )
        return partition_folders

    def _publish(self, folders: dict, notes: dict) -> None:
        manifest_json = json.dumps({"folders": folders, "notes": notes}, indent=1)
        try:
            self._versions.publish_text(_version_file(self.version + 1), manifest_json)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"Another job changed {self._root.path}"
            ) from error
        self._previous_folders = set(self._folders)
        self._folders, self.notes = folders, notes
        self.version += 1

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if (self._versions / _version_file(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _describe(self, version: int) -> dict:
        if version == 0:
            return {"folders": {}, "notes": {}}
        return json.loads(self._versions.read_text(_version_file(version)))

    def _folders_since(
        self, version: int, until: int | None = None
    ) -> dict[str, Partition | str]:
        start_folders = self._describe(version)["folders"]
        end_folders = (
            self._folders if until is None else self._describe(until)["folders"]
        )
        return {
            name: key for name, key in end_folders.items() if name not in start_folders
        }

    def _folders_of(
        self, partitions: Collection[Partition | str]
    ) -> dict[str, Partition | str]:
        return {name: key for name, key in self._folders.items() if key in partitions}

    def _scan_for(self, partitions: Collection[Partition]) -> DataFrame:
        """Scan every folder that may contain rows from ``partitions``, without filtering the rows."""
        return self._scan(self._folders_of({*partitions, _UNPARTITIONED}))

    def _scan(self, folders: Mapping[str, Partition | str]) -> DataFrame:
        if not folders:
            null_exprs = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(null_exprs).limit(0)
        paths = [
            name if key == _UNPARTITIONED else f"{self._root.path}/{name}"
            for name, key in folders.items()
        ]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def _lies_in(self, partitions: Collection[Partition]) -> Column:
        in_partitions = self._partition.isin(
            [key for key in partitions if key is not None]
        )
        return F.when(self._partition.isNull(), None in partitions).otherwise(
            in_partitions
        )


def _version_file(version: int) -> str:
    return f"{version:08d}.json"
