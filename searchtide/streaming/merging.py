"""Merge-on-read state tables, updated by idempotent, order-independent appends.

A key may have several stored rows, which are deduplicated on read. Superseded rows are removed by
compaction, whose cost is proportional to the amount of data that has accumulated.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.sources.stored_table import Partition, StoredTable
from searchtide.workspace import materialize

# A partition becomes eligible for compaction once it has more folders than this.
MAX_FOLDERS_PER_PARTITION = 8

# Metadata columns of a derived table: the version that wrote the row, and a flag that is false for tombstones.
REVISION_COLUMNS = "revision int, is_live boolean"


@dataclass(frozen=True)
class DeduplicationRule:
    """Keeps one row per ``key``: the lowest by ``order``, or the highest if ``highest_wins`` is set."""

    key: Sequence[str]
    order: Sequence[str]
    highest_wins: bool = False

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by aggregation, which reduces a hot key to one row per task before the shuffle."""
        value_cols = [
            name for name in df.columns if name not in (*self.key, *self.order)
        ]
        best_row = (F.max if self.highest_wins else F.min)(
            F.struct(*self.order, *value_cols)
        )
        return (
            df.groupBy(*self.key)
            .agg(best_row.alias("best"))
            .select(*self.key, "best.*")
        )


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table that exposes one row per key. The key must determine the row's partition."""

    stored: StoredTable
    rule: DeduplicationRule

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        groups_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read deduplicated rows, optionally filtered by a semi-join on all columns of ``groups_df``."""
        df = self.stored.read(partitions)
        if groups_df is not None:
            df = df.join(groups_df, groups_df.columns, "left_semi")
        return (
            self.rule.winners(df).select(self.stored.schema.names)
            if self.stored.is_fragmented
            else df
        )

    def merge(self, df: DataFrame) -> set[Partition]:
        """Upsert ``df`` by appending one row per key, and return the affected partitions.

        Existing rows are read only if the append triggers compaction.
        """
        affected_partitions = self.stored.append(
            self.rule.winners(df.select(self.stored.schema.names))
        )
        if folders_to_compact := {
            name
            for partition in affected_partitions
            for name in self._piled_up(partition)
        }:
            self.stored.merge_folders(folders_to_compact, self.rule.winners)
        return affected_partitions

    def _piled_up(self, partition: Partition) -> list[str]:
        """Select the folders to compact if the partition exceeds the folder limit.

        Picks the oldest folder that is no larger than all newer folders combined, plus those newer
        folders. A row is rewritten only when its folder at least doubles in size, which keeps write
        amplification logarithmic.
        """
        folders = self.stored.folders(partition)
        if len(folders) <= MAX_FOLDERS_PER_PARTITION:
            return []
        sizes = [self.stored.size_of(name) for name in folders]
        return next(
            (
                folders[i:]
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            [],
        )


class DerivedTable:
    """An incrementally refreshed materialized view of ``transform`` over ``source``, with one row per ``key``.

    Both tables must use the same partitioning, and the schema of ``stored`` must end with
    ``REVISION_COLUMNS``.
    """

    def __init__(
        self,
        stored: StoredTable,
        key: Sequence[str],
        source: DeduplicatedTable,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self.stored = stored
        self._revisions = DeduplicatedTable(
            stored, DeduplicationRule(key, ["revision", "is_live"], highest_wins=True)
        )
        self._source = source
        self._derive = transform

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        groups_df: DataFrame | None = None,
    ) -> DataFrame:
        return (
            self._revisions.read(partitions, groups_df)
            .filter("is_live")
            .drop("revision", "is_live")
        )

    def refresh(
        self, partitions: Collection[Partition], changed_groups_df: DataFrame
    ) -> None:
        """Recompute the changed groups and append only the inserts, updates and tombstones.

        The columns of ``changed_groups_df`` form the grouping key; ``transform`` must process each
        group independently.
        """
        groups_df = (
            materialize(changed_groups_df.distinct()) if self.stored.exists else None
        )
        changes_df = self._derive(self._source.read(partitions, groups_df)).withColumn(
            "is_live", F.lit(True)
        )
        if self.stored.has_files:
            existing_df = self.read(partitions, groups_df)
            union_df = changes_df.unionByName(
                existing_df.withColumn("is_live", F.lit(False)),
                allowMissingColumns=True,
            )
            grouped = union_df.groupBy(existing_df.columns)
            comparison_df = grouped.agg(
                F.bool_or("is_live").alias("is_live"), F.count("*").alias("n_sides")
            )
            changes_df = comparison_df.filter("n_sides = 1")
        self._revisions.merge(
            changes_df.withColumn("revision", F.lit(self.stored.version + 1))
        )
