"""The stored fact table, partitioned by calendar year."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchtide.functions.tasks import repartition_by_id_block, estimate_num_partitions
from searchtide.functions.text import has_overlong_text
from searchtide.schemas import FACTS, MAX_TEXT_LENGTH
from searchtide.sources.stored_table import Partition, StoredTable


class FactTable(StoredTable):
    """Fact table partitioned by year. Rows with a null date go to the null partition."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType = FACTS):
        super().__init__(spark, root, schema, "year", F.year("date"))

    def years_to_deduplicate(self) -> set[int] | None:
        """Return the years that may contain duplicates, or None if imported files may contain them.

        A commit with the metadata ``deduplicated=True`` declares the table free of duplicates. Duplicates
        share a date and therefore a partition, so only years written since that commit need checking.
        """
        modified_years = self.partitions_written_since(
            self.notes.get("deduplicated_version", 0)
        )
        return None if modified_years is None else modified_years - {None}

    @property
    def is_deduplicated(self) -> bool:
        """Whether the table is known to have no duplicate observations."""
        return self.years_to_deduplicate() == set()

    def highest_id(self) -> int:
        """Return the ID high-water mark for new rows, or 0 for an empty table.

        The result is cached in the next commit's metadata. As long as writes are append-only,
        later calls scan only the files added since.
        """
        version, max_id = self.notes.get("highest_id", (0, None))
        if not self.only_grew_since(version):
            version, max_id = 0, None
        if self.has_files:
            max_id = (
                self.written_since(version)
                .agg(F.greatest(F.max("id"), F.lit(max_id)))
                .first()[0]
            )
        self.notes["highest_id"] = (self.version, max_id)
        return max_id or 0

    def read_span_of(
        self, df: DataFrame, excluded_years: Collection[int] = ()
    ) -> DataFrame:
        """Read the stored facts within the ``date`` range of ``df``, since only those can match."""
        if not self.has_files:
            return self.read()
        date_bounds = [F.min("date"), F.max("date")]
        *epoch_days, first_year, last_year = df.agg(
            *map(F.unix_date, date_bounds), *map(F.year, date_bounds)
        ).first()
        if first_year is None:
            return self.read([])
        in_range = F.col("date").between(
            *[F.date_from_unix_date(F.lit(day)) for day in epoch_days]
        )
        return self._scan_for(
            set(range(first_year, last_year + 1)) - set(excluded_years)
        ).filter(in_range)

    def spread_for_writing(self, df: DataFrame) -> DataFrame:
        return repartition_by_id_block(df, estimate_num_partitions(df)).select(
            self.schema.names
        )

    def _lasting_notes(self) -> dict:
        return {**self.notes, "deduplicated": False}

    def _commit(
        self, retained_partitions: Mapping, df: DataFrame, metadata: dict
    ) -> set[Partition]:
        if metadata.get("deduplicated"):
            metadata = {**metadata, "deduplicated_version": self.version + 1}
        return super()._commit(retained_partitions, _enforce_constraints(df), metadata)


def _enforce_constraints(facts: DataFrame) -> DataFrame:
    """Add null and length checks that abort the write on a violation, leaving the table unchanged."""
    length_error = f"A keyword or category exceeds {MAX_TEXT_LENGTH} characters"
    validated_keyword = (
        F.when(F.col("keyword").isNull(), F.raise_error("A fact has no keyword"))
        .when(has_overlong_text(), F.raise_error(length_error))
        .otherwise(F.col("keyword"))
    )
    return facts.withColumn("keyword", validated_keyword)
