"""An incrementally maintained summary of the fact table by category, keyword and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from searchtide.functions.dates import month_start
from searchtide.functions.filters import all_not_null
from searchtide.sources.stored_table import StoredTable

MONTHLY_SUMMARY = (
    StructType()
    .add("trend_type", StringType())
    .add("keyword", StringType())
    .add("month", DateType())
    .add("n_rows", LongType())
    .add("total", LongType())
    .add("last_id", LongType())
)


class MonthlySummary(StoredTable):
    """Counts and totals of facts with a non-null date, up to the ``applied_id`` high-water mark.

    Assumes an append-only fact table. Rebuild the summary after any job that updates or deletes
    existing rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, MONTHLY_SUMMARY, "year", F.year("month"))

    @property
    def applied_id(self) -> int | None:
        return self.notes.get("applied_id")

    def apply_load(self, facts: DataFrame) -> None:
        """Merge facts with ids above ``applied_id``, rewriting only the affected year partitions."""
        new_facts = self._unapplied(facts)
        last_id, years = new_facts.agg(
            F.max("id"), F.collect_set(F.year("date"))
        ).first()
        if last_id is None:
            return
        increments = new_facts.filter(all_not_null("date")).select(
            "trend_type",
            "keyword",
            month_start().alias("month"),
            F.lit(1).alias("n_rows"),
            F.col("value").alias("total"),
            F.col("id").alias("last_id"),
        )
        merged = (
            self.read(years)
            .unionByName(increments)
            .groupBy("trend_type", "keyword", "month")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("total").alias("total"),
                F.max("last_id").alias("last_id"),
            )
        )
        self.rewrite(years, merged, applied_id=last_id)

    def catch_up(self, facts: DataFrame, steps: int = 1) -> None:
        """Apply pending facts in ``steps`` batches of similar size, so a failure loses at most one batch."""
        if steps > 1:
            quantiles = [step / steps for step in range(1, steps)]
            cutoffs = (
                self._unapplied(facts)
                .agg(F.percentile_approx("id", quantiles, 100 * steps))
                .first()[0]
            )
            for cutoff in cutoffs or []:
                self.apply_load(facts.filter(F.col("id") <= cutoff))
        self.apply_load(facts)

    def _unapplied(self, facts: DataFrame) -> DataFrame:
        return (
            facts
            if self.applied_id is None
            else facts.filter(F.col("id") > self.applied_id)
        )
