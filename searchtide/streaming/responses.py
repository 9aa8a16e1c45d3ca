"""Streaming jobs that process the trend service's responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.functions.dates import month_partition_key, utc_day, utc_hour
from searchtide.functions.tasks import repartition_by_keys, repartition_by_quarter
from searchtide.operators.catalog import (
    get_non_blank_cells,
    get_valid_keyword_categories,
)
from searchtide.operators.responses import (
    filter_successful_responses,
    explode_valid_points,
    filter_single_keyword_responses,
    has_points,
    is_ok,
    estimate_partitions_for_points,
)
from searchtide.schemas import FACT_KEY, RESPONSES, STATUS_THROTTLED
from searchtide.search import DEFAULT_OPTIONS, SearchOptions
from searchtide.sources.sheet import KeywordSheet
from searchtide.streaming.base import StreamJob
from searchtide.streaming.merging import (
    REVISION_COLUMNS,
    DerivedTable,
    DeduplicationRule,
    DeduplicatedTable,
)
from searchtide.workspace import materialize

OUTCOMES = ("answered", "empty", "throttled", "failed")

_FETCH_ORDER = ("fetched_at", "response_id", "index")


class ResponseFacts(StreamJob):
    """Builds facts from single-keyword responses of any date range, for each of the keyword's categories.

    Each observation keeps its earliest fetched value, even if responses arrive out of order.
    """

    source_schema = RESPONSES

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sheet: KeywordSheet,
        options: SearchOptions = DEFAULT_OPTIONS,
    ):
        super().__init__(spark, root)
        self.options = options
        self.listings = materialize(
            get_valid_keyword_categories(get_non_blank_cells(sheet))
        )
        facts = self._open_table(
            "facts",
            "keyword string, date date, trend_type string, value int, "
            "fetched_at timestamp, response_id bigint, index int",
            F.year("date"),
            rebalance=False,
        )
        self.facts = DeduplicatedTable(facts, DeduplicationRule(FACT_KEY, _FETCH_ORDER))

    def absorb(self, batch_df: DataFrame) -> None:
        responses_df = filter_single_keyword_responses(
            filter_successful_responses(batch_df, None, self.options)
        )
        num_partitions = estimate_partitions_for_points(responses_df)
        points_df = explode_valid_points(responses_df).select(
            "keyword", "date", "value", *_FETCH_ORDER
        )
        # All of a keyword's categories keep the same point, so deduplicate before exploding by category.
        dedup_rule = DeduplicationRule(["keyword", "quarter", "date"], _FETCH_ORDER)
        deduped_df = dedup_rule.winners(
            repartition_by_quarter(points_df, num_partitions, "keyword")
        ).drop("quarter")
        joined_df = repartition_by_keys(deduped_df, num_partitions, "keyword").join(
            repartition_by_keys(self.listings, num_partitions, "keyword"), "keyword"
        )
        self.facts.merge(joined_df.withColumn("trend_type", F.explode("trend_types")))

    def result(self) -> DataFrame:
        return self.facts.read().select(*FACT_KEY, "value", "response_id")


class FetchHealth(StreamJob):
    """Maintains hourly counts of answered, empty, throttled and failed requests."""

    source_schema = RESPONSES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        month_key = month_partition_key(utc_day("hour_start"))
        counts_ddl = ", ".join(
            f"n_{outcome} bigint" for outcome in ("responses", *OUTCOMES)
        )
        attempts = self._open_table(
            "attempts",
            "response_id bigint, hour_start timestamp, outcome string",
            month_key,
        )
        hourly_counts = self._open_table(
            "hours",
            f"hour_start timestamp, {counts_ddl}, {REVISION_COLUMNS}",
            month_key,
        )
        self.attempts = DeduplicatedTable(
            attempts, DeduplicationRule(["response_id"], ["hour_start"])
        )
        self.hours = DerivedTable(
            hourly_counts, ["hour_start"], self.attempts, self._count
        )

    def absorb(self, batch_df: DataFrame) -> None:
        outcome = (
            F.when(is_ok() & has_points(), "answered")
            .when(is_ok(), "empty")
            .when(F.col("status") == STATUS_THROTTLED, "throttled")
            .otherwise("failed")
        )
        attempts_df = batch_df.withColumns(
            {"hour_start": utc_hour("fetched_at"), "outcome": outcome}
        )
        self.hours.refresh(
            self.attempts.merge(attempts_df), attempts_df.select("hour_start")
        )

    @staticmethod
    def _count(attempts_df: DataFrame) -> DataFrame:
        count_exprs = [
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ]
        return attempts_df.groupBy("hour_start").agg(
            F.count("*").alias("n_responses"), *count_exprs
        )

    def result(self) -> DataFrame:
        return self.hours.read()
