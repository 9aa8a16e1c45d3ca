"""Streaming jobs that consume the poller's feed. Most tables are partitioned by observation month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.functions.dates import (
    MONTH_NUMBERS,
    month_partition_key,
    month_start,
    utc_day,
)
from searchtide.functions.filters import all_not_null
from searchtide.operators.dedup import has_full_key
from searchtide.operators.feed import (
    ARRIVAL,
    OBSERVATION_KEY,
    complete_events,
    interest_bursts,
    pair_settlements,
    settled_events,
)
from searchtide.operators.leaderboards import yearly_top_keywords_with_peak_month
from searchtide.operators.totals import monthly_totals
from searchtide.schemas import FACT_KEY, FEED
from searchtide.streaming.base import StreamJob
from searchtide.streaming.merging import (
    REVISION_COLUMNS,
    DerivedTable,
    DeduplicationRule,
    DeduplicatedTable,
)

_EVENT_COLUMNS = "event_id bigint, arrived_at timestamp, keyword string, trend_type string, value int"


def _observed_month() -> Column:
    return month_partition_key(utc_day("ts"))


class FirstArrivals(StreamJob):
    """Maintains a fact table of the first event to arrive for each observation, partial or settled.

    Events with a null timestamp or category are never treated as duplicates, so all are retained.
    """

    source_schema = FEED

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        facts = self._open_table(
            "facts",
            f"{_EVENT_COLUMNS}, date date, own_group bigint",
            month_partition_key("date"),
        )
        self.facts = DeduplicatedTable(
            facts, DeduplicationRule([*FACT_KEY, "own_group"], ARRIVAL)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        events_df = batch_df.withColumn("date", utc_day("ts"))
        self.facts.merge(
            events_df.withColumn(
                "own_group", F.when(~has_full_key(), F.col("event_id"))
            )
        )

    def result(self) -> DataFrame:
        return self.facts.read().select(
            "event_id", "keyword", "date", "value", "trend_type"
        )


class LatestValues(StreamJob):
    """Tracks each observation's current value, preferring settled over partial, then the latest arrival."""

    source_schema = FEED

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.values = DeduplicatedTable(
            self._open_table(
                "values",
                f"{_EVENT_COLUMNS}, ts timestamp, is_settled boolean",
                _observed_month(),
            ),
            DeduplicationRule(
                OBSERVATION_KEY, ["is_settled", *ARRIVAL], highest_wins=True
            ),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        is_settled = F.col("is_partial").eqNullSafe(False)
        self.values.merge(
            complete_events(batch_df).withColumn("is_settled", is_settled)
        )

    def result(self) -> DataFrame:
        return self.values.read().select(
            *OBSERVATION_KEY, "event_id", "value", "is_settled"
        )


class SettledMonthlyTotals(StreamJob):
    """Sums settled values by category, keyword and month. Corrections replace earlier values."""

    source_schema = FEED

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        values = self._open_table(
            "values", f"{_EVENT_COLUMNS}, ts timestamp", _observed_month()
        )
        totals = self._open_table(
            "totals",
            "trend_type string, keyword string, month date, "
            f"n_points bigint, total bigint, {REVISION_COLUMNS}",
            month_partition_key("month"),
        )
        self.values = DeduplicatedTable(
            values, DeduplicationRule(OBSERVATION_KEY, ARRIVAL, highest_wins=True)
        )
        self.totals = DerivedTable(
            totals, ["trend_type", "keyword", "month"], self.values, self._add_up
        )

    def absorb(self, batch_df: DataFrame) -> None:
        settled_df = settled_events(batch_df)
        self.totals.refresh(
            self.values.merge(settled_df), settled_df.select("trend_type", "keyword")
        )

    @staticmethod
    def _add_up(values_df: DataFrame) -> DataFrame:
        monthly_groups = values_df.groupBy(
            "trend_type", "keyword", month_start(utc_day("ts")).alias("month")
        )
        return monthly_groups.agg(
            F.count("*").alias("n_points"), F.sum("value").alias("total")
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class LiveLeaderboard(StreamJob):
    """Tracks each year's top keywords and their peak months, using each observation's first arrival."""

    source_schema = FEED

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        super().__init__(spark, root)
        self.k = k
        facts = self._open_table(
            "facts", f"{_EVENT_COLUMNS}, date date", month_partition_key("date")
        )
        totals = self._open_table(
            "totals",
            f"keyword string, month date, total bigint, {REVISION_COLUMNS}",
            month_partition_key("month"),
        )
        self.facts = DeduplicatedTable(facts, DeduplicationRule(FACT_KEY, ARRIVAL))
        self.totals = DerivedTable(
            totals,
            ["keyword", "month"],
            self.facts,
            lambda df: monthly_totals(df, "keyword"),
        )
        self.leaders = self._open_table(
            "leaders",
            "year int, rank bigint, keyword string, total bigint, peak_month date",
            F.col("year"),
            rebalance=False,
        )

    def absorb(self, batch_df: DataFrame) -> None:
        events_df = complete_events(batch_df).withColumn("date", utc_day("ts"))
        affected_months = self.facts.merge(events_df)
        self.totals.refresh(affected_months, events_df.select("keyword"))

        years = sorted({month_key // 100 for month_key in affected_months})
        totals_df = self.totals.read(
            [year * 100 + month for year in years for month in MONTH_NUMBERS]
        )
        monthly_facts_df = totals_df.withColumnsRenamed(
            {"month": "date", "total": "value"}
        )
        self.leaders.rewrite(
            years, yearly_top_keywords_with_peak_month(monthly_facts_df, years, self.k)
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class InterestBursts(StreamJob):
    """Detects bursts: continuous periods in which a keyword stays at or above ``threshold``.

    A late event can merge two bursts spanning any time range, so these tables are hash-partitioned
    by keyword.
    """

    source_schema = FEED
    N_BUCKETS = 16

    def __init__(
        self, spark: SparkSession, root: str, threshold: int = 50, max_gap_days: int = 7
    ):
        super().__init__(spark, root)
        self.threshold = threshold
        bucket = F.pmod(F.hash("keyword"), F.lit(self.N_BUCKETS))
        points = self._open_table(
            "points", "keyword string, ts timestamp, value int", bucket
        )
        bursts_ddl = "keyword string, first_ts timestamp, last_ts timestamp, n_points bigint, peak_value int"
        bursts = self._open_table("bursts", f"{bursts_ddl}, {REVISION_COLUMNS}", bucket)
        find_bursts = partial(interest_bursts, max_gap_days=max_gap_days)
        self.points = DeduplicatedTable(
            points, DeduplicationRule(["keyword", "ts"], ["value"], highest_wins=True)
        )
        self.bursts = DerivedTable(
            bursts, ["keyword", "first_ts"], self.points, find_bursts
        )

    def absorb(self, batch_df: DataFrame) -> None:
        high_interest_df = batch_df.filter(
            all_not_null("ts") & (F.col("value") >= self.threshold)
        )
        self.bursts.refresh(
            self.points.merge(high_interest_df), high_interest_df.select("keyword")
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


class PartialSettlements(StreamJob):
    """Pairs each partial value with the settled value that follows within ``max_wait_days``.

    The settled columns are null until a match arrives.
    """

    source_schema = FEED

    def __init__(self, spark: SparkSession, root: str, max_wait_days: int = 14):
        super().__init__(spark, root)
        events = self._open_table(
            "events",
            f"{_EVENT_COLUMNS}, ts timestamp, is_partial boolean",
            _observed_month(),
        )
        pairs = self._open_table(
            "pairs",
            "event_id bigint, keyword string, ts timestamp, partial_value int, "
            f"settled_id bigint, settled_value int, {REVISION_COLUMNS}",
            _observed_month(),
        )
        find_pairs = partial(pair_settlements, max_wait_days=max_wait_days)
        self.events = DeduplicatedTable(
            events, DeduplicationRule(["event_id"], ["arrived_at"])
        )
        self.pairs = DerivedTable(pairs, ["event_id"], self.events, find_pairs)

    def absorb(self, batch_df: DataFrame) -> None:
        valid_df = complete_events(batch_df).filter(all_not_null("is_partial"))
        self.pairs.refresh(
            self.events.merge(valid_df), valid_df.select("keyword", "ts")
        )

    def result(self) -> DataFrame:
        return self.pairs.read().drop("ts")
