"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from searchtide import schemas
from searchtide.sources.sheet import KeywordSheet

# Make small inputs execute like large ones: across multiple tasks, with shuffle joins.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def parse_utc_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_facts(
    spark: SparkSession, rows: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    """Build facts with sequential IDs from ``(keyword, date, value, trend_type)``; dates may be ISO strings."""
    fact_rows = [
        (
            fact_id,
            keyword,
            day(fact_date) if isinstance(fact_date, str) else fact_date,
            value,
            category,
        )
        for fact_id, (keyword, fact_date, value, category) in enumerate(
            rows, start=first_id
        )
    ]
    return make_df(spark, schemas.FACTS, fact_rows)


def make_sheet(
    spark: SparkSession, headers: list[str], rows: list[tuple]
) -> KeywordSheet:
    headers_by_column = {
        f"c{i:02d}": header for i, header in enumerate(headers, start=1)
    }
    indexed_rows = [(position, *row) for position, row in enumerate(rows)]
    return KeywordSheet(
        make_df(spark, schemas.sheet_schema(headers_by_column), indexed_rows),
        headers_by_column,
    )


def make_responses(
    spark: SparkSession, responses: Iterable[tuple[list, str, dict]]
) -> DataFrame:
    """Build successful responses from ``(keywords, timeframe, {day: scores})``, given oldest first."""
    rows = []
    for response_id, (keywords, timeframe, points) in enumerate(responses, start=1):
        timeline = [
            (parse_utc_timestamp(timestamp), scores, False)
            for timestamp, scores in points.items()
        ]
        rows.append(
            (
                response_id,
                parse_utc_timestamp("2021-07-01"),
                keywords,
                timeframe,
                "VN",
                0,
                "",
                "ok",
                timeline,
            )
        )
    return make_df(spark, schemas.RESPONSES, rows)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert rows match in any order, with a relative or absolute tolerance of 1e-9 for floats."""

    def sort_key(row: tuple) -> str:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(
            [
                value.isoformat() if isinstance(value, datetime) else value
                for value in non_floats
            ]
        )

    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert list(map(sort_key, actual_rows)) == list(map(sort_key, expected_rows))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert column names, types and rows match the DuckDB result of ``sql``. Return the row count."""
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, collect_tuples(expected))
    return expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
