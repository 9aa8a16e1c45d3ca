"""Tests for the JDBC fact table, using Spark's embedded database."""

import pytest

from searchtide.functions.dates import in_years
from searchtide.sources.database import FactDatabase
from searchtide.sources.inputs import Inputs
from tests.support import assert_rows, collect_multiset, make_facts, get_executed_plan

OLD_ROWS = [
    ("same", None, None, None),
    ("phim", "2020-01-05", 1, "Film"),
    ("tết", None, 2, "News"),
    ("x", None, 3, ""),
]
NEW_ROWS = [
    OLD_ROWS[0],
    ("phim ", "2020-01-05", 1, "Film"),
    ("tết", "2020-01-05", None, None),
    OLD_ROWS[3],
    ("y", None, 4, None),
]


@pytest.fixture
def database(spark):
    return FactDatabase.in_process(spark)


@pytest.fixture
def facts(spark, awkward_dir):
    return Inputs(spark, awkward_dir).facts()


def test_empty_table_is_readable(database):
    for _ in range(2):
        database.create_if_absent()
    assert database.read().count() == 0


def test_insert_missing_is_idempotent(database, facts):
    database.insert_missing(facts.filter("id < 0"))
    database.insert_missing(facts.repartition(3))
    database.insert_missing(facts)
    assert collect_multiset(database.read()) == collect_multiset(facts)


def test_task_retry_after_commit_does_not_duplicate_rows(database, facts, monkeypatch):
    original_insert = FactDatabase._insert
    retry_flags = iter([True])

    def insert_with_simulated_retry(self, df):
        if next(retry_flags, False):
            original_insert(self, df.filter("id < 0"))
        original_insert(self, df)

    monkeypatch.setattr(FactDatabase, "_insert", insert_with_simulated_retry)
    database.insert_missing(facts)
    assert collect_multiset(database.read()) == collect_multiset(facts)


def test_insert_rejects_existing_id_with_conflicting_values(spark, database):
    database.insert_missing(make_facts(spark, OLD_ROWS))
    with pytest.raises(ValueError, match="other content"):
        database.insert_missing(make_facts(spark, NEW_ROWS))
    assert collect_multiset(database.read()) == collect_multiset(
        make_facts(spark, OLD_ROWS)
    )


@pytest.mark.parametrize("change", [FactDatabase.replace, FactDatabase.sync])
def test_write_rolls_back_when_last_statement_fails(
    spark, database, monkeypatch, change
):
    old_df = make_facts(spark, OLD_ROWS)
    new_df = make_facts(spark, NEW_ROWS, first_id=2)
    change(database, old_df)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        patch.setattr(FactDatabase, "_insert_sql", lambda *_: "no statement")
        change(database, new_df)
    assert collect_multiset(database.read()) == collect_multiset(old_df)
    change(database, new_df)
    assert collect_multiset(database.read()) == collect_multiset(new_df)
    assert (
        spark.read.jdbc(database.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'").count()
        == 1
    )


def test_sync_modifies_only_changed_rows(spark, database):
    database.insert_missing(make_facts(spark, OLD_ROWS))
    source_df = make_facts(spark, NEW_ROWS).filter("id <> 4")
    changes_df = database.sync(source_df).select("action", "old.id", "new.id")
    expected = [
        ("update", 2, 2),
        ("update", 3, 3),
        ("delete", 4, None),
        ("insert", None, 5),
    ]
    assert_rows(changes_df.toDF("action", "old", "new"), expected)
    assert (
        collect_multiset(database.read()) == collect_multiset(source_df)
        and database.sync(source_df).isEmpty()
    )


def test_reads_are_partitioned_and_push_down_predicates(database, facts):
    database.insert_missing(facts)
    plan = get_executed_plan(database.read().filter(in_years([2020])))
    assert (
        f"numPartitions={database.max_readers}" in plan
        and "*GreaterThanOrEqual(date,2020-01-01)" in plan
    )


def test_connection_settings_come_from_session_and_are_omitted_from_repr(
    spark, settings
):
    with pytest.raises(ValueError, match="spark.searchtide.jdbc.url"):
        FactDatabase.from_settings(spark)
    # The JDBC URL and password are dummy test values.
    settings(
        {
            "spark.searchtide.jdbc.url": "jdbc:made-up",
            "spark.searchtide.jdbc.password": "made-up",
        }
    )
    database = FactDatabase.from_settings(spark)
    assert (database.url, database.properties) == (
        "jdbc:made-up",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
