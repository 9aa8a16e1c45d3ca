from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from searchtide import workspace
from searchtide.schemas import FACTS
from searchtide.sources.stored_table import ConcurrentModificationError
from tests.support import collect_multiset, make_facts, collect_tuples

ROWS = [
    ("old", "2019-12-31", 1, "Film"),
    ("new", "2020-01-01", 2, None),
    ("undated", None, None, "Film"),
]


def keywords(df):
    return sorted(row.keyword for row in df.collect())


def test_new_table_is_empty_with_full_schema(open_table):
    open_table().create_if_absent()
    table = open_table()
    assert table.exists and table.highest_id() == 0
    assert table.read().schema.simpleString() == FACTS.simpleString()
    assert collect_tuples(table.read()) == []


def test_create_if_absent_is_noop_for_existing_table(spark, open_table):
    open_table().append(make_facts(spark, ROWS))
    open_table().create_if_absent()
    assert open_table().version == 1
    assert collect_multiset(open_table().read()) == collect_multiset(
        make_facts(spark, ROWS)
    )


def test_read_prunes_partitions_by_year(spark, open_table):
    open_table().append(make_facts(spark, ROWS))
    year_df = open_table().read([2020])
    assert keywords(year_df) == ["new"]
    assert all("/year=2020/" in file for file in year_df.inputFiles())
    assert keywords(open_table().read([None])) == ["undated"]


def test_rewrite_preserves_files_in_other_partitions(spark, open_table):
    table = open_table()
    table.append(make_facts(spark, ROWS))
    other_partition_files = sorted(table.read([2019, None]).inputFiles())
    table.rewrite(
        [2020], make_facts(spark, [("newer", "2020-06-01", 3, "Film")], first_id=9)
    )
    assert sorted(table.read([2019, None]).inputFiles()) == other_partition_files
    assert keywords(open_table().read()) == ["newer", "old", "undated"]


def test_writes_to_cloned_table_do_not_modify_source(spark, open_table, tmp_path):
    source_path = str(tmp_path / "source")
    make_facts(spark, ROWS).write.parquet(source_path)
    table = open_table()
    table.create_if_absent(start_from=source_path)
    assert keywords(table.read([2019, None])) == ["old", "undated"]

    table.rewrite([2020], make_facts(spark, []))
    table.append(make_facts(spark, []))
    table.discard_own_superseded()
    assert keywords(open_table().read()) == ["old", "undated"]
    assert keywords(spark.read.parquet(source_path)) == ["new", "old", "undated"]


@pytest.mark.parametrize(
    ("column", "value"),
    [("keyword", None), ("keyword", "x" * 256), ("trend_type", "x" * 256)],
    ids=["no keyword", "long keyword", "long category"],
)
def test_invalid_row_aborts_entire_write(spark, open_table, column, value):
    open_table().append(make_facts(spark, ROWS))
    batch_df = make_facts(spark, ROWS, first_id=10).repartition(3)
    invalid_df = batch_df.withColumn(
        column, F.when(F.col("id") == 12, value).otherwise(F.col(column))
    )
    with pytest.raises(Exception, match="exceeds 255" if value else "has no keyword"):
        open_table().replace(invalid_df)
    assert collect_multiset(open_table().read()) == collect_multiset(
        make_facts(spark, ROWS)
    )


def test_highest_id_reflects_appends_and_deletes(spark, open_table):
    def rewrite_and_get_highest_id(partitions, rows, first_id):
        table = open_table()
        table.highest_id()
        table.rewrite(partitions, make_facts(spark, rows, first_id))
        return open_table().highest_id()

    assert rewrite_and_get_highest_id([], ROWS[:1], first_id=-9) == -9
    assert rewrite_and_get_highest_id([], ROWS[1:2], first_id=2**62) == 2**62
    assert rewrite_and_get_highest_id([], ROWS[2:], first_id=5) == 2**62
    assert rewrite_and_get_highest_id([2020], [], first_id=0) == 5


def test_stale_writer_raises_concurrent_modification_error(spark, open_table):
    stale_writer = open_table()
    first_writer = open_table()
    first_writer.append(make_facts(spark, ROWS[:1]))
    with pytest.raises(ConcurrentModificationError):
        stale_writer.append(make_facts(spark, ROWS[1:]))
    assert keywords(open_table().read()) == ["old"]
    assert len(open_table().unused_folders()) == 1


def test_cleanup_deletes_only_own_directories_unreferenced_by_recent_versions(
    spark, open_table, tmp_path
):
    open_table().append(make_facts(spark, ROWS[:1]))
    table = open_table()
    for _ in range(3):
        table.replace(make_facts(spark, ROWS[:1]))
    table.discard_own_superseded()
    versions = sorted(
        int(file.parts[-3][:8]) for file in (tmp_path / "facts").rglob("*.parquet")
    )
    assert versions == [1, 3, 4]


def test_materialize_uses_shared_directory_and_cleans_up_temporary_results(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.temporary_steps():
        temp_file = Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert temp_file.exists()
    assert temp_file.is_relative_to(
        workspace.shared_folder(spark).removeprefix("file:")
    )
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
