from __future__ import annotations

import itertools
import os
from contextlib import contextmanager

import pytest

from searchtide.session import build_session
from searchtide.sources.fact_table import FactTable
from searchtide.sources.reports import ReportFolder
from searchtide.sources.stored_table import StoredTable
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import MULTI_PARTITION_SETTINGS

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    # Results must not depend on the session time zone, so use one with a half-hour UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SPARK_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table[:0] for name, table in generate_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    settings(MULTI_PARTITION_SETTINGS)


@pytest.fixture
def reports(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path / "reports"))


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the test's fact table, simulating a job restart."""
    return lambda: FactTable(spark, str(tmp_path / "facts"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails the job after its n-th write, before that write is committed."""

    @contextmanager
    def fail_before_commit(write_number=1):
        original_write = StoredTable._write
        write_counter = itertools.count(1)

        def write_then_fail(table, df):
            result = original_write(table, df)
            if next(write_counter) == write_number:
                raise InterruptedError("stopped by the test")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_write", write_then_fail)
            yield

    return fail_before_commit
