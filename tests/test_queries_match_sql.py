"""Check every built-in query against its reference SQL on ordinary, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from searchtide.plans.index import all_queries
from tests.support import MULTI_PARTITION_SETTINGS, assert_matches_sql

QUERIES = all_queries()
EMPTY_INPUT_ROW_COUNTS = {"run_numbered_jobs": 6, "calibrate_through_chains": 1}

CASES = [
    (tables, name)
    for tables in ("ordinary", "awkward", "empty")
    for name, query in QUERIES.items()
    if query.sql or tables == "empty"
]


@pytest.fixture(scope="module")
def row_counts(request, spark, small_dir, awkward_dir, empty_dir):
    """Yield a row-count future per selected case. Cases run concurrently since planning dominates small queries."""
    multi_partition_session = spark.newSession()
    for setting in MULTI_PARTITION_SETTINGS.items():
        multi_partition_session.conf.set(*setting)
    inputs = {
        "ordinary": (spark, small_dir),
        "awkward": (multi_partition_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(tables, name):
        query, (session, data_dir) = QUERIES[name], inputs[tables]
        result_df = query.run(session, data_dir)
        return (
            assert_matches_sql(result_df, query.sql, data_dir)
            if query.sql
            else len(result_df.collect())
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(request, row_counts, tables, name):
    n_rows = row_counts[request.node.name].result()
    if tables == "empty":
        assert n_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    else:
        assert n_rows > 0
