"""Test the built-in queries against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from searchtide import schemas
from searchtide.plans.index import all_queries
from tests.awkward_tables import write_tables
from tests.support import make_arrow_table, assert_rows
from tests.worked_examples import EXAMPLES, HEADERS

SCHEMAS = {
    "trend_facts": schemas.FACTS,
    "legacy_facts": schemas.LEGACY_FACTS,
    "keyword_sheet": schemas.sheet_schema(HEADERS),
    "interest_responses": schemas.RESPONSES,
    "interest_feed": schemas.FEED,
    "month_lookups": schemas.MONTH_LOOKUPS,
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because planning dominates such small queries."""
    queries = all_queries()

    def check_example(name, input_dir):
        tables = {
            "sheet_headers": make_arrow_table(schemas.SHEET_HEADERS, HEADERS.items())
        }
        for table_name, schema in SCHEMAS.items():
            rows_with_ids = [
                (row_id, *row)
                for row_id, row in enumerate(
                    getattr(EXAMPLES[name], table_name), start=1
                )
            ]
            tables[table_name] = make_arrow_table(schema, reversed(rows_with_ids))
        assert_rows(
            queries[name].run(spark, write_tables(input_dir, tables)),
            EXAMPLES[name].expected,
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(checks, name):
    checks[name].result()
