"""Check that every query with a SQL definition matches it on the sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cordon.queries import sql
from cordon.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected cases concurrently, since one small query leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, sql.load_query_sql(name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_query_names())
@pytest.mark.parametrize("archive", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql_definition(comparisons, archive, name):
    comparisons[name, archive].result()
