"""Check that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanmart.catalog import QUERIES
from loanmart.definitions import has_definition
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected case, run concurrently since one query leaves most cores idle."""

    def run_query(query_name, dataset):
        return QUERIES[query_name](spark, data_dirs[dataset]).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(results, data_dirs, name, data):
    expected = run_reference_query(data_dirs[data], name)
    assert expected.num_rows or data == "empty"
    assert_same_rows(results[name, data].result(), expected)
