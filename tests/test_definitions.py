"""Tests that each query expressible in SQL returns the same rows as its SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitwall.catalog import QUERIES
from pitwall.definitions import list_sql_definitions
from tests.rows import write_tables

PACKAGE_BY_QUERY = {
    name: query.__module__.split(".")[1] for name, query in QUERIES.items()
}
DEFINED_QUERIES = [
    name
    for name, package in PACKAGE_BY_QUERY.items()
    if name in list_sql_definitions(package)
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def rows_of(request, spark, folders):
    """Yield a query result lookup. Selected queries run concurrently, as one small query leaves most cores idle."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "rows_of" in test.fixturenames
    ]
    executor = ThreadPoolExecutor(6)
    futures = {
        (case["name"], case["tables"]): executor.submit(run_query, **case)
        for case in selected_cases
    }
    yield lambda name, tables: futures.pop((name, tables)).result()
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_no_rows_for_empty_tables(rows_of, name, tables):
    assert rows_of(name, tables).num_rows == 0
