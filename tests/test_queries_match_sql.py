"""Tests that every query with reference SQL matches DuckDB's result for that SQL.

Each runs on regular tables, and on edge-case tables with large-data and non-UTC settings.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalogue import all_queries
from tests.comparison import assert_same_rows, run_sql
from tests.settings import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS

SQL_BY_QUERY = {query: sql for query, sql in all_queries() if sql}


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a future per selected test case, run concurrently as small queries leave cores idle."""
    sessions = {"medium": spark, "awkward": spark.newSession()}
    for key, value in {**LARGE_DATA_SETTINGS, **NON_UTC_SETTINGS}.items():
        sessions["awkward"].conf.set(key, value)
    data_dirs = {tables: request.getfixturevalue(tables) for tables in sessions}

    def run_query(query, tables):
        return query(sessions[tables], data_dirs[tables]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        return {
            item.name: pool.submit(run_query, **item.callspec.params)
            for item in selected
        }


@pytest.mark.parametrize("tables", ["medium", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(request, results, query, tables):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[request.node.name].result(), expected)
