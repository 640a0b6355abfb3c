"""Test that each named query with a reference SQL statement returns the same rows, including on edge cases."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from seatgauge.cli import named_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = named_queries()


def get_sql_statement(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield a future for each selected query. Queries run concurrently because each is too small to saturate Spark."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name: QUERIES[name](spark, odd_dir).toArrow(), name
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, odd_dir, name):
    expected = run_sql(odd_dir, get_sql_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
