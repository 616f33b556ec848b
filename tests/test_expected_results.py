"""Tests that queries match their reference SQL, if any, on regular, edge-case and empty tables.

Broadcast joins are disabled for the edge-case tables to also exercise the large-table join paths.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from askloom.plans import discover_queries
from askloom.plans.expected import load_expected_sql
from tests.comparing import connect

QUERIES = discover_queries()
EXPECTED = load_expected_sql()


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def runs(request):
    """Run the selected queries in a thread pool; yield the input directory and futures by name."""
    input_dir = request.getfixturevalue(request.param)
    session = request.getfixturevalue(
        "unaided_spark" if request.param == "odd_dir" else "spark"
    )
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params.get("runs") == request.param
    ]

    def run_query(name):
        return QUERIES[name](session, input_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield input_dir, {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXPECTED.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        1 if name == "materialize_result" else 0
    )
