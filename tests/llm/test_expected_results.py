"""Tests that corpus queries match their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import duckdb
import pytest

from askloom.llm import expected, queries
from askloom.llm.tables import CORPUS_TABLES
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "name", ["archived_pages", "exact_duplicates", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    connection = duckdb.connect()
    for table in CORPUS_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    expected_table = connection.sql(getattr(expected, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, corpus).toArrow(), expected_table)
