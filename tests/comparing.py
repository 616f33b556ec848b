"""Helpers to compare Spark and DuckDB results by schema and rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from askloom.schemas import TABLES
from tests.builders import SALES_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES | SALES_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, including duplicates, in any order."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_row_counter(actual)
    expected_rows = _to_row_counter(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_row_counter(table: pa.Table) -> Counter:
    """Count row occurrences, rounding floats to 11 significant digits as sums vary by engine."""
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    )
