"""Materialize query results as tables that later questions can reuse."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StructType,
)

from askloom.sources.bindings import wire_type
from askloom.sources.snapshots import current_path, write_snapshot


def snapshot_table(
    df: DataFrame,
    columns: Sequence[str],
    row_limit: int,
    destination: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Create or replace a table with ``columns`` of the first ``row_limit`` rows and read it back.

    Without ``order_by``, the choice of rows is nondeterministic.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    return write_snapshot(ordered_df.limit(row_limit).select(*columns), destination)


def materialize_result(
    df: DataFrame, name: str, destination: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Create or replace a named result table and return one row of metadata about it.

    The metadata is computed from the written files. ``totals`` are extra aggregates to include.
    """
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(
            f"A result name must be usable as one folder name, not {name!r}"
        )
    table_path = f"{destination}/{name}"
    snapshot_df = write_snapshot(df, table_path)
    fields = ",".join(
        f"{field.name}:{wire_type(field.dataType)}" for field in snapshot_df.schema
    )
    return snapshot_df.agg(
        lit(name).alias("name"),
        lit(current_path(df.sparkSession, table_path)).alias("destination"),
        count("*").alias("row_count"),
        lit(fields).alias("fields"),
        *totals,
    )


def to_parquet_compatible(df: DataFrame) -> DataFrame:
    """Add suffixes to duplicate column names and cast types unsupported by Parquet to string."""
    unique_names: list[str] = []
    for index, name in enumerate(df.columns):
        while name.lower() in map(str.lower, unique_names):
            name = f"{name}_{index}"
        unique_names.append(name)
    renamed_df = df.toDF(*unique_names)
    return renamed_df.select(
        [
            (
                renamed_df[i]
                if _is_parquet_compatible(field.dataType)
                else renamed_df[i].cast("string")
            )
            for i, field in enumerate(renamed_df.schema)
        ]
    )


def _is_parquet_compatible(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return len(data_type) > 0 and all(
            _is_parquet_compatible(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_parquet_compatible(data_type.elementType)
    if isinstance(data_type, MapType):
        return _is_parquet_compatible(data_type.keyType) and _is_parquet_compatible(
            data_type.valueType
        )
    return not isinstance(data_type, CalendarIntervalType)
