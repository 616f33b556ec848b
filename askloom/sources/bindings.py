"""Bindings from the fully qualified table names used in questions and SQL to their sources."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

# Maps a fully qualified table name to a Parquet path, or to a DataFrame for any other source.
Bindings = Mapping[str, str | DataFrame]


def split_table_name(name: str) -> list[str]:
    """Split a ``project.dataset.table`` name. Raise ``ValueError`` for any other format."""
    parts = name.split(".")
    if len(parts) != 3 or not all(parts):
        raise ValueError(
            f"A table name has the form project.dataset.table, not {name!r}"
        )
    return parts


def row_noun(name: str) -> str:
    """Derive the noun for one row by singularizing the last part of the table name."""
    plural = split_table_name(name)[-1].lower()
    return re.sub("(?<=ss|ch|sh)es$|(?<![su])s$", "", re.sub("ies$", "y", plural))


def normalize_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map each column to its lowercase name, stripping any common prefix such as ``o_``."""
    prefix = "".join(os.path.commonprefix(list(columns)).rpartition("_")[:2])
    return {column: column.removeprefix(prefix).lower() for column in columns}


def scan_table(spark: SparkSession, name: str, bindings: Bindings) -> DataFrame:
    """Read the table bound to a fully qualified name, inferring the schema from the source."""
    split_table_name(name)
    if name not in bindings:
        raise LookupError(f"No table is bound to {name!r}")
    source = bindings[name]
    return spark.read.parquet(source) if isinstance(source, str) else source


def open_tables(spark: SparkSession, bindings: Bindings) -> dict[str, DataFrame]:
    """Resolve each binding to a DataFrame to avoid repeated file listing in later steps."""
    if not bindings:
        raise ValueError("No table is bound")
    return {name: scan_table(spark, name, bindings) for name in bindings}


def wire_type(data_type: DataType) -> str:
    """Map a Spark data type to the type name reported in results."""
    if isinstance(data_type, IntegralType):
        return "INTEGER"
    if isinstance(data_type, FloatType | DoubleType):
        return "FLOAT"
    return data_type.typeName().upper()


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
