"""Readers for a directory of Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.schemas import TABLES
from askloom.sizing import has_low_parallelism
from askloom.sources.folders import Folder

MAX_BYTES_PER_BATCH = 64 * 2**30

# Tables whose rows cost far more to parse than to shuffle.
_PARSE_HEAVY_TABLES = {"a2a_responses"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no file is opened until a query runs."""
    return _repartition_if_needed(_files(spark, data_dir, name), data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    if not Folder(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    glob_path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return _repartition_if_needed(reader.parquet(glob_path), data_dir, name)


def local_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker. Missing fields become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def _files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def _repartition_if_needed(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a parse-heavy table if its file layout would leave cores idle."""
    spark = df.sparkSession
    if name not in _PARSE_HEAVY_TABLES:
        return df
    needs_repartition = has_low_parallelism(
        _files(spark, data_dir, name) if df.isStreaming else df
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else df
    )
