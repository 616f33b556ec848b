"""Versioned output tables that can be safely replaced on a rerun.

Each write goes to a new version directory under the destination, and readers use the latest
committed version. An interrupted run therefore leaves the previous snapshot readable, and a job can
read the table it is replacing. Old versions are never deleted.
"""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askloom.sources.folders import Folder
from askloom.sources.workspace import run_concurrently

COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Spark's default JSON timestamp format only has millisecond precision.
_FORMAT_OPTIONS = {"json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}}
_VERSION_PATTERN = re.compile(r"v(\d{6,})")


class Output(NamedTuple):
    """A DataFrame and the file format to write it in."""

    rows: DataFrame
    file_format: str = "parquet"


def write_outputs(
    output_dir: str, **tables: DataFrame | Output
) -> dict[str, DataFrame]:
    """Write several tables side by side, each under its name, and return them as read back."""
    outputs = {
        name: t if isinstance(t, Output) else Output(t) for name, t in tables.items()
    }
    writes = [
        partial(write_snapshot, df, f"{output_dir}/{name}", file_format)
        for name, (df, file_format) in outputs.items()
    ]
    spark = next(iter(outputs.values())).rows.sparkSession
    return dict(zip(outputs, run_concurrently(spark, *writes)))


def write_snapshot(
    df: DataFrame, destination: str, file_format: str = "parquet"
) -> DataFrame:
    """Create or replace the table at ``destination`` and read it back."""
    spark = df.sparkSession
    path = _version_path(
        destination, max(_list_versions(spark, destination), default=0) + 1
    )
    df.write.save(
        path,
        file_format,
        **COMMIT_MARKER_OPTIONS,
        **_FORMAT_OPTIONS.get(file_format, {}),
    )
    return _load(spark, path, df.schema, file_format)


def read_snapshot(
    spark: SparkSession,
    destination: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the latest committed snapshot of the table at ``destination``."""
    return _load(spark, current_path(spark, destination), schema, file_format)


def current_path(spark: SparkSession, destination: str) -> str:
    """Return the directory of the latest committed snapshot, for use by external readers."""
    for version in sorted(_list_versions(spark, destination), reverse=True):
        path = _version_path(destination, version)
        if Folder(spark, path).is_committed():
            return path
    raise FileNotFoundError(f"No finished table at {destination}")


def _list_versions(spark: SparkSession, destination: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, Folder(spark, destination).names())
    return [int(match[1]) for match in matches if match]


def _version_path(destination: str, version: int) -> str:
    return f"{destination}/v{version:06d}"


def _load(
    spark: SparkSession, path: str, schema: StructType | str | None, file_format: str
) -> DataFrame:
    return spark.read.load(
        path, file_format, schema, **_FORMAT_OPTIONS.get(file_format, {})
    )
