"""Staging tables in the shared checkpoint directory, and helpers for concurrent Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from askloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

S = TypeVar("S")
T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_staging_dir(spark: SparkSession) -> str:
    """Return the staging directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="askloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's staging directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_staging_dir(spark)}/askloom/{app_id}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the staging directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a row-based checkpoint, Parquet
    gives downstream steps column pruning and accurate size statistics for join planning. The
    files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, label)
    # The write fails if the path exists, so cleanup only deletes a directory this call created.
    df.write.parquet(path)
    Folder(spark, path).discard_at_exit()
    return spark.read.schema(df.schema).parquet(path)


def stage_and_measure(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and observe an aggregate metric during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, metric.alias("measure")), label)
    return staged_df, observation.get["measure"]


class IterationCheckpoint:
    """A checkpoint for iterative jobs. Each version is deleted once the next is written."""

    def __init__(self, label: str, partition_by: str | None = None) -> None:
        self._label = label
        self._partition_by = partition_by
        self._current: Folder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Stage the next version, which may be computed from the current one."""
        spark = df.sparkSession
        path = new_staging_path(spark, self._label)
        df.write.parquet(path, partitionBy=self._partition_by, compression="zstd")
        previous, self._current = self._current, Folder(spark, path)
        self._current.discard_at_exit()
        if previous:
            previous.discard()
        return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[S], T], inputs: Iterable[S]
) -> Iterator[T]:
    """Apply an action concurrently, consuming inputs as threads free up. Results are unordered."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        pending = set()
        for item in inputs:
            pending.add(pool.submit(inheritable_thread_target(spark)(action), item))
            if len(pending) > MAX_CONCURRENT_JOBS:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in pending)
