"""Plan-time DataFrame size estimates, used to choose between equivalent query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

_BYTES_PER_CORE = 32 * 2**20


def source_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source. Unknown sizes are reported as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]


def source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the DataFrame's largest source."""
    return max(source_sizes(df))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's output size in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys across all shuffle partitions, for small but compute-heavy rows.

    The explicit partition count prevents AQE from coalescing partitions by size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition evenly across all cores, for small inputs that would get only a task or two."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def has_low_parallelism(df: DataFrame) -> bool:
    """Check whether the input is a few small files, with too few row groups to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        source_bytes(df) < num_cores * _BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    )
