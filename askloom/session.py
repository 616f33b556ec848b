"""SparkSession setup with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, so Spark should use smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
_MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("askloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    The count errs on the high side, since AQE coalesces partitions but rarely splits them.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )
