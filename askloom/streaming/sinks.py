"""Durable streaming sinks. A job restarted on the same directory resumes from its checkpoint."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askloom.sources.workspace import is_local
from askloom.streaming.batches import BatchedTable, Combine

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by streaming queries. ``read`` returns its current rows at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for ``availableNow`` queries (no interval) to finish, then return the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()


def append_rows(
    stream: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Append each row of a stream to Parquet files exactly once.

    Without an ``interval``, such as ``"1 minute"``, the query processes available data and stops.
    """
    spark = stream.sparkSession
    path = f"{output_dir}/rows"
    writer = stream.writeStream.format("parquet").option("path", path)
    query = _start_query(spark, writer, output_dir, interval)
    return LiveTable([query], lambda: spark.read.schema(stream.schema).parquet(path))


def maintain_batched_table(
    stream: DataFrame,
    combine: Combine | None,
    output_dir: str,
    interval: str | None = None,
    *,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    cache: bool = False,
    initial: DataFrame | None = None,
    mode: str = "update",
) -> LiveTable:
    """Maintain a ``BatchedTable`` by writing only the new or changed rows of each micro-batch.

    ``finish`` transforms each batch before it is written. If it reads the batch more than once,
    set ``cache`` to avoid repeating the state update on every read. ``initial`` seeds the table
    before the first batch.
    """
    spark = stream.sparkSession
    schema = finish(spark.createDataFrame([], stream.schema)).schema
    table = BatchedTable(spark, output_dir, schema, combine)
    if initial is not None:
        table.update(initial, batch_id=-1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            table.update(finish(batch_df.persist() if cache else batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return LiveTable(
        [for_each_batch(stream, process_batch, output_dir, interval, mode)], table.read
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or changed rows."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, output_dir, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    configured_writer = writer.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).trigger(**trigger)
    with _apply_state_defaults(spark):
        return configured_writer.start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # AQE cannot coalesce state partitions, and 200 state stores would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
