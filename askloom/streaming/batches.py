"""Streaming output tables stored as one directory per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from askloom.sources.folders import Folder
from askloom.sources.snapshots import COMMIT_MARKER_OPTIONS

RUNS_PER_MERGE = 32

_PREFIX = "batch="

# Reduces rows with a ``batch`` column to one row per key and drops that column. It must be
# associative: pre-combining consecutive batches must not change the result.
Combine = Callable[[DataFrame], DataFrame]


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its partition, unless an earlier attempt already committed it."""
    batch_path = f"{path}/{_PREFIX}{batch_id}"
    if Folder(rows.sparkSession, batch_path).is_committed():
        # The batch must still be evaluated so that the streaming state is updated.
        rows.write.format("noop").mode("append").save()
    else:
        rows.write.options(**COMMIT_MARKER_OPTIONS).parquet(batch_path, "append")


def read_batches(
    spark: SparkSession, path: str, schema: StructType, batch_ids: Iterable[int]
) -> DataFrame:
    """Read the given batches with their ``batch`` column, without listing other partitions."""
    batch_paths = [f"{path}/{_PREFIX}{batch_id}" for batch_id in batch_ids]
    read_schema = StructType(list(schema)).add("batch", "long")
    return spark.read.schema(read_schema).option("basePath", path).parquet(*batch_paths)


def latest_by(*keys: str) -> Combine:
    """Return a combine function that keeps the row from the latest batch for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        row = struct(*df.drop("batch").columns)
        return df.groupBy(*keys).agg(max_by(row, "batch").alias("row")).select("row.*")

    return keep_latest


@dataclass(frozen=True)
class BatchedTable:
    """A merge-on-read table: each batch writes only its own rows, and reads apply ``combine``.

    Compaction is tiered: every 32 batches are merged into one run, every 32 runs into a larger
    one, and so on. Each row is therefore rewritten once per level, and a read opens a few
    directories per level. Without ``combine``, the table is append-only.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    combine: Combine | None = None

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and run any compactions that are due. Batch -1 holds the initial rows."""
        write_batch(rows, self._path(1), batch_id)
        for span in self._merges_ending_at(batch_id):
            source_span = span // RUNS_PER_MERGE
            runs_df = self._read(
                source_span, range(batch_id, batch_id - span, -source_span)
            )
            write_batch(self.combine(runs_df), self._path(span), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        folder = Folder(self.spark, self._path(1))
        folder.create()
        batch_ids = [
            int(name[len(_PREFIX) :])
            for name in folder.names()
            if name.startswith(_PREFIX)
        ]
        runs_by_span: dict[int, list[int]] = {1: []}
        end_id = max(batch_ids, default=-1)
        while end_id >= -1:
            spans = [
                span
                for span in (1, *self._merges_ending_at(end_id))
                if self._has(span, end_id)
            ]
            if spans:
                runs_by_span.setdefault(spans[-1], []).append(end_id)
            end_id -= max(spans, default=1)
        df = reduce(
            DataFrame.unionByName, map(self._read, runs_by_span, runs_by_span.values())
        )
        return self.combine(df) if self.combine else df.drop("batch")

    def _merges_ending_at(self, batch_id: int) -> Iterator[int]:
        span = RUNS_PER_MERGE
        while self.combine and batch_id >= 0 and (batch_id + 1) % span == 0:
            yield span
            span *= RUNS_PER_MERGE

    def _path(self, span: int) -> str:
        return f"{self.folder}/rows" if span == 1 else f"{self.folder}/merged-{span}"

    def _has(self, span: int, batch_id: int) -> bool:
        return Folder(
            self.spark, f"{self._path(span)}/{_PREFIX}{batch_id}"
        ).is_committed()

    def _read(self, span: int, batch_ids: Iterable[int]) -> DataFrame:
        return read_batches(self.spark, self._path(span), self.schema, batch_ids)
