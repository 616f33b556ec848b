"""Streaming deduplication that handles arbitrarily late duplicates without a state store.

The output table itself is the index of seen keys. Each segment is sorted by hash bucket and has a
Bloom filter of about four bytes per key. A batch probes the filters first, then reads stored keys
only from the buckets that might contain one of its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from askloom.operators.joins import MAX_BROADCAST_ROWS
from askloom.sources.segments import SegmentContents, Segment, SegmentStore
from askloom.sources.workspace import IterationCheckpoint
from askloom.streaming.sinks import LiveTable, for_each_batch

BUCKET_BITS = 12

# Split-block Bloom filter: each block has eight words, and a key sets one bit per word.
_WORD_COLUMNS = [f"word_{word_index}" for word_index in range(8)]
_KEYS_PER_BLOCK = 16


def append_deduplicated(
    stream: DataFrame, keys: Sequence[str], output_dir: str, interval: str | None = None
) -> LiveTable:
    """Append rows with previously unseen keys. Keys must be unique within each batch."""

    def open_table() -> DeduplicatedTable:
        return DeduplicatedTable(stream.sparkSession, output_dir, stream.schema, keys)

    query = for_each_batch(stream, open_table().add, output_dir, interval, "append")
    return LiveTable([query], lambda: open_table().read())


class DeduplicatedTable:
    """An append-only table with one row per key, written in micro-batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._columns = schema.names
        storage_schema = StructType(list(schema)).add("bucket", "long")
        self._store = SegmentStore(spark, path, {"rows": storage_schema})
        self._offered = IterationCheckpoint("offered_rows")

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._store.read("rows").select(self._columns)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the rows with new keys. Replaying a batch after a restart is idempotent."""
        df = self._offered.advance(batch_df)
        row_count = df.count()
        if row_count and (buckets := self.suspected_buckets(df, row_count)):
            existing_df = self._store.read("rows").filter(col("bucket").isin(buckets))
            duplicates = existing_df.join(
                _broadcast_if_small(df.select(self._keys), row_count),
                self._keys,
                "left_semi",
            )
            new_df = df.join(
                _broadcast_if_small(duplicates.select(self._keys), row_count),
                self._keys,
                "left_anti",
            )
            df = self._offered.advance(new_df)
            row_count = df.count()
        if row_count:
            self._store.append(self._contents(df, row_count, batch_id))
            self._store.merge(self._merged)

    def suspected_buckets(self, df: DataFrame, row_count: int) -> list[int]:
        """Probe the Bloom filters and return the buckets that might contain a key from ``df``."""
        if not (
            filter_sizes := sorted(
                {_num_filter_blocks(s.facts["rows"]) for s in self._store.segments}
            )
        ):
            return []
        probes = self._placed(df.withColumn("blocks", explode(lit(filter_sizes))))
        filters = self._store.read("filters")
        matches = filters.join(
            _broadcast_if_small(probes, row_count * len(filter_sizes)),
            ["blocks", "block"],
        )
        for word_index, word in enumerate(_WORD_COLUMNS):
            matches = matches.filter(col(word).bitwiseAND(_bit_mask(word_index)) != 0)
        return [bucket for (bucket,) in matches.select("bucket").distinct().collect()]

    def _contents(
        self, df: DataFrame, row_count: int, batch_id: int
    ) -> SegmentContents:
        hashed_df = self._placed(
            df.withColumn("blocks", lit(_num_filter_blocks(row_count)))
        )
        word_aggs = (
            bit_or(_bit_mask(word_index)).alias(word)
            for word_index, word in enumerate(_WORD_COLUMNS)
        )
        tables = {
            "rows": df.select(*self._columns, self._bucket()).sort("bucket"),
            "filters": hashed_df.groupBy("blocks", "block").agg(*word_aggs),
        }
        return SegmentContents(tables, {"rows": row_count, "last_batch": batch_id})

    def _merged(self, segments: Sequence[Segment]) -> SegmentContents:
        row_count = sum(segment.facts["rows"] for segment in segments)
        df = self._store.read("rows", segments)
        return self._contents(df, row_count, segments[-1].facts["last_batch"])

    def _placed(self, df: DataFrame) -> DataFrame:
        """Hash each key to a ``bucket``, and a ``block`` and ``bits`` in a filter of size ``blocks``."""
        key_hash = xxhash64(*self._keys)
        return df.select(
            col("blocks").cast("bigint"),
            pmod(key_hash, "blocks").alias("block"),
            xxhash64(key_hash).alias("bits"),
            self._bucket(),
        )

    def _bucket(self) -> Column:
        return shiftrightunsigned(xxhash64(*self._keys), 64 - BUCKET_BITS).alias(
            "bucket"
        )


def _num_filter_blocks(row_count: int) -> int:
    """Return the block count, a power of two to limit the number of distinct filter sizes."""
    return 2 ** (row_count // _KEYS_PER_BLOCK).bit_length()


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))")


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
