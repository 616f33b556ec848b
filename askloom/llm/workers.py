"""Helpers for applying Python functions to document text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from askloom.sizing import has_low_parallelism
from askloom.workers import to_record_batch, prepare_workers


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def select_text_bytes(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the text as bytes, repartitioning if cores would be left idle."""
    texts = docs.select(*keep_cols, text_bytes())
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(num_partitions) if has_low_parallelism(docs) else texts


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Iterable[tuple]],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to batches of text, returning ``keep_cols`` and its output per document."""
    prepare_workers(docs.sparkSession)
    texts = select_text_bytes(docs, *keep_cols)
    func_schema = StructType.fromDDL(schema)
    output_schema = StructType([*texts.schema.fields[:-1], *func_schema.fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, text = batch.columns
            result_batch = to_record_batch(list(func(text.to_pylist())), func_schema)
            yield pa.record_batch(
                [*passthrough, *result_batch.columns], names=output_schema.names
            )

    return texts.mapInArrow(process_batches, output_schema)
