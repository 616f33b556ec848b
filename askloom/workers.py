"""Helpers for running the library's Python code on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from askloom.sources.folders import Folder
from askloom.sources.workspace import new_staging_path

BATCH_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_RESULT_BATCH = 512
_PACKAGE = Path(__file__).resolve().parent
_PACKAGE_ARCHIVE = "askloom-workers.zip"
_UPLOAD_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once, and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    with _UPLOAD_LOCK:
        if not any(
            path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_staging_path(spark, "code"))
            spark.sparkContext.addPyFile(
                folder.add_file(_PACKAGE_ARCHIVE, _zip_package())
            )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition, passing its rows as an iterator of tuples."""
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    binary_indices = [
        i for i, field in enumerate(output_schema) if field.dataType == BinaryType()
    ]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for chunk in _bounded_chunks(transform(rows), binary_indices):
            yield to_record_batch(chunk, output_schema)

    return df.mapInArrow(transform_batches, output_schema)


def map_groups(
    df: DataFrame,
    transform: Callable[[int, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``transform`` with each group's key and an iterator of its rows, excluding the key.

    The key is the first column, an integer; consecutive keys go to different partitions. Unlike
    ``applyInArrow``, this packs many small groups into one Arrow batch and never loads a large
    group fully into memory.
    """
    key_col = df.columns[0]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionById(
        num_partitions, pmod(key_col, lit(num_partitions)).cast("int")
    )

    def transform_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(rows, itemgetter(0)):
            yield from transform(key, (row[1:] for row in group))

    return map_rows(
        partitioned_df.sortWithinPartitions(key_col, *order), transform_groups, schema
    )


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    return buffer.getvalue()


def _bounded_chunks(
    rows: Iterable[tuple], binary_indices: Sequence[int]
) -> Iterator[list[tuple]]:
    """Split rows into chunks bounded by row count and by the byte size of their binary columns."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        for i in binary_indices:
            chunk_bytes += len(row[i] or b"")
        if chunk_bytes >= BATCH_BYTES or len(chunk) == _ROWS_PER_RESULT_BATCH:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def to_record_batch(rows: Sequence[tuple | dict], schema: StructType) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch. Fields missing from a dict row are set to null."""
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(to_arrow_schema(schema)))
    )
