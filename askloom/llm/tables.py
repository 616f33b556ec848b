"""Corpus table schemas and helpers, and sorted, hash-bucketed table storage."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from askloom.sources.folders import Folder
from askloom.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_BUCKET_DIR_PATTERN = re.compile(r"buckets-(\d+)")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table with its declared schema, widening narrower numeric types."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_column`` for each id.

    Ids are checked first to avoid shuffling full rows when all ids are already unique and non-null.
    """
    counts = df.groupBy(col(id_column).alias("id")).count()
    if counts.filter("id IS NULL OR count > 1").isEmpty():
        return df
    rows = df.select(col(id_column).alias("id"), struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_column])).alias("row")
    return rows.filter("id IS NOT NULL").groupBy("id").agg(max_row).select("row.*")


class BucketedTable:
    """An append-only Parquet table, bucketed by its first column and sorted by it in every file.

    Joins on that column do not shuffle the table. The bucket count is encoded in the directory name,
    so any session can open the table from its path alone. A new table uses ``buckets``, defaulting
    to the session's shuffle partition count. Concurrent appends are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int | None = None
    ) -> None:
        dir_matches = filter(
            None, map(_BUCKET_DIR_PATTERN.fullmatch, Folder(spark, path).names())
        )
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.buckets = next((int(match[1]) for match in dir_matches), requested_buckets)
        self._spark = spark
        self._key = schema.split()[0]
        location = f"{path}/buckets-{self.buckets}"
        self._name = f"askloom_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        Folder(spark, location).create()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema}) USING parquet"
            f" OPTIONS (compression 'zstd') CLUSTERED BY ({self._key}) SORTED BY ({self._key})"
            f" INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )

    def read(self) -> DataFrame:
        """Refresh the table and return all stored rows."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def add_missing(self, df: DataFrame) -> None:
        """Append rows with new keys using a sort-merge anti-join, writing one file per bucket.

        Keys in ``df`` must be unique. The call is idempotent, even after an interrupted attempt.
        """
        existing = self.read()
        incoming = df.select(existing.columns).repartition(self.buckets, self._key)
        new_rows = incoming.join(existing.hint("merge"), self._key, "left_anti")
        new_rows.write.insertInto(self._name)
