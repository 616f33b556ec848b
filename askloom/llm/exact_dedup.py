"""Exact deduplication against a persistent index of text digests. No Python runs on executors."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)

from askloom.llm.tables import BucketedTable, deduplicate_by_id
from askloom.operators.joins import join_narrow_table, lookup
from askloom.sources.workspace import stage


class DigestIndex:
    """Maps the SHA-256 digest of every text seen so far to its canonical document.

    The index is bucketed and sorted by digest, so a batch can be merge-joined without shuffling
    the index. Only digests are shuffled, never the texts themselves.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._table = BucketedTable(
            spark, path, "digest binary, keep_id bigint", buckets
        )

    def entries(self) -> DataFrame:
        """Return every ``digest`` with its ``keep_id``."""
        return self._table.read()

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the batch's new digests to the index and flag each row as kept or dropped.

        Texts are compared after lowercasing A-Z, with null treated as empty. A document from an
        earlier batch always takes precedence; among new ones, the largest ``doc_id`` is kept.
        Idempotent: adding a batch again leaves the index unchanged and returns the same result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (batch rows with the same text), ``kept``
        and ``digest``. Duplicate rows are each counted and returned. A row with a null id is never
        kept. Other columns are ignored, and an empty batch returns no rows. Each text is hashed
        in the task that reads it, regardless of length.
        """
        digests = stage(
            docs.select(col("doc_id").cast("bigint"), _text_digest("text")), "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = stage(groups, "digest_groups")
        self._table.add_missing(groups.filter("keep_id IS NOT NULL"))
        canonical_ids = groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest", "left"
        )
        resolved = lookup(
            digests, stage(canonical_ids, "keepers"), ["digest"], counts="group_size"
        )
        return resolved.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "(doc_id = keep_id) IS TRUE AS kept",
            "digest",
        )

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Compact the index into a copy at ``path`` with one file per bucket, e.g. after appends."""
        new_index = DigestIndex(self._spark, path, buckets or self._table.buckets)
        new_index._table.add_missing(self.entries())
        return new_index


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Null and duplicate ids are removed first."""
    docs = deduplicate_by_id(docs)
    return join_narrow_table(
        docs, index.add(docs).filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )


def _text_digest(column: str) -> Column:
    text = coalesce(col(column).cast("string"), lit(""))
    # lower() is many times faster than translate(), but would also change non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return unhex(sha2(lowercased, 256)).alias("digest")
