"""A content-addressed archive of WARC records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    min_by,
    raise_error,
    sha2,
    unhex,
    when,
)

from askloom.llm.tables import BucketedTable
from askloom.llm.warc import has_digest_mismatch, get_header_field, build_revisit_header
from askloom.operators.joins import lookup
from askloom.sources.snapshots import read_snapshot, write_snapshot
from askloom.sources.workspace import stage

MIN_REVISIT_BYTES = 100

# To avoid skew, payloads with more references than this use a salted join, not the bucketed join.
_MAX_UNSALTED_REFERENCES = 100
_RECORD_PARTS = ("warc_header", "http_header", "payload")


class Archive:
    """Stores payloads deduplicated by SHA-256, separately from each record's original headers.

    ``payloads`` is bucketed by digest, so reads shuffle the small headers instead of the payloads.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._headers = f"{path}/headers"
        schema = "digest binary, payload binary"
        self.payloads = BucketedTable(spark, f"{path}/payloads", schema, buckets)

    def write(
        self, records: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
    ) -> None:
        """Overwrite the archive's records, reusing payloads that are already stored.

        Digests are computed from the payload bytes. Records whose header declares a different
        digest are listed by ``contradicted``. When responses share a payload of at least
        ``min_revisit_bytes``, the one with the smallest ``record_id`` is the original and the rest
        are marked as revisits of it.

        Null headers and payloads are treated as empty. Duplicate rows are all stored, and a record
        without an ID is never a revisit or the target of one. Extra columns are ignored, and empty
        input produces an empty archive. Each payload is held fully in memory and shuffled once.
        """
        parts = [coalesce(part, lit(b"")).alias(part) for part in _RECORD_PARTS]
        hashed = records.select("record_id", *parts).withColumn(
            "digest", _payload_digest()
        )
        self.payloads.add_missing(
            hashed.select("digest", "payload").dropDuplicates(["digest"])
        )

        is_response = get_header_field("warc_header", "WARC-Type") == "response"
        is_revisit_candidate = is_response & (length("payload") >= min_revisit_bytes)
        candidate_id = when(is_revisit_candidate, col("record_id"))
        digest_mismatch = has_digest_mismatch("warc_header", "payload", col("digest"))
        flagged = hashed.withColumns(
            {"sharer": candidate_id, "contradicted": digest_mismatch}
        )
        staged_headers = stage(flagged.drop("payload"), "headers")
        payload_stats = staged_headers.groupBy("digest").agg(
            count("*").alias("uses"),
            F.min("sharer").alias("first_id"),
            min_by(get_header_field("warc_header", "WARC-Record-ID"), "sharer").alias(
                "first_name"
            ),
        )
        headers = lookup(
            staged_headers, stage(payload_stats, "uses"), ["digest"], counts="uses"
        ).selectExpr(
            "record_id",
            "warc_header",
            "http_header",
            "digest",
            "uses",
            "contradicted",
            "IF(sharer > first_id, first_id, NULL) AS refers_to",
            "IF(sharer > first_id, coalesce(first_name, '<>'), NULL) AS refers_to_name",
        )
        write_snapshot(headers, self._headers)

    def contradicted(self) -> DataFrame:
        """Return records whose payload did not match their header's digest at ingestion."""
        headers = read_snapshot(self._spark, self._headers)
        return headers.filter("contradicted").select(
            "record_id", "warc_header", "digest"
        )

    def originals(self) -> DataFrame:
        """Every record as it was written, byte for byte. A lost or damaged payload is an error."""
        return self._joined().select("record_id", *_RECORD_PARTS)

    def with_revisits(self) -> DataFrame:
        """Return all records, with marked responses rewritten as revisit records with no payload.

        ``refers_to`` is the original's ``record_id``. ``payload_bytes`` and ``digest`` describe
        the full payload, which is read and verified for revisits too.
        """
        is_revisit = col("refers_to").isNotNull()
        revisit_header = build_revisit_header(
            "warc_header", length("http_header"), "refers_to_name"
        )
        return self._joined().select(
            "record_id",
            when(is_revisit, revisit_header)
            .otherwise(col("warc_header"))
            .alias("warc_header"),
            "http_header",
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
            "refers_to",
            length("payload").cast("bigint").alias("payload_bytes"),
            "digest",
        )

    def _joined(self) -> DataFrame:
        headers = read_snapshot(self._spark, self._headers)
        payloads = self.payloads.read()
        is_hot_key = col("uses") > _MAX_UNSALTED_REFERENCES
        bucketed_join = headers.filter(~is_hot_key).join(
            payloads.hint("merge"), "digest", "left"
        )
        hot_headers = headers.filter(is_hot_key)
        hot_payloads = (
            hot_headers.select("digest", "uses").distinct().join(payloads, "digest")
        )
        salted_join = lookup(
            hot_headers.drop("uses"), hot_payloads, ["digest"], counts="uses"
        )
        error_message = concat(lit("Lost or damaged payload "), lower(F.hex("digest")))
        verified_payload = when(_payload_digest() == col("digest"), col("payload"))
        return bucketed_join.unionByName(salted_join).withColumn(
            "payload", verified_payload.otherwise(raise_error(error_message))
        )


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))
