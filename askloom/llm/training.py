"""Shared helpers for document classifiers: train/test splitting, sampling and prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

MAX_TRAINING_ROWS = 20_000


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test set, about a third of the documents."""
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows that are not held out."""
    return labels.filter(~held_out()).select("doc_id", col(label_column).alias("label"))


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, value_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``value_column`` for at most ``max_rows`` labelled rows.

    Rows are sampled by a hash of the id. Labels other than 0 and 1, and labels with no matching
    document, are ignored. Ids are deduplicated by taking the maximum label and the maximum value.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = deduped_labels.join(df.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    joined = df.select("doc_id", value_column).join(broadcast(sampled_labels), "doc_id")
    return joined.groupBy("doc_id", "label").agg(
        F.max(value_column).alias(value_column)
    )


def predict_from_scores(scores: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``)."""
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted)
