"""Classify the outcome of each request based on its errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, substring

from askloom.functions.errors import DENIAL_MARKERS, find_denial_marker, exit_code

EXCERPT_LENGTH = 200

# Exceptions abort the call, so they take precedence over errors reported in replies.
_OUTCOME_SQL = """CASE
    WHEN bool_or(is_exception AND is_denial) THEN 'denied'
    WHEN bool_or(is_exception) THEN 'unexpected'
    WHEN bool_or(is_denial) THEN 'denied'
    ELSE 'succeeded' END"""


def filter_denials(
    errors: DataFrame, markers: Sequence[str] = DENIAL_MARKERS
) -> DataFrame:
    """Return access-denied errors with the matched ``marker`` and a text ``excerpt``."""
    denials = errors.withColumn("marker", find_denial_marker("text", markers)).filter(
        "marker IS NOT NULL"
    )
    return denials.withColumn("excerpt", substring("text", 1, EXCERPT_LENGTH)).drop(
        "text"
    )


def classify_errors(
    errors: DataFrame, markers: Sequence[str] = DENIAL_MARKERS
) -> DataFrame:
    """Flag errors with ``is_exception`` and ``is_denial``, replacing the long text with a digest."""
    return errors.select(
        "request_id",
        "ts",
        "origin",
        expr("unhex(sha2(text, 256)) AS text_digest"),
        expr("origin = 'exception' AS is_exception"),
        find_denial_marker("text", markers).isNotNull().alias("is_denial"),
    )


def attach_outcomes(requests: DataFrame, classified_errors: DataFrame) -> DataFrame:
    """Add ``outcome``, ``exit_code``, ``errors`` and ``other_errors`` from deduplicated errors.

    ``other_errors`` counts errors in replies that are not denials. These do not fail the request,
    so they are only visible through this count.
    """
    outcomes = classified_errors.groupBy("request_id").agg(
        expr(f"{_OUTCOME_SQL} AS outcome"),
        count("*").alias("errors"),
        expr("count_if(NOT is_exception AND NOT is_denial) AS other_errors"),
    )
    joined = requests.join(outcomes, "request_id", "left")
    with_defaults = joined.fillna(
        {"outcome": "succeeded", "errors": 0, "other_errors": 0}
    )
    return with_defaults.withColumn("exit_code", exit_code("outcome"))


def classify_outcomes(
    requests: DataFrame, errors: DataFrame, markers: Sequence[str] = DENIAL_MARKERS
) -> DataFrame:
    """Classify already deduplicated requests as succeeded, denied or failed unexpectedly."""
    return attach_outcomes(requests, classify_errors(errors, markers).distinct())
