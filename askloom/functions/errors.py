"""Expressions that distinguish access-denied errors from other errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, when

from askloom.functions.columns import ColumnOrName

# Substrings of a lowercased error message that indicate access was denied.
DENIAL_MARKERS = (
    "permission denied",
    "access denied",
    "does not have",
    "bigquery.tables.getdata",
    "bigquery.jobs.create",
    "403",
)

# Exit code for each request outcome.
EXIT_CODES = {"succeeded": 0, "unexpected": 1, "denied": 3}


def find_denial_marker(
    message: ColumnOrName, markers: Sequence[str] = DENIAL_MARKERS
) -> Column:
    """Return the first of ``markers`` found in the message, ignoring case, or null if none match."""
    lowercase_message = lower(message)
    matches = [
        when(lowercase_message.contains(marker.lower()), marker) for marker in markers
    ]
    return coalesce(*matches, lit(None).cast("string"))


def exit_code(outcome_col: str) -> Column:
    """Map an outcome column to its exit code."""
    branches = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in EXIT_CODES.items()
    )
    return expr(f"CASE {outcome_col} {branches} END")
