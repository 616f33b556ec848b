"""Reconstruct conversation history for logged questions from the service's earlier results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, struct, to_json, when

from askloom.asking.guides import Context, TableGuide
from askloom.asking.planning import classify_questions
from askloom.operators.follow_ups import (
    forward_fill_from_earlier_requests,
    assign_conversations,
    with_top_row_values,
)
from askloom.operators.unfolding import extract_logged_cells


def build_logged_histories(
    requests: DataFrame, messages: DataFrame, responses: DataFrame, guide: TableGuide
) -> DataFrame:
    """Return the ``request_id`` and ``history`` of each follow-up.

    Questions about other tables must be null in the input. The values in a result's top row become
    the focus and are forward-filled along a chain of follow-ups, so a third question can refer to
    the species from the first answer and the caretaker from the second. A repeat question resolves
    to the most recent question that was not a repeat.
    """
    classified = classify_questions(requests, Context({guide.name: guide}))
    turns = with_top_row_values(
        assign_conversations(classified, messages, responses),
        extract_logged_cells(messages, responses),
        guide.dimensions,
        guide.placeholders,
    )

    def build_update(value: Column, condition: Column) -> Column:
        """Wrap the value in a non-null struct so that a null can clear the forward-filled value."""
        return when(condition, struct(value.alias("value")))

    parseable_question = when(col("readable"), array("question"))
    updates = {"earlier": build_update(parseable_question, ~col("repeats"))}
    focus_cols = []
    for index, column in enumerate(guide.dimensions):
        value = when(col("table_name") == guide.name, get("leading", index))
        updates[f"focus_{index}"] = build_update(
            value, value.isNotNull() | ~col("refers_back")
        )
        focus_cols.append(col(f"focus_{index}.value").alias(column))
    history = struct(
        col("earlier.value").alias("earlier"), struct(*focus_cols).alias("focus")
    )
    follow_ups = forward_fill_from_earlier_requests(turns, updates).filter(
        "refers_back OR repeats"
    )
    return follow_ups.select("request_id", to_json(history).alias("history"))
