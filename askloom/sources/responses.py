"""Parse raw responses from the envelope transport into envelopes and parts.

This module does not shuffle or deduplicate. Callers deduplicate after selecting the fields they
need, which shuffles far less data than deduplicating full response bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from askloom.functions.columns import with_column_evaluated_once, explode_with_position
from askloom.functions.json_text import with_json
from askloom.schemas import ENVELOPE

_FLATTEN_PART_EXPR = """part -> named_struct(
    'subtype', part.metadata.gda_message.subType, 'text', part.text, 'data', part.data.data)"""

# Normalize the three envelope types to one schema. A bare envelope has a task state but no parts.
_FLATTEN_ENVELOPE_EXPR = f"""e -> CASE
    WHEN e.task IS NOT NULL THEN named_struct(
        'kind', 'task', 'task_id', e.task.id, 'state', e.task.status.state,
        'is_final', false, 'is_bare', true, 'artifact_name', NULL, 'parts', NULL)
    WHEN e.statusUpdate IS NOT NULL THEN named_struct(
        'kind', 'statusUpdate', 'task_id', e.statusUpdate.taskId,
        'state', e.statusUpdate.status.state, 'is_final', e.statusUpdate.final IS TRUE,
        'is_bare', e.statusUpdate.status.message IS NULL, 'artifact_name', NULL,
        'parts', transform(e.statusUpdate.status.message.content, {_FLATTEN_PART_EXPR}))
    ELSE named_struct(
        'kind', IF(e.artifactUpdate IS NULL, 'other', 'artifactUpdate'),
        'task_id', e.artifactUpdate.taskId, 'state', NULL, 'is_final', false, 'is_bare', false,
        'artifact_name', e.artifactUpdate.artifact.name,
        'parts', transform(e.artifactUpdate.artifact.parts, {_FLATTEN_PART_EXPR}))
    END"""

_CONTEXT_ID_EXPR = """e -> coalesce(
    nullif(e.task.contextId, ''),
    nullif(e.statusUpdate.contextId, ''),
    nullif(e.artifactUpdate.contextId, ''))"""


def body_text() -> Column:
    """Decode the response body as UTF-8, replacing invalid bytes with U+FFFD."""
    return expr("make_valid_utf8(CAST(body AS string))")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``envelopes`` and the ``context_id`` used to resume its conversation.

    Both are null if the body is malformed, that is, not a single complete JSON array of objects.
    Each envelope has ``kind``, ``task_id``, ``state``, ``is_final``, ``is_bare``,
    ``artifact_name`` and ``parts``.
    """
    parsed_df = with_json(responses_df, "_wire", body_text(), f"array<{ENVELOPE}>")
    content = expr(
        f"""CASE WHEN forall(_wire, e -> e IS NOT NULL) THEN named_struct(
            'envelopes', transform(_wire, {_FLATTEN_ENVELOPE_EXPR}),
            'context_id', get(array_compact(transform(_wire, {_CONTEXT_ID_EXPR})), 0)) END"""
    )
    return with_column_evaluated_once(parsed_df, "_content", content).selectExpr(
        *responses_df.columns, "_content.*"
    )


def response_parts() -> Column:
    """Flatten all parts of a parsed response into one array, preserving order."""
    return expr("flatten(array_compact(envelopes.parts))")


def read_envelopes(responses_df: DataFrame) -> DataFrame:
    """Parse valid responses into one row per envelope, with its fields and ``envelope_no``."""
    return unnest_envelopes(parse_responses(responses_df))


def unnest_envelopes(parsed_df: DataFrame) -> DataFrame:
    """Explode already parsed responses into one row per envelope, as in ``read_envelopes``."""
    exploded_df = explode_with_position(
        parsed_df, "envelopes", "envelope_no", "envelope"
    )
    return exploded_df.selectExpr("*", "envelope.*").drop(
        "body", "envelopes", "envelope"
    )


def read_parts(responses_df: DataFrame, *subtypes: str) -> DataFrame:
    """Parse valid responses into one row per ``part`` with ``part_no``, optionally by subtype."""
    parts_df = explode_with_position(
        read_envelopes(responses_df), "parts", "part_no", "part"
    )
    return (
        parts_df.filter(col("part.subtype").isin(*subtypes)) if subtypes else parts_df
    )
