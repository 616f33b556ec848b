"""Decode native replies and envelopes into flat, typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when, zeroifnull

from askloom.functions import messages as msg
from askloom.functions import summaries
from askloom.functions.columns import exclude_from_codegen, item_count
from askloom.functions.parts import describe_part, preview_data
from askloom.functions.text import preview_text
from askloom.operators.joins import lookup
from askloom.schemas import MESSAGE_KEY
from askloom.sources.responses import parse_responses, unnest_envelopes

# Length of the hosted endpoint's text previews, in code points.
EVENT_PREVIEW_LENGTH = 200

_ENVELOPE_LABEL_SQL = (
    "decode(kind, 'task', 'TASK', 'statusUpdate', 'STATUS', 'ARTIFACT')"
)

_ENVELOPE_SUMMARY_SQL = """CASE
    WHEN subtype IS NULL THEN concat_ws(' ',
        'Task', task_id, CASE WHEN label = 'TASK' THEN 'opens as' WHEN is_final THEN 'ends as'
            ELSE 'goes on as' END, coalesce(state, 'unknown'))
    ELSE concat_ws(' ', subtype, IF(label = 'STATUS', 'in a status', 'in artifact'), artifact_name)
        || ': ' || coalesce(value, data_preview)
    END"""


def decode_replies(
    messages: DataFrame, keep_cols: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Decode each reply into typed columns. This is stateless, so it also supports streaming.

    ``name`` is the matched question, job id or result name. ``item_count`` counts text parts,
    datasources, result rows or image bytes. Anchors are counted only if the citation has a source.
    """
    num_items = msg.case_by_kind(
        text=f"zeroifnull(array_size({msg.TEXT}.parts))",
        data={
            "query": f"zeroifnull(array_size({msg.DATA}.query.datasources))",
            "result": f"zeroifnull(array_size({msg.RESULT}.data))",
        },
        chart={"result": f"zeroifnull(length({msg.CHART}.result.image.data))"},
    )
    num_sources = item_count(f"{msg.CITATION}.sources.id")
    num_anchors = when(
        num_sources > 0, item_count(f"{msg.CITATION}.anchors")
    ).otherwise(0)
    return messages.filter(msg.is_reply()).select(
        *keep_cols,
        exclude_from_codegen(zeroifnull("system_message.group_id")).alias("group_id"),
        msg.kind().alias("kind"),
        msg.sub_kind().alias("sub_kind"),
        msg.preview().alias("preview"),
        msg.name().alias("name"),
        num_items.cast("bigint").alias("item_count"),
        num_sources.alias("sources"),
        num_anchors.alias("anchors"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode replies into typed columns and deduplicate them."""
    return decode_replies(messages).distinct()


def compact_events(messages: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Build the hosted endpoint's ``event`` per distinct reply, optionally filtered by request."""
    event = struct(*msg.event_fields()).alias("event")
    replies = messages.filter(msg.is_reply()).select("request_id", *MESSAGE_KEY, event)
    if requests is not None:
        replies = lookup(
            replies, requests.select("request_id"), ["request_id"], "left_semi"
        )
    preview = preview_text("event.preview", EVENT_PREVIEW_LENGTH)
    return replies.withColumn(
        "event", col("event").withField("preview", preview)
    ).distinct()


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Flatten the compact event of each distinct reply into top-level columns."""
    events = compact_events(messages).select(*MESSAGE_KEY, "event.*")
    return events.withColumnsRenamed({"type": "event_type", "rows": "row_count"})


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return a human-readable ``summary``, ``head`` and ``line_count`` per distinct message."""
    summary_cols = (
        summaries.head().alias("head"),
        summaries.details().alias("details"),
    )
    deduped = messages.select(*MESSAGE_KEY, "request_id", *summary_cols).distinct()
    return deduped.selectExpr(
        *MESSAGE_KEY,
        "request_id",
        "head",
        "head || details AS summary",
        "CAST(array_size(split(details, chr(10))) AS bigint) AS line_count",
    )


def split_envelopes(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per envelope, each with its response's context id.

    A response without envelopes yields one row at position -1, of kind ``empty`` or ``unreadable``.
    """
    exploded = parse_responses(responses).selectExpr(
        "response_id",
        "context_id",
        "envelopes IS NOT NULL AS readable",
        "posexplode_outer(envelopes) AS (position, envelope)",
    )
    return exploded.selectExpr(
        "response_id",
        "coalesce(position, -1L) AS envelope_no",
        "coalesce(envelope.kind, IF(readable, 'empty', 'unreadable')) AS kind",
        "envelope.task_id",
        "envelope.state",
        "context_id",
    ).distinct()


def describe_envelopes(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per task, bare status or part, with a ``summary``."""
    envelopes = unnest_envelopes(parsed).filter("is_bare OR array_size(parts) > 0")
    exploded = envelopes.selectExpr("*", "posexplode_outer(parts) AS (position, part)")
    with_value = exploded.withColumn(
        "value", when(~col("is_bare"), describe_part("part"))
    )
    flattened = with_value.select(
        "response_id",
        "envelope_no",
        expr("coalesce(position, 0L) AS part_no"),
        expr(f"{_ENVELOPE_LABEL_SQL} AS label"),
        expr("IF(is_bare, state, NULL) AS state"),
        expr("IF(is_bare AND kind = 'statusUpdate', is_final, NULL) AS is_final"),
        "artifact_name",
        expr("IF(is_bare, NULL, coalesce(part.subtype, '?')) AS subtype"),
        "value",
        when(isnull("value"), preview_data("part")).alias("data_preview"),
        "task_id",
    )
    return flattened.withColumn("summary", expr(_ENVELOPE_SUMMARY_SQL)).drop("task_id")


def decode_envelopes(responses: DataFrame) -> DataFrame:
    """Decode each distinct parseable response into one typed row per task, bare status or part."""
    return describe_envelopes(parse_responses(responses)).drop("summary").distinct()
