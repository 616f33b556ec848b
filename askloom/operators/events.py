"""Normalize both wire formats into a single event log.

Each event has a source location (``transport``, ``source_id``, ``message_no``, ``part_no``), an
``event_kind`` and ``text``. Where applicable, it also has a request, conversation, turn, timestamp,
extracted SQL, tables and row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    transform,
    when,
)

from askloom.functions import messages as msg
from askloom.functions import parts
from askloom.functions.columns import explode_with_position
from askloom.functions.names import conversation_ids
from askloom.functions.text import extract_sql
from askloom.operators.ordered import running
from askloom.operators.transports import ENVELOPE_PLACE, NATIVE_PLACE
from askloom.schemas import MESSAGE_KEY
from askloom.sources.responses import parse_responses

_EVENT_COLUMNS = (
    "part_no",
    "event_kind",
    "text",
    "request_id",
    "conv_id",
    "turn_no",
    "ts",
    "sql_text",
    "tables",
    "row_count",
)

# Maps subtype prefixes to event kinds. Parts that share a prefix are merged into one event.
_MERGED_EVENT_KINDS = {
    "query_": "query",
    "matched_query": "matched_query",
    "big_query_job": "job",
    "result_": "result",
}


def unify_transports(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the events from native messages and envelope responses under a common schema."""
    return extract_native_events(messages).unionByName(
        extract_envelope_events(responses)
    )


def extract_native_events(messages: DataFrame) -> DataFrame:
    """Extract one event per question, text part, data, chart or error message."""
    event_kind = msg.case_by_kind(
        user="'question'",
        text=f"lower({msg.TEXT}.text_type)",
        data={
            "query": "'query'",
            "generated_sql": "'generated_sql'",
            "matched_query": "'matched_query'",
            "big_query_job": "'job'",
            "result": "'result'",
        },
        chart={"query": "'chart_query'", "result": "'chart_result'"},
        error="'error'",
    )
    message_text = msg.case_by_kind(
        user="user_message.text",
        data={"generated_sql": f"{msg.DATA}.generated_sql"},
        error=msg.ERROR_TEXT,
    )
    text_or_name = coalesce(message_text, msg.name())
    texts = when(msg.is_reply("text"), col(f"{msg.TEXT}.parts")).otherwise(
        array(text_or_name)
    )
    classified_messages = messages.select(
        *MESSAGE_KEY,
        "request_id",
        "ts",
        event_kind.alias("event_kind"),
        msg.is_question().alias("is_question"),
        texts.alias("texts"),
        msg.sql_text().alias("sql_text"),
        when(msg.is_reply("data", "query"), msg.datasource_names()).alias("tables"),
        when(msg.is_result(), msg.result_rows()).alias("row_count"),
    )
    event_messages = classified_messages.filter("event_kind IS NOT NULL").distinct()
    numbered_messages = running(
        event_messages, ["conv_id"], "seq", totals={"turn_no": col("is_question")}
    )
    events = explode_with_position(
        numbered_messages.withColumn("sql_text", extract_sql("sql_text")),
        "texts",
        "part_no",
        "text",
    )
    return events.selectExpr(*NATIVE_PLACE, *_EVENT_COLUMNS)


def extract_envelope_events(responses: DataFrame) -> DataFrame:
    """Extract events for each response's question (at position -1), task states and parts.

    Within an envelope, parts describing a query, matched query, job or result are merged into one
    event per kind.
    """
    *_, conv_id = conversation_ids("context_id")
    # Prepend a null envelope as a placeholder for the question, so bodies are parsed only once.
    padded_envelopes_sql = "array_prepend(coalesce(envelopes, array()), NULL)"
    envelopes = parse_responses(responses).select(
        "response_id",
        "request_id",
        "question",
        conv_id,
        expr("CAST(turn_no AS bigint) AS turn_no"),
        expr("ingest_ts AS ts"),
        expr(f"posexplode({padded_envelopes_sql}) AS (position, envelope)"),
    )
    merged_kind_cases = " ".join(
        f"WHEN startswith(part.subtype, '{prefix}') THEN '{kind}'"
        for prefix, kind in _MERGED_EVENT_KINDS.items()
    )
    event_rows = (
        envelopes.selectExpr("*", "position - 1L AS envelope_no", "envelope.*")
        .filter("envelope_no = -1 OR is_bare OR array_size(parts) > 0")
        .selectExpr(
            "*", f"transform(parts, part -> CASE {merged_kind_cases} END) AS folds"
        )
        .selectExpr("*", "posexplode_outer(folds) AS (index, fold)")
        .filter("fold IS NULL OR array_position(folds, fold) = index + 1")
        .selectExpr("*", "get(parts, index) AS part", "coalesce(index, 0L) AS part_no")
    )
    event_kind = """CASE WHEN envelope_no = -1 THEN 'question' WHEN is_bare THEN 'task_state'
        ELSE coalesce(fold, part.subtype, '?') END"""
    events = event_rows.withColumns(
        {"event_kind": expr(event_kind), **_envelope_content()}
    )
    return events.selectExpr(*ENVELOPE_PLACE, *_EVENT_COLUMNS).distinct()


def _envelope_content() -> dict[str, Column]:
    """Build the text, SQL, tables and row count columns for an envelope event."""
    is_query, is_matched_query, is_job, is_result = (
        col("fold") == kind for kind in _MERGED_EVENT_KINDS.values()
    )

    def get_part_text(subtype: str) -> Column:
        return parts.first_part("parts", subtype)["text"]

    unmerged_text_sql = "CASE WHEN envelope_no = -1 THEN question WHEN is_bare THEN state ELSE part.text END"
    text = (
        when(isnull("fold"), expr(unmerged_text_sql))
        .when(is_matched_query, get_part_text("matched_query_question"))
        .when(is_job, parts.first_part("parts", "big_query_job")["data"]["jobId"])
        .when(is_result, get_part_text("result_name"))
    )
    generated_sql = expr("IF(part.subtype = 'generated_sql', part.text, NULL)")
    datasource_parts = expr("filter(parts, part -> part.subtype = 'query_datasource')")
    table_line_count = array_size(
        parts.extract_markdown_table_lines(get_part_text("result_data"))
    )
    return {
        "text": text,
        "sql_text": extract_sql(
            when(is_matched_query, get_part_text("matched_query_sql")).otherwise(
                generated_sql
            )
        ),
        "tables": when(is_query, transform(datasource_parts, parts.table_name)),
        "row_count": when(
            is_result, greatest(table_line_count - 2, lit(0)).cast("bigint")
        ),
    }
