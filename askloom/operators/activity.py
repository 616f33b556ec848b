"""Aggregate logged activity by request, response and conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from askloom.functions import messages as msg
from askloom.functions.columns import item_count
from askloom.functions.names import conversation_ids
from askloom.functions.parts import first_part
from askloom.operators.joins import lookup
from askloom.operators.ordered import running
from askloom.schemas import MESSAGE_KEY
from askloom.sources.responses import parse_responses, response_parts
from askloom.sources.workspace import stage


def with_activity(
    requests: DataFrame, messages: DataFrame, message_col: Column, agg_expr: Column
) -> DataFrame:
    """Add ``history_len``, ``replies``, ``verified`` and a custom metric to deduplicated requests.

    ``history_len`` counts the conversation's messages before the request's first question. The
    custom metric is ``agg_expr``, an aggregate over the per-message column ``message_col``.
    """
    id_pairs = messages.select("request_id", "conv_id").distinct()
    matched_pairs = lookup(
        id_pairs, requests.select("request_id"), ["request_id"], "left_semi"
    )
    message_fields = messages.select(
        *MESSAGE_KEY,
        "request_id",
        msg.is_question().alias("is_question"),
        msg.is_match().alias("is_match"),
        message_col,
    )
    conversations = stage(matched_pairs.select("conv_id").distinct(), "conversations")
    deduped = lookup(message_fields, conversations, ["conv_id"], "left_semi").distinct()
    numbered = running(
        deduped, ["conv_id"], "seq", totals={"earlier": lit(1)}, include_current=False
    )
    activity = numbered.groupBy("request_id").agg(
        expr(
            "min(IF(is_question, struct(conv_id, seq, earlier), NULL)).earlier AS history_len"
        ),
        expr("count_if(NOT is_question) AS replies"),
        bool_or("is_match").alias("verified"),
        agg_expr,
    )
    return requests.join(activity, "request_id", "left").fillna(
        {"replies": 0, "verified": False}
    )


def select_state_fields(messages: DataFrame) -> DataFrame:
    """Select the message fields needed to compute conversation state."""
    result = struct(f"{msg.RESULT}.name", msg.result_rows().alias("row_count"))
    return messages.select(
        *MESSAGE_KEY,
        "user_message",
        msg.is_match().alias("is_match"),
        when(msg.is_result(), result).alias("result"),
    )


def conversation_state(state_fields: DataFrame) -> DataFrame:
    """Return the counts, last question and last result for each conversation.

    Expects deduplicated ``select_state_fields`` output. The state has a fixed size and depends on
    ``seq`` rather than arrival order, so this also works on streaming DataFrames.
    """
    states = state_fields.groupBy("conv_id").agg(
        count("*").alias("messages"),
        count("user_message").alias("turns"),
        count_if("is_match").alias("matches"),
        F.max("seq").alias("last_seq"),
        expr(
            "max_by(user_message.text, IF(user_message IS NULL, NULL, seq)) AS last_question"
        ),
        expr("max_by(result, IF(result IS NULL, NULL, seq)) AS result"),
    )
    last_result = (
        "result.name AS last_result_name",
        "result.row_count AS last_result_rows",
    )
    return states.selectExpr("*", *last_result).drop("result")


def summarize_responses(parsed: DataFrame) -> DataFrame:
    """Return the size, context id, final state and verified match of each parsed response."""
    match = first_part("parts", "matched_query_question")
    bare_envelopes = expr("filter(envelopes, e -> e.is_bare)")
    return parsed.withColumn("parts", response_parts()).select(
        "response_id",
        isnotnull("envelopes").alias("readable"),
        item_count("envelopes").alias("envelopes"),
        (item_count(bare_envelopes) + item_count("parts")).alias("lines"),
        "context_id",
        expr("get(filter(envelopes, e -> e.is_final), 0).state AS final_state"),
        match.isNotNull().alias("verified"),
        match["text"].alias("matched_question"),
    )


def summarize_response_threads(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per server-side conversation referenced by a response's context id.

    ``rejoined`` counts requests that specified that conversation, and ``strayed`` counts requests
    that specified a different one.
    """
    parsed = parse_responses(responses).select(
        *conversation_ids("context_id"),
        "request_id",
        "ingest_ts",
        "response_id",
        "question",
    )
    conversation_keys = parsed.columns[:3]
    deduped = parsed.filter("conv_id IS NOT NULL").distinct()
    turns = deduped.groupBy(*conversation_keys, "request_id").agg(
        count("*").alias("responses"),
        F.min(struct("ingest_ts", "response_id", "question")).alias("first"),
        F.max("ingest_ts").alias("last_ts"),
    )
    requested_convs = (
        requests.selectExpr("request_id", "conv_id AS asked_for").dropna().distinct()
    )
    return (
        lookup(turns, requested_convs, ["request_id"])
        .groupBy(*conversation_keys)
        .agg(
            F.sum("responses").alias("responses"),
            count("*").alias("turns"),
            expr("min(first).ingest_ts AS first_ts"),
            F.max("last_ts").alias("last_ts"),
            expr("min(first).question AS first_question"),
            expr("count_if(asked_for = conv_id) AS rejoined"),
            expr("count_if(asked_for != conv_id) AS strayed"),
        )
    )
