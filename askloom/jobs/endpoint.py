"""Rebuild the hosted ask endpoint's responses from the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    left,
    length,
    lit,
    struct,
    to_json,
    when,
)

from askloom.functions.identity import with_identity
from askloom.functions.text import format_template
from askloom.operators.decoding import compact_events
from askloom.operators.ordered import get_block_id, concat_in_order
from askloom.sources.snapshots import Output, write_outputs
from askloom.sources.workspace import stage

# The endpoint falls back to this when a request has no question.
DEFAULT_QUESTION = "Which species of tree is most prevalent?"

# HTTP status and message, by reason, for requests rejected before they reach the service.
ERROR_RESPONSES = {
    "no_settings": (500, "The service needs a billing project and an agent."),
    "no_token": (400, "Running as the end user needs that user's token."),
    "no_target": (400, "Impersonation needs a target account."),
}


def rebuild_responses(
    requests: DataFrame, errors: DataFrame, messages: DataFrame, output_dir: str
) -> DataFrame:
    """Write one JSON line per hosted request to ``responses`` and return the ``report``.

    Settings are validated before identity. An exception produces status 502 with its ``error`` and
    discards any earlier replies. Only responses with status 200 include ``events``.
    """
    calls = _with_status(requests.filter("service IS NOT NULL"), errors)
    is_success = col("http_status") == 200
    events = _aggregate_events(compact_events(messages, calls.filter(is_success)))
    calls_with_events = calls.join(events, "request_id", "left").fillna(
        {"event_count": 0, "event_types": "", "events": ""}
    )
    responses = stage(calls_with_events, "responses")
    report = responses.select(
        "request_id",
        "question",
        "identity_mode",
        "http_status",
        expr("IF(http_status = 502, error, NULL) AS error_text"),
        *(
            when(is_success, col(name)).alias(name)
            for name in ("event_count", "event_types")
        ),
    )
    json_lines = Output(
        responses.select(_build_response_json(calls.columns, is_success)), "text"
    )
    return write_outputs(output_dir, report=report, responses=json_lines)["report"]


def _with_status(requests: DataFrame, errors: DataFrame) -> DataFrame:
    calls = with_identity(requests).select(
        "request_id",
        coalesce("question", lit(DEFAULT_QUESTION)).alias("question"),
        col("stated_mode").alias("identity_mode"),
        "agent",
        expr(
            "IF(billing_project != '' AND agent != '', problem, 'no_settings') AS refusal"
        ),
    )
    exceptions = (
        errors.filter("origin = 'exception'")
        .groupBy("request_id")
        .agg(expr("min(struct(ts, text IS NULL, text)) AS exception"))
    )
    rejection_statuses = [
        when(col("refusal") == reason, _build_status_struct(lit(status), lit(message)))
        for reason, (status, message) in ERROR_RESPONSES.items()
    ]
    service_status = _build_status_struct(
        expr("IF(exception IS NULL, 200, 502)"), col("exception.text")
    )
    joined = calls.distinct().join(exceptions, "request_id", "left")
    resolved = joined.withColumn(
        "verdict", coalesce(*rejection_statuses, service_status)
    )
    return resolved.select(
        "request_id", "question", "identity_mode", "agent", "verdict.*"
    )


def _build_status_struct(status: Column, error: Column) -> Column:
    return struct(status.alias("http_status"), error.alias("error"))


def _aggregate_events(events: DataFrame) -> DataFrame:
    """Count each request's events and concatenate their types and JSON in order, comma-separated."""

    def build_aggregates(order_by: list[str]) -> list[Column]:
        concat_exprs = (
            concat_in_order(name, order_by, ",").alias(name)
            for name in ("event_types", "events")
        )
        return [F.sum("event_count").alias("event_count"), *concat_exprs]

    serialized = events.withColumns(
        {
            "event_count": lit(1),
            "event_types": expr("coalesce(event.type, 'None')"),
            "events": to_json("event"),
            "block": get_block_id("seq"),
        }
    )
    partial_aggs = serialized.groupBy("request_id", "conv_id", "block").agg(
        *build_aggregates(["seq"])
    )
    return partial_aggs.groupBy("request_id").agg(
        *build_aggregates(["conv_id", "block"])
    )


def _build_response_json(fields: list[str], is_success: Column) -> Column:
    """Serialize a response to JSON. Events are already JSON, so they are inserted without parsing."""
    base_json = to_json(struct(*fields))
    json_prefix = left(base_json, length(base_json) - 1)
    return when(
        is_success,
        format_template('{opened},"events":[{events}]}}', opened=json_prefix),
    ).otherwise(base_json)
