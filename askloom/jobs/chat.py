"""Jobs that process chat logs, one per chat mode.

Each job writes the message log in the requested ``form`` (parsed or verbatim) and returns its
``report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from askloom.functions import messages as msg
from askloom.functions.columns import item_count
from askloom.functions.json_text import with_json
from askloom.functions.text import preview_text
from askloom.jobs.catalog import replace_agents
from askloom.jobs.transcripts import validate_output_form, message_log
from askloom.operators import activity
from askloom.operators.catalog import BINDING_COLUMNS, insert_missing
from askloom.operators.decoding import describe_envelopes
from askloom.operators.joins import deduplicate_log, lookup
from askloom.schemas import CONTEXT, MESSAGE_KEY
from askloom.sources.responses import body_text, parse_responses
from askloom.sources.snapshots import Output, write_outputs
from askloom.sources.workspace import stage


def process_inline_chats(
    requests: DataFrame, messages: DataFrame, output_dir: str, form: str = "parsed"
) -> DataFrame:
    """Report on native requests with an inline context and write their ``replies``.

    A valid context is a JSON object that lists at least one table. Requests with an invalid context
    are also written to ``bad_contexts``.
    """
    inline_requests = requests.filter(
        "transport = 'native' AND inline_context IS NOT NULL"
    )
    parsed = with_json(inline_requests, "context", "inline_context", CONTEXT)
    validated = parsed.withColumn("context_ok", item_count("context.tables") > 0)
    contexts = validated.select(
        "request_id",
        "context_ok",
        item_count("context.tables").alias("table_count"),
        item_count(expr("IF(context_ok, context.example_queries, NULL)")).alias(
            "query_count"
        ),
    )
    report = activity.with_activity(
        contexts.distinct(),
        messages,
        when(msg.is_answer(), preview_text(msg.concat_text_parts(" | "))).alias(
            "answer"
        ),
        expr(
            "min_by(answer, IF(answer IS NULL, NULL, struct(conv_id, seq))) AS answer"
        ),
    )
    bad_contexts = validated.filter("NOT context_ok").selectExpr(
        *requests.columns,
        "IF(context IS NULL, 'not a JSON object', 'no tables') AS reason",
    )
    return write_outputs(
        output_dir,
        report=report,
        replies=_build_reply_log(inline_requests, messages, form),
        bad_contexts=bad_contexts.distinct(),
    )["report"]


def process_agent_chats(
    agents: DataFrame,
    changes: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
    output_dir: str,
    form: str = "parsed",
) -> DataFrame:
    """Publish the ``agents``, then report on direct stateless chats and write their ``replies``."""
    stateless = requests.filter("""transport = 'native' AND agent IS NOT NULL
        AND service IS NULL AND inline_context IS NULL AND conv_id IS NULL""")
    replies = _build_reply_log(stateless, messages, form)
    published = replace_agents(agents, changes, output_dir).select(
        col("name").alias("agent"),
        item_count("published_context.example_queries").alias("query_count"),
    )
    resolved = lookup(
        stateless.select("request_id", "agent").distinct(), published, ["agent"]
    )
    report = activity.with_activity(
        resolved.selectExpr(
            "request_id",
            "agent",
            "query_count IS NOT NULL AS agent_found",
            "query_count",
        ),
        messages,
        when(msg.is_result(), msg.result_rows()).alias("result_rows"),
        F.sum("result_rows").alias("result_rows"),
    )
    outputs = write_outputs(
        output_dir, report=report.fillna({"result_rows": 0}), replies=replies
    )
    return outputs["report"]


def process_stateful_chats(
    agents: DataFrame,
    changes: DataFrame,
    bindings: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
    output_dir: str,
    form: str = "parsed",
) -> DataFrame:
    """Report on each server-side conversation used by native requests and write its ``history``.

    The ``agents`` are published first, and missing ``conversation_bindings`` are created.
    """
    stateful = requests.filter("transport = 'native' AND conv_id IS NOT NULL")
    active_convs = stateful.groupBy("conv_id").agg(
        count_distinct("request_id").alias("requests"),
        expr("min_by(agent, IF(agent IS NULL, NULL, struct(ts, request_id))) AS agent"),
        F.min("ts").alias("created_at"),
    )
    conv_messages = lookup(
        messages, stateful.select("conv_id").distinct(), ["conv_id"], "left_semi"
    )
    history = message_log(conv_messages, form)
    required_bindings = active_convs.selectExpr(
        "conv_id", "array_compact(array(agent)) AS agents", "created_at"
    )
    all_bindings = insert_missing(
        bindings.select(*BINDING_COLUMNS), required_bindings, "conv_id"
    )
    published = replace_agents(agents, changes, output_dir)
    conversations = all_bindings.join(
        active_convs.select("conv_id", "requests"), "conv_id"
    ).selectExpr("conv_id", "created", "get(agents, 0) AS agent", "requests")
    states = activity.conversation_state(
        activity.select_state_fields(conv_messages).dropDuplicates(MESSAGE_KEY)
    )
    count_cols = ["messages", "turns", "matches"]
    known_agents = published.selectExpr("name AS agent", "true AS agent_found")
    report = (
        lookup(conversations, known_agents, ["agent"])
        .join(states, "conv_id", "left")
        .fillna({"agent_found": False, **dict.fromkeys(count_cols, 0)})
        .select(
            "conv_id",
            "created",
            "agent",
            "agent_found",
            "requests",
            *count_cols,
            "last_question",
        )
    )
    outputs = write_outputs(
        output_dir, report=report, history=history, conversation_bindings=all_bindings
    )
    return outputs["report"]


def process_envelope_chats(
    responses: DataFrame, output_dir: str, form: str = "parsed"
) -> DataFrame:
    """Report on each distinct envelope response and write the valid ``responses``.

    Bodies that fail to parse are written to ``quarantine`` as raw bytes. Each body is parsed once.
    """
    is_verbatim = validate_output_form(form) == "verbatim"
    parsed = parse_responses(deduplicate_log(responses, "response_id"))
    if not is_verbatim:
        parsed = parsed.withColumn("body", expr("IF(envelopes IS NULL, body, NULL)"))
    parsed = stage(parsed, "responses")
    valid = parsed.filter("envelopes IS NOT NULL")
    if is_verbatim:
        output = Output(
            valid.select(*responses.columns).withColumn("body", body_text()), "json"
        )
    else:
        output = Output(describe_envelopes(valid))
    return write_outputs(
        output_dir,
        report=activity.summarize_responses(parsed),
        responses=output,
        quarantine=parsed.filter("envelopes IS NULL").select(*responses.columns),
    )["report"]


def _build_reply_log(requests: DataFrame, messages: DataFrame, form: str) -> Output:
    request_ids = requests.select("request_id").distinct()
    return message_log(
        lookup(
            messages.filter(msg.is_reply()), request_ids, ["request_id"], "left_semi"
        ),
        form,
    )
