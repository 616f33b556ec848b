"""Conversation history per question: its size, replay cost and use in follow-up queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    sha2,
    unhex,
    when,
)

from askloom.functions import messages as msg
from askloom.operators.analytics import count_by
from askloom.operators.joins import lookup, tiled_join
from askloom.operators.ordered import running
from askloom.operators.turns import select_turn_messages, with_turn_numbers
from askloom.schemas import MESSAGE_KEY
from askloom.sizing import spread
from askloom.sources.workspace import stage

_POSITIONS_PER_BIN = 64


def compute_history_lengths(messages: DataFrame) -> DataFrame:
    """Count the messages, compacted messages and text bytes that precede each question."""
    text_bytes = msg.case_by_kind(
        user="octet_length(user_message.text)",
        text=f"octet_length(concat_ws('', {msg.TEXT}.parts))",
    )
    columns = (msg.is_answer().alias("is_answer"), text_bytes.alias("text_bytes"))
    totals = {
        "earlier_turns": col("is_question"),
        "history_len": lit(1),
        "compact_len": expr("is_question OR is_answer"),
        "history_bytes": col("text_bytes"),
    }
    turn_messages = select_turn_messages(messages, lit(True), *columns)
    running_totals = running(
        turn_messages, ["conv_id"], "seq", totals=totals, include_current=False
    )
    return running_totals.filter("is_question").selectExpr(
        *MESSAGE_KEY,
        "earlier_turns + 1 AS turn_no",
        "history_len",
        "compact_len",
        "history_bytes",
    )


def replay_history(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per payload message for each question that has a matching request.

    With client-side history, each request resends the full transcript so far, so the output is
    quadratic in the conversation length. With server-side history, only the question is sent.
    """
    distinct_messages = messages.select(
        *MESSAGE_KEY, "request_id", msg.kind().alias("kind")
    ).distinct()
    numbered_messages = running(
        distinct_messages,
        ["conv_id"],
        "seq",
        totals={"position": lit(1)},
        include_current=False,
    )
    transcript = stage(numbered_messages.drop("block"), "transcript_positions")
    history_ownership = _classify_history_ownership(requests)
    questions = lookup(
        transcript.filter("kind = 'user'"), history_ownership, ["request_id"], "inner"
    )
    spans = questions.selectExpr(
        "conv_id",
        "seq AS question_seq",
        "IF(client_held, 0, position) AS first_position",
        "position AS last_position",
    )
    payloads = _range_join_messages(spans, transcript.drop("request_id"))
    return payloads.select("conv_id", "question_seq", "payload_no", "seq", "kind")


def compute_replay_cost(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute how much history clients resend per turn and the fraction compaction would save."""
    questions = (
        messages.filter(msg.is_question()).select(*MESSAGE_KEY, "request_id").distinct()
    )
    replay_questions = lookup(
        questions,
        _classify_history_ownership(requests).filter("client_held"),
        ["request_id"],
        "inner",
    )
    costs = (
        compute_history_lengths(messages)
        .join(replay_questions, list(MESSAGE_KEY))
        .groupBy("turn_no")
        .agg(
            count("*").alias("questions"),
            F.sum("history_len").alias("messages_resent"),
            F.sum("history_bytes").alias("text_bytes_resent"),
            F.sum("compact_len").alias("compact_messages"),
        )
    )
    return costs.selectExpr(
        "*", "1 - try_divide(compact_messages, messages_resent) AS share_saved"
    )


def spoken_messages(messages: DataFrame) -> DataFrame:
    """Return only questions and final responses, with ``turn_no``, ``speaker`` and full ``text``.

    ``position`` is the 1-based index among these messages within the conversation.
    """
    text = when(msg.is_question(), col("user_message.text")).otherwise(
        msg.concat_text_parts("\n")
    )
    turn_messages = select_turn_messages(messages, msg.is_answer(), text.alias("text"))
    totals = {"turn_no": col("is_question"), "position": lit(1)}
    return running(turn_messages, ["conv_id"], "seq", totals=totals).selectExpr(
        *MESSAGE_KEY,
        "turn_no",
        "position",
        "IF(is_question, 'user', 'agent') AS speaker",
        "text",
    )


def compact_history(messages: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Return each question preceded by the questions and final responses of earlier turns.

    ``max_turns`` is the number of preceding turns to retain; ``None`` retains all of them.
    """
    if max_turns is not None and max_turns < 0:
        raise ValueError("The number of turns to keep cannot be negative")
    transcript = stage(spoken_messages(messages), "spoken_messages")
    questions = transcript.filter("speaker = 'user'")
    spans = questions.selectExpr("conv_id", "turn_no", "position AS last_position")
    if max_turns is None:
        spans = spans.withColumn("first_position", lit(1))
    else:
        start_positions = questions.selectExpr(
            "conv_id",
            f"turn_no + {max_turns:d} AS turn_no",
            "position AS first_position",
        )
        spans = spans.join(start_positions, ["conv_id", "turn_no"], "left").fillna(
            {"first_position": 1}
        )
    payloads = _range_join_messages(spans, transcript.drop("turn_no"))
    return payloads.select("conv_id", "turn_no", "payload_no", "seq", "speaker", "text")


def assign_sequence_numbers(
    stored_messages: DataFrame, new_messages: DataFrame, order_col: str
) -> DataFrame:
    """Assign ``seq`` values to new messages, continuing from each conversation's stored maximum.

    ``order_col`` must be an integer column that is unique across ``new_messages``.
    ``stored_messages`` only needs to contain the last ``seq`` of each ``conv_id``.
    """
    last_seqs = stored_messages.groupBy("conv_id").agg(F.max("seq").alias("last_seq"))
    numbered_messages = running(
        new_messages, ["conv_id"], order_col, totals={"arrival_no": lit(1)}
    )
    joined = lookup(numbered_messages.drop("block"), last_seqs, ["conv_id"])
    seq = expr("coalesce(last_seq, -1) + arrival_no")
    return joined.withColumn("seq", seq).drop("last_seq", "arrival_no")


def history_carry_check(messages: DataFrame) -> DataFrame:
    """Check whether each follow-up's SQL carries over a value from the previous turn's results.

    Candidates are the string values in the previous turn's results. A candidate is carried over
    if it appears quoted in the turn's generated SQL and does not appear in the question.
    """
    turn_keys = ["conv_id", "turn_no"]
    is_generated_sql = msg.is_generated_sql()
    is_result = msg.is_result()
    turn_messages = with_turn_numbers(
        messages,
        is_generated_sql | is_result,
        lower("user_message.text").alias("question"),
        when(is_generated_sql, col(f"{msg.DATA}.generated_sql")).alias("sql_text"),
        when(is_result, _text_values()).alias("text_values"),
    )
    turn_messages = stage(turn_messages.filter("turn_no > 0"), "turn_contents")
    statements = turn_messages.filter("turn_no > 1 AND sql_text IS NOT NULL").select(
        *turn_keys, "sql_text"
    )
    follow_ups = statements.select(*turn_keys).distinct()
    previous_results = turn_messages.filter("text_values IS NOT NULL").withColumn(
        "turn_no", col("turn_no") + 1
    )
    matched_results = lookup(
        previous_results.select(*turn_keys, "seq", "text_values"),
        follow_ups,
        turn_keys,
        "left_semi",
    )
    candidates = matched_results.select(
        *turn_keys, explode("text_values").alias("value")
    ).distinct()
    questions = turn_messages.filter("is_question").select(*turn_keys, "question")
    quoted_values = lookup(
        _find_quoted_values(candidates, statements.distinct(), turn_keys),
        questions,
        turn_keys,
    )
    carryover_stats = (
        quoted_values.filter("contains(question, lower(value)) IS NOT TRUE")
        .groupBy(*turn_keys)
        .agg(count("*").alias("carried_values"), F.min("value").alias("first_value"))
    )
    return (
        follow_ups.join(
            count_by(candidates, turn_keys, "candidates"), turn_keys, "left"
        )
        .join(carryover_stats, turn_keys, "left")
        .fillna(0, ["candidates", "carried_values"])
        .selectExpr("*", "carried_values > 0 AS carried")
    )


def _classify_history_ownership(requests: DataFrame) -> DataFrame:
    """Flag requests without a server-side conversation as ``client_held``."""
    return requests.selectExpr(
        "request_id", "conv_id IS NULL AS client_held"
    ).distinct()


def _text_values() -> Column:
    """Return the distinct non-empty values of a result message's STRING fields."""
    return expr(
        f"""array_except(flatten(transform(
            filter({msg.RESULT}.schema.fields, field -> field.type_ = 'STRING'),
            field -> transform({msg.RESULT}.data, row -> row[field.name]))), array('', NULL))"""
    )


def _find_quoted_values(
    values: DataFrame, statements: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the values enclosed directly in matching quotes in a statement with the same keys.

    Statements are split on the quote character and joined on the resulting segments, which avoids
    comparing every value with every statement. Only values that contain the quote character need
    a lookup of the full SQL text, to verify the remainder after their first segment.
    """
    quote = explode(lit(["'", '"'])).alias("quote")
    value_prefixes = values.select("*", quote).selectExpr(
        "*", "split_part(value, quote, 1) AS stretch"
    )
    hashed_statements = statements.withColumn("statement", unhex(sha2("sql_text", 256)))
    inner_segments = expr("slice(pieces, 2, size(pieces) - 2)")
    segments = (
        hashed_statements.select("*", quote)
        .selectExpr(*keys, "statement", "quote", "split(sql_text, quote) AS pieces")
        .filter("array_size(pieces) > 2")
        .withColumn("stretch", explode(array_distinct(inner_segments)))
    )
    matches = tiled_join(
        value_prefixes, segments.drop("pieces"), [*keys, "quote", "stretch"]
    )
    partial_matches = lookup(
        matches.filter("value != stretch"),
        hashed_statements,
        [*keys, "statement"],
        "inner",
    )
    verified_matches = partial_matches.filter(
        "contains(sql_text, quote || value || quote)"
    ).drop("sql_text")
    return (
        matches.filter("value = stretch")
        .unionByName(verified_matches)
        .select(*keys, "value")
        .distinct()
    )


def _range_join_messages(spans: DataFrame, transcript: DataFrame) -> DataFrame:
    """Range-join each position span to its conversation's messages, numbered by ``payload_no``.

    Positions are binned and each span is exploded into the bins it overlaps. The resulting
    equi-join scales with the output size and distributes long conversations across many tasks.
    """
    bin_bounds = (
        f"{bound}_position DIV {_POSITIONS_PER_BIN}" for bound in ("first", "last")
    )
    binned_spans = spans.selectExpr(
        "*", f"explode(sequence({', '.join(bin_bounds)})) AS bin"
    )
    binned_messages = transcript.selectExpr(
        "*", f"position DIV {_POSITIONS_PER_BIN} AS bin"
    )
    return (
        spread(binned_spans, "conv_id", "bin")
        .join(binned_messages, ["conv_id", "bin"])
        .filter("position BETWEEN first_position AND last_position")
        .selectExpr("*", "position - first_position AS payload_no")
    )
