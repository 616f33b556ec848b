"""Compact conversation history by replacing older turns with short summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from askloom.functions import messages as msg
from askloom.functions.text import format_template, null_if_empty, preview_text
from askloom.operators.joins import lookup
from askloom.operators.turns import with_turn_numbers
from askloom.sources.workspace import stage

_QUOTE_LENGTH = 80
_THEMES_PER_SPAN = 3
_SPAN_KEYS = ["conv_id", "span"]

_FIRST_ROW_SQL = f"""IF(array_size({msg.RESULT}.data) > 0,
    concat_ws(', ', transform({msg.RESULT}.schema.fields,
        field -> field.name || '=' || get({msg.RESULT}.data, 0)[field.name])),
    'no rows')"""


def summarize_older_turns(messages: DataFrame, keep_turns: int = 2) -> DataFrame:
    """Build the history for each conversation's next request: summaries, then verbatim turns.

    The last ``keep_turns`` turns are kept verbatim. Going back from those, summaries of bounded
    length cover 2, 4, 8, ... turns each, so the history grows logarithmically with the conversation.
    A summary keeps the first and last question and the first row of the last result, which
    follow-ups rely on. Summaries of more than two turns also list the top three recurring questions
    or findings. ``source_bytes`` is the size of the questions and answers that a row represents.
    """
    turn_texts = stage(_extract_turn_texts(messages), "turn_texts")
    turn_counts = turn_texts.groupBy("conv_id").agg(
        F.max("turn_no").alias("turn_count")
    )
    age = col("turn_count") - col("turn_no") - keep_turns
    with_age = lookup(turn_texts, turn_counts, ["conv_id"]).withColumn("age", age)
    recent = with_age.filter("age < 0 AND finding IS NULL").selectExpr(
        "conv_id",
        "seq",
        "turn_no AS first_turn",
        "turn_no AS last_turn",
        "IF(is_question, 'user', 'agent') AS speaker",
        "text",
        "coalesce(octet_length(text), 0L) AS source_bytes",
    )
    spans = _aggregate_turn_spans(with_age.filter("age >= 0"))
    summaries = spans.withColumns(
        {"speaker": lit("summary"), "text": _format_summary()}
    )
    return recent.unionByName(summaries.select(*recent.columns))


def _extract_turn_texts(messages: DataFrame) -> DataFrame:
    """Extract question and answer ``text``, and each result's first-row preview as ``finding``."""
    is_question = msg.is_question()
    is_answer = msg.is_answer()
    is_result = msg.is_result()
    text = when(is_question, col("user_message.text")).when(
        is_answer, msg.concat_text_parts("\n")
    )
    finding = when(is_result, preview_text(expr(_FIRST_ROW_SQL), _QUOTE_LENGTH))
    return with_turn_numbers(
        messages, is_answer | is_result, text.alias("text"), finding.alias("finding")
    )


def _aggregate_turn_spans(older_turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per span, bucketed by the bit length of ``age + 2``."""
    previews = older_turns.withColumns(
        {
            "quote": preview_text("text", _QUOTE_LENGTH),
            "span": expr("length(bin(age + 2))"),
        }
    )
    spans = previews.groupBy(_SPAN_KEYS).agg(
        F.min("seq").alias("seq"),
        F.min("turn_no").alias("first_turn"),
        F.max("turn_no").alias("last_turn"),
        expr("min_by(quote, IF(is_question, seq, NULL)) AS first_question"),
        expr("max_by(quote, IF(is_question, seq, NULL)) AS last_question"),
        expr("max_by(quote, IF(is_question OR quote IS NULL, NULL, seq)) AS answer"),
        expr("max_by(finding, IF(finding IS NULL, NULL, seq)) AS finding"),
        expr("coalesce(sum(octet_length(text)), 0) AS source_bytes"),
    )
    return spans.join(_extract_themes(previews), _SPAN_KEYS, "left")


def _extract_themes(previews: DataFrame) -> DataFrame:
    """List each span's most repeated questions and findings as ``themes``, latest first on ties."""
    theme = when(col("is_question"), format_template('"{quote}"')).otherwise(
        col("finding")
    )
    occurrences = previews.select(
        *_SPAN_KEYS, "seq", null_if_empty(theme).alias("theme")
    ).dropna(subset="theme")
    counts = occurrences.groupBy(*_SPAN_KEYS, "theme").agg(
        count("*").alias("times"), F.max("seq").alias("latest")
    )
    frequency_window = Window.partitionBy(_SPAN_KEYS).orderBy(
        desc("times"), desc("latest")
    )
    ranked = counts.filter("times > 1").withColumn(
        "place", row_number().over(frequency_window)
    )
    entry = struct("place", format_template("{theme} ({times} times)").alias("text"))
    themes = array_join(sort_array(collect_list(entry)).text, "; ").alias("themes")
    return (
        ranked.filter(col("place") <= _THEMES_PER_SPAN).groupBy(_SPAN_KEYS).agg(themes)
    )


def _format_summary() -> Column:
    single_turn_label = when(
        expr("first_turn = last_turn"), format_template("Turn {first_turn}:")
    )
    questions_differ = expr("last_question IS DISTINCT FROM first_question")
    return concat_ws(
        " ",
        single_turn_label.otherwise(format_template("Turns {first_turn}-{last_turn}:")),
        format_template('Asked "{first_question}".'),
        when(questions_differ, format_template('Last asked "{last_question}".')),
        coalesce(
            format_template("Found {finding}."), format_template('Answered "{answer}".')
        ),
        when(
            expr("last_turn - first_turn > 1"), format_template("Recurring: {themes}.")
        ),
    )
