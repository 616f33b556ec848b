"""Generate key insights and follow-up suggestions for answered turns.

Every insight is quoted or computed from the log, so it never makes unsupported claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    when,
)

from askloom.functions import messages as msg
from askloom.functions.columns import explode_with_position
from askloom.functions.text import collapse_whitespace, format_template, preview_text
from askloom.operators.analytics import top_per_group
from askloom.operators.joins import lookup
from askloom.operators.turns import with_turn_numbers
from askloom.sources.workspace import stage

_FIELDS = f"{msg.RESULT}.schema.fields"

# Use the result's first string field as the dimension and its last non-string field as the measure.
_CHOSEN_FIELDS_SQL = f"""named_struct(
    'label', get(filter({_FIELDS}, field -> field.type_ = 'STRING'), 0).name,
    'number', try_element_at(filter({_FIELDS}, field -> field.type_ != 'STRING'), -1))"""

_POINTS_SQL = f"""transform({msg.RESULT}.data, row -> named_struct(
    'value', nanvl(try_cast(row[chosen.number.name] AS double), NULL),
    'label', IF(row[chosen.label] = '', NULL, row[chosen.label])))"""

# Only sum integer measures; others may be averages, which are not additive.
_RESULT_STATS_SQL = """named_struct(
    'dimension', translate(chosen.label, '_', ' '),
    'measure', chosen.number.name,
    'row_count', zeroifnull(array_size(points)),
    'leaders', slice(sort_array(points, false), 1, 2),
    'named', slice(filter(
        sort_array(points, false).label, name -> NOT array_contains(placeholders, name)), 1, 2),
    'total', IF(chosen.number.type_ = 'INTEGER',
        aggregate(points.value, 0D, (so_far, value) -> so_far + zeroifnull(value)), NULL),
    'unlabelled', IF(chosen.label IS NULL, 0, size(filter(points, p -> p.label IS NULL))))"""


def generate_insights_and_suggestions(
    messages: DataFrame, min_conversations: int = 3, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Return one row per insight or suggested question for each turn with a final response.

    Insights report the top row, its share of the total and the runner-up from the turn's last
    result, or quote the answer if there is no result. Suggestions drill down into the top labels,
    excluding ``placeholders``. They also include the most common follow-up to the same question,
    if it occurs in at least ``min_conversations`` conversations.
    """
    with_placeholders = messages.withColumn("placeholders", lit(["", *placeholders]))
    turns = stage(_summarize_turns(with_placeholders), "turn_outlines")
    next_questions = _find_most_common_next_question(turns, min_conversations)
    answered = lookup(
        turns.filter("answer IS NOT NULL"), next_questions, ["wording"]
    ).selectExpr(
        "*",
        "figures.*",
        "get(figures.leaders, 0) AS leader",
        "get(figures.leaders, 1) AS runner_up",
    )
    texts_by_kind = create_map(
        lit("insight"), _build_insights(), lit("suggestion"), _build_suggestions()
    )
    exploded = answered.select(
        "conv_id", "turn_no", explode(texts_by_kind).alias("kind", "texts")
    )
    return explode_with_position(exploded, "texts", "item_no", "text").drop("texts")


def _build_insights() -> Column:
    def format_number(value: str) -> Column:
        return expr(f"format_number({value}, '#,##0.##')")

    def format_label(struct_col: str) -> Column:
        label = col(f"{struct_col}.label")
        return coalesce(
            format_template('"{label}"', label=label), lit("An unlabelled row")
        )

    percent = expr(
        "IF(row_count > 1, round(try_divide(100 * leader.value, total), 1), NULL)"
    )
    share = format_template(
        ", {percent}% of the total over {row_count} rows", percent=percent
    )
    params = {
        "first": format_label("leader"),
        "second": format_label("runner_up"),
        "value": format_number("leader.value"),
        "gap": format_number("leader.value - runner_up.value"),
        "share": coalesce(share, lit("")),
    }
    scalar_case = when(
        isnull("dimension"),
        format_template("The answer is {measure} = {value}.", **params),
    )
    tie_case = when(
        expr("leader.value = runner_up.value"),
        format_template("{second} ties.", **params),
    )
    missing_label_text = format_template(
        "The {dimension} is missing in {unlabelled} of the rows."
    )
    return _non_null_or_default(
        when(col("row_count") == 0, "The query returned no rows."),
        scalar_case.otherwise(
            format_template("{first} leads with {measure} = {value}{share}.", **params)
        ),
        tie_case.otherwise(
            format_template("{second} follows, {gap} behind.", **params)
        ),
        when(col("unlabelled") > 0, missing_label_text),
        otherwise=format_template('The answer was "{answer}".'),
    )


def _build_suggestions() -> Column:
    top_labels = {"first": get("named", 0), "second": get("named", 1)}
    return _non_null_or_default(
        format_template(
            'Show more detail for the {dimension} "{first}".', **top_labels
        ),
        format_template('Compare "{first}" with "{second}".', **top_labels),
        when(
            col("unlabelled") > 0, format_template("Which records have no {dimension}?")
        ),
        col("usual_next"),
        otherwise=lit("How does that break down by category?"),
    )


def _non_null_or_default(*texts: Column, otherwise: Column) -> Column:
    non_null_texts = array_compact(array(*texts))
    return when(array_size(non_null_texts) > 0, non_null_texts).otherwise(
        array(otherwise)
    )


def _summarize_turns(messages: DataFrame) -> DataFrame:
    """Return each turn's question, a preview of its first answer and stats for its last result."""
    is_answer = msg.is_answer()
    is_result = msg.is_result()
    stats_sql = _let(
        "chosen", _CHOSEN_FIELDS_SQL, _let("points", _POINTS_SQL, _RESULT_STATS_SQL)
    )
    turn_messages = with_turn_numbers(
        messages,
        is_answer | is_result,
        collapse_whitespace("user_message.text").alias("question"),
        when(is_answer, preview_text(msg.concat_text_parts(" "))).alias("answer"),
        when(is_result, expr(stats_sql)).alias("figures"),
    )
    return (
        turn_messages.filter("turn_no > 0")
        .groupBy("conv_id", "turn_no")
        .agg(
            F.max("question").alias("question"),
            lower(F.max("question")).alias("wording"),
            expr("min_by(answer, IF(answer IS NULL, NULL, seq)) AS answer"),
            expr("max_by(figures, IF(figures IS NULL, NULL, seq)) AS figures"),
        )
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _find_most_common_next_question(
    turns: DataFrame, min_conversations: int
) -> DataFrame:
    """Find each question's most common follow-up by conversation count, ignoring repeats."""
    pair_cols = ("wording", "usual_next")
    next_turns = turns.selectExpr(
        "conv_id", "turn_no - 1 AS turn_no", "question AS usual_next"
    )
    transitions = turns.join(next_turns, ["conv_id", "turn_no"])
    follow_ups = transitions.filter("lower(usual_next) NOT IN (wording, '')")
    counts = follow_ups.groupBy(*pair_cols).agg(
        count_distinct("conv_id").alias("support")
    )
    frequent_pairs = counts.filter(col("support") >= min_conversations)
    return top_per_group(frequent_pairs, ["wording"], "usual_next", "support").select(
        *pair_cols
    )
