"""Queries that answer natural-language questions by generating and running SQL.

``asked`` accepts arbitrary questions and ``bindings`` arbitrary tables; neither has to be known
in advance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, get, when

from askloom.functions.columns import explode_with_position
from askloom.jobs import questions
from askloom.jobs.conversations import hold_conversations
from askloom.plans.asking import samples
from askloom.plans.trees.table import TREE_GUIDE, tree_bindings
from askloom.sources.bindings import Bindings
from askloom.sources.tables import local_table, read_tables
from askloom.sources.workspace import new_staging_path


def answer_questions_on_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asked: Sequence[str] = samples.SIMPLE_QUESTIONS,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Answer questions with filters and limits, returning the first metric for each group."""
    bindings = bindings or samples.sample_bindings(
        data_dir, "orders", "part", "lineitem"
    )
    output_dir = output_dir or new_staging_path(spark, "answers")
    answers = questions.answer_questions(_numbered(spark, asked), bindings, output_dir)
    return answers.select(
        "question_no",
        "row_no",
        "status",
        _concat_labels_from(1, "label"),
        _first_value(),
    )


def answer_compound_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asked: Sequence[str] = samples.COMPOUND_QUESTIONS,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Answer questions involving top-N or shares per group, count filters, or multiple metrics.

    Returns one row per group and metric. Declined questions produce no rows; the reason is
    written to ``output_dir``.
    """
    bindings = bindings or samples.sample_bindings(data_dir, "orders", "part")
    output_dir = output_dir or new_staging_path(spark, "answers")
    answers = questions.answer_questions(_numbered(spark, asked), bindings, output_dir)
    metrics = explode_with_position(answers, "values", "figure_no", "value")
    return metrics.select("question_no", *_label_columns(), "figure_no", "value")


def answer_trend_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asked: Sequence[str] = samples.TREND_QUESTIONS,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Answer questions about calendar periods, medians and nth-ranked values.

    Returns one row per group and metric. ``row_no`` gives the group order, which is chronological
    for periods. Declined questions produce no rows; the reason is written to ``output_dir``.
    """
    bindings = bindings or samples.sample_bindings(data_dir, "orders", "lineitem")
    output_dir = output_dir or new_staging_path(spark, "answers")
    answers = questions.answer_questions(_numbered(spark, asked), bindings, output_dir)
    return _explode_figures(answers)


def answer_comparison_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asked: Sequence[str] = samples.COMPARISON_QUESTIONS,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Answer questions about growth, running totals, dispersion and above-average values.

    Returns one row per group and metric, with the group order in ``row_no``. Declined questions
    produce no rows; the reason is written to ``output_dir``.
    """
    bindings = bindings or samples.sample_bindings(
        data_dir, "orders", "lineitem", "part"
    )
    output_dir = output_dir or new_staging_path(spark, "answers")
    answers = questions.answer_questions(_numbered(spark, asked), bindings, output_dir)
    return _explode_figures(answers)


def answer_questions_across_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asked: Sequence[str] = samples.CROSS_TABLE_QUESTIONS,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Infer join keys and answer multi-table questions, returning each group's first metric."""
    bindings = bindings or samples.sample_bindings(data_dir, *samples.SALES_TABLES)
    output_dir = output_dir or new_staging_path(spark, "answers")
    answers = questions.answer_across_tables(
        _numbered(spark, asked), bindings, output_dir
    )
    return answers.select(
        "question_no", "status", _concat_labels_from(1, "label"), _first_value()
    )


def hold_conversations_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    asked: Sequence[Sequence[str]] = samples.CONVERSATIONS,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Hold conversations whose follow-ups refer to earlier answers, and store the transcripts.

    Given the same ``output_dir`` again, each list of new questions continues its conversation.
    """
    turns = [
        {"conversation_no": conversation_no, "turn_no": turn_no, "question": question}
        for conversation_no, conversation in enumerate(asked, start=1)
        for turn_no, question in enumerate(conversation, start=1)
    ]
    answers = hold_conversations(
        local_table(
            spark, turns, "conversation_no bigint, turn_no bigint, question string"
        ),
        bindings or samples.sample_bindings(data_dir, "orders"),
        output_dir or new_staging_path(spark, "conversations"),
    )
    return answers.select(
        "conversation_no", "turn_no", "status", *_label_columns(), _first_value()
    )


def answer_free_form_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate and run SQL for logged tree questions and follow-ups with no verified query."""
    log_names = ("chat_requests", "chat_messages", "a2a_responses")
    tables = read_tables(
        spark, data_dir, *log_names, "agents", "conversation_bindings", "trees"
    )
    output_dir = output_dir or new_staging_path(spark, "free_form_answers")
    return questions.answer_logged_questions(*tables, TREE_GUIDE, output_dir)


def propose_verified_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bindings: Bindings | None = None,
    min_frequency: int = 2,
) -> DataFrame:
    """Propose an entry for each frequent question cluster missing from an agent's catalog."""
    return questions.propose_verified_queries(
        *read_tables(spark, data_dir, "chat_requests", "agents"),
        bindings or tree_bindings(data_dir),
        output_dir or new_staging_path(spark, "proposals"),
        min_frequency,
        guides=[TREE_GUIDE],
    ).drop("reason")


def _numbered(spark: SparkSession, asked: Sequence[str]) -> DataFrame:
    rows = [
        {"question_no": n, "question": text} for n, text in enumerate(asked, start=1)
    ]
    return local_table(spark, rows, "question_no bigint, question string")


def _concat_labels_from(start: int, name: str) -> Column:
    """Concatenate the labels from the 1-based position ``start`` onward."""
    labels = F.slice("labels", start, array_size("labels"))
    concatenated = when(array_size(labels) > 1, array_join(labels, " / ", "(none)"))
    return concatenated.otherwise(get(labels, 0)).alias(name)


def _label_columns() -> list[Column]:
    return [get("labels", 0).alias("label"), _concat_labels_from(2, "sublabel")]


def _explode_figures(answers: DataFrame) -> DataFrame:
    metrics = explode_with_position(answers, "values", "figure_no", "value")
    return metrics.select(
        "question_no", "row_no", *_label_columns(), "figure_no", "value"
    )


def _first_value() -> Column:
    return get("values", 0).alias("value")
