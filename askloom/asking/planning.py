"""Plan a table of questions on the executors, looking up the values they mention in the data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnull,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    when,
)

from askloom.asking.binding import Holder
from askloom.asking.composing import compose
from askloom.asking.grammar import Declined
from askloom.asking.guides import Context
from askloom.asking.memory import ConversationMemory
from askloom.asking.probes import PLAN_SCHEMA, plan_id, build_plan_rows
from askloom.asking.reading import read
from askloom.asking.words import Lexicon
from askloom.operators.analytics import unpivot_as_text
from askloom.operators.joins import lookup
from askloom.operators.sql_checks import RefusedStatement, bound_tables, checked_query
from askloom.operators.substrings import join_on_substring
from askloom.sizing import repartition_across_cores
from askloom.sources.bindings import Bindings, scan_table
from askloom.sources.tables import local_table
from askloom.sources.workspace import map_concurrently, stage, stage_and_measure
from askloom.workers import map_rows

_ASKED = ("question", "history", "table_name")
_PLANNED = f"""_key string, question string, history string, table_name string,
    status string, reason string, state string, wanted array<struct<table string, text string>>,
    sql_query string, template string, plan_id bigint, plans array<{PLAN_SCHEMA}>"""
_LITERAL = re.compile(r"'(?:[^'\\]|\\.)*'|(?<![\w`])-?[0-9.]+(?![\w`])")


class PlanningResult(NamedTuple):
    """The per-question ``outcomes`` and the distinct ``plans`` to pass to ``run_plans``."""

    outcomes: DataFrame
    plans: DataFrame


def plan_questions(
    questions: DataFrame, context: Context, tables: Bindings
) -> PlanningResult:
    """Add each ``question``'s ``status``, with its ``sql_query`` and ``plan_id`` or a ``reason``.

    The status is ``answered``, ``not_understood`` or ``no_referent``. Input rows may include a
    target ``table_name`` and a ``history`` in ``ConversationMemory`` format; the output ``state``
    carries that history to the next turn. Each distinct question is parsed once, and again after
    the value lookup if it mentions values. Statements that differ only in their literals share a
    template, and Spark's parser validates one statement per template.
    """
    inputs = [
        col(n) if n in questions.columns else lit(None).cast("string") for n in _ASKED
    ]
    key = sha2(array_join(array(*(sha2(text, 256) for text in inputs)), ",", ""), 256)
    distinct_questions = questions.select(key, *inputs).toDF("_key", *_ASKED).distinct()
    first_pass = _build_plans(
        distinct_questions.withColumn("holders", lit(None)), context
    )
    planned, unresolved_count = stage_and_measure(first_pass, "plans", count("wanted"))
    if unresolved_count:
        unresolved = planned.filter("wanted IS NOT NULL")
        with_matches = unresolved.join(
            _find_value_columns(unresolved, context, tables), "_key", "left"
        )
        second_pass_input = with_matches.select(
            "_key", *_ASKED, coalesce("holders", array()).alias("holders")
        )
        planned = planned.filter("wanted IS NULL").union(
            stage(_build_plans(second_pass_input, context), "plans")
        )
    planned = _validate_plans(planned, tables)
    outcomes = planned.select(
        "_key", "status", "reason", "sql_query", "plan_id", "state"
    )
    plans = planned.filter("plan_id IS NOT NULL").select(inline("plans"))
    return PlanningResult(
        lookup(questions.withColumn("_key", key), outcomes, ["_key"]).drop("_key"),
        plans.dropDuplicates(["plan_id"]),
    )


def classify_questions(questions: DataFrame, context: Context) -> DataFrame:
    """Parse each ``question`` and add the ``readable``, ``refers_back`` and ``repeats`` flags."""

    def classify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        lexicon = Lexicon(context)
        for (question,) in rows:
            try:
                parsed = read(question, lexicon)
                yield question, True, parsed.reference is not None, parsed.repeats
            except Declined:
                yield question, False, False, False

    schema = "question string, readable boolean, refers_back boolean, repeats boolean"
    classified = map_rows(
        repartition_across_cores(questions.select("question").distinct()),
        classify_partition,
        schema,
    )
    return lookup(
        questions, stage(classified, "question_kinds"), ["question"], null_safe=True
    )


def _build_plans(asked: DataFrame, context: Context) -> DataFrame:
    def plan_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        lexicon = Lexicon(context)
        for *input_values, column_matches in rows:
            row = dict(zip(("_key", *_ASKED), input_values))
            column_matches = column_matches and [
                Holder(**match) for match in column_matches
            ]
            yield row | _plan_question(row, column_matches, context, lexicon)

    return map_rows(repartition_across_cores(asked), plan_partition, _PLANNED)


def _plan_question(
    row: dict, column_matches: list[Holder] | None, context: Context, lexicon: Lexicon
) -> dict:
    memory = ConversationMemory(row["history"])
    try:
        plan = compose(
            row["question"], context, lexicon, memory, column_matches, row["table_name"]
        )
    except Declined as error:
        return {
            "status": error.status,
            "reason": str(error),
            "state": memory.unchanged(),
        }
    if plan.wanted:
        return {"wanted": sorted(plan.wanted)}
    return {
        "status": "answered",
        "state": plan.state,
        "sql_query": plan.ranking.sql,
        "template": _LITERAL.sub("?", plan.ranking.sql),
        "plan_id": plan_id(plan.ranking),
        "plans": list(build_plan_rows(plan.ranking)),
    }


def _find_value_columns(
    unresolved: DataFrame, context: Context, tables: Bindings
) -> DataFrame:
    """Find the columns containing each question's values, scanning only the referenced tables."""
    spark = unresolved.sparkSession
    search_terms = unresolved.select("_key", inline("wanted"))
    scans = (
        unpivot_as_text(
            scan_table(spark, name, tables), columns, lit(name).alias("table")
        )
        for (name,) in search_terms.select("table").distinct().collect()
        if (columns := context.guides[name].dimensions)
    )
    empty_df = local_table(spark, [], "table string, column string, value string")
    cells = reduce(DataFrame.union, scans, empty_df).withColumn("value", lower("value"))
    column_matches = (
        join_on_substring(cells, search_terms, ["table"])
        .groupBy("table", "text", "column")
        .agg(
            bool_or(_normalize_words("value").contains(_normalize_words("text"))).alias(
                "as_words"
            )
        )
    )
    matched_terms = lookup(
        search_terms, stage(column_matches, "holders"), ["table", "text"], "inner"
    )
    return matched_terms.groupBy("_key").agg(
        collect_list(struct(*Holder._fields)).alias("holders")
    )


def _normalize_words(text: str) -> Column:
    return regexp_replace(concat(lit(" "), text, lit(" ")), r"[^\p{L}\p{N}]+", " ")


def _validate_plans(planned: DataFrame, tables: Bindings) -> DataFrame:
    """Decline questions whose SQL is not a single valid, read-only query over the tables."""
    spark = planned.sparkSession
    examples = (
        planned.groupBy("template").agg(F.min("sql_query").alias("sql_query")).dropna()
    )
    with bound_tables(spark, tables):
        results = map_concurrently(
            spark, partial(_get_rejection, spark, tables), examples.toLocalIterator()
        )
        rejections = list(filter(None, results))
    if not rejections:
        return planned
    rejected_templates = local_table(
        spark, rejections, "template string, refusal string"
    )
    is_valid = isnull("refusal")
    return lookup(planned, rejected_templates, ["template"]).withColumns(
        {
            "status": when(is_valid, col("status")).otherwise(Declined.status),
            "reason": coalesce("refusal", "reason"),
            **{
                name: when(is_valid, col(name))
                for name in ("sql_query", "plan_id", "state")
            },
        }
    )


def _get_rejection(spark: SparkSession, tables: Bindings, example: Row) -> dict | None:
    try:
        checked_query(spark, example.sql_query, tables)
    except RefusedStatement as error:
        return {"template": example.template, "refusal": str(error)}
    return None
