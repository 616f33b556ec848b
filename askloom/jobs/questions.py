"""Jobs that generate and run SQL for natural-language questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from askloom.asking.evaluation import run_plans
from askloom.asking.guides import Context, TableGuide, discover_context
from askloom.asking.logged import build_logged_histories
from askloom.asking.planning import plan_questions
from askloom.operators.joins import lookup, tiled_join
from askloom.operators.links import (
    ForeignKey,
    collect_accepted_foreign_keys,
    discover_foreign_keys,
)
from askloom.operators.questions import find_uncovered_question_clusters
from askloom.operators.verified import match_in_context
from askloom.sources.bindings import Bindings, open_tables
from askloom.sources.snapshots import write_outputs, write_snapshot
from askloom.sources.workspace import stage

_LOGGED_REQUEST_COLUMNS = """request_id question inline_context agent conv_id table_name transport ts""".split()


def answer_questions(
    questions: DataFrame,
    tables: Bindings,
    output_dir: str,
    links: Sequence[ForeignKey] = (),
) -> DataFrame:
    """Answer each (``question_no``, ``question``) row from the matching bound table.

    No table metadata is needed other than ``links``, the foreign keys that queries may join on.
    Writes ``questions``, each ``answered`` with its SQL or ``declined`` with a ``reason``. Writes
    and returns ``answers``: one row per group with its ``labels`` and ``values``, or a single row
    for a declined question.
    """
    spark = questions.sparkSession
    tables = open_tables(spark, tables)
    context = discover_context(spark, tables, links)
    outcomes, plans = plan_questions(
        questions.select("question_no", "question"), context, tables
    )
    status_expr = "IF(plan_id IS NULL, 'declined', 'answered') AS status"
    planned = outcomes.selectExpr(
        "question_no", "question", status_expr, "reason", "sql_query", "plan_id"
    )
    planned = write_snapshot(planned, f"{output_dir}/questions")
    rows = tiled_join(planned, run_plans(plans, tables), ["plan_id"])
    answers = rows.unionByName(
        planned.filter("plan_id IS NULL"), allowMissingColumns=True
    )
    return write_snapshot(
        answers.fillna(0, ["row_no"]).drop("plan_id"), f"{output_dir}/answers"
    )


def answer_across_tables(
    questions: DataFrame, tables: Bindings, output_dir: str
) -> DataFrame:
    """Discover foreign keys, write them to ``links``, and use them to answer the questions."""
    tables = open_tables(questions.sparkSession, tables)
    report = write_snapshot(discover_foreign_keys(tables), f"{output_dir}/links")
    return answer_questions(
        questions, tables, output_dir, collect_accepted_foreign_keys(report)
    )


def answer_logged_questions(
    requests: DataFrame,
    messages: DataFrame,
    responses: DataFrame,
    agents: DataFrame,
    conversation_bindings: DataFrame,
    table: DataFrame,
    guide: TableGuide,
    output_dir: str,
) -> DataFrame:
    """Generate SQL for requests without a verified match, then write and return the ``answers``.

    Each request is either ``answered`` or declined with a ``reason`` and a status of
    ``other_table``, ``not_understood`` or ``no_referent``. The full result of each distinct query
    is written to ``results``; an answer includes only the first row.
    """
    tables = {guide.name: table}
    matches = match_in_context(
        requests.select(_LOGGED_REQUEST_COLUMNS).distinct(),
        agents,
        conversation_bindings,
    )
    is_target_table = col("table_name").eqNullSafe(guide.name)
    logged = matches.withColumn(
        "question", when(is_target_table, col("question"))
    ).drop("sql_query")
    logged = stage(logged, "requests")
    unmatched = logged.filter("NOT matched").select(
        "request_id", "question", is_target_table.alias("fits")
    )
    histories = build_logged_histories(logged, messages, responses, guide)
    questions = stage(unmatched.join(histories, "request_id", "left"), "questions")
    outcomes, plans = plan_questions(questions, Context({guide.name: guide}), tables)

    statements = outcomes.select("plan_id", "sql_query").dropna().distinct()
    results = lookup(run_plans(plans, tables), statements, ["plan_id"])
    results = write_snapshot(results, f"{output_dir}/results")
    summaries = results.groupBy("plan_id").agg(
        count("*").alias("row_count"),
        expr("min_by(struct(labels, values), row_no) AS lead"),
    )
    answers = lookup(outcomes, summaries, ["plan_id"]).selectExpr(
        "request_id",
        "IF(fits, status, 'other_table') AS status",
        "IF(fits, reason, 'It is about another table') AS reason",
        "sql_query",
        "IF(sql_query IS NULL, NULL, zeroifnull(row_count)) AS row_count",
        "nullif(array_join(lead.labels, ' / ', '(none)'), '') AS first_label",
        "lead.values[0] AS first_value",
    )
    return write_snapshot(answers, f"{output_dir}/answers")


def propose_verified_queries(
    requests: DataFrame,
    agents: DataFrame,
    tables: Bindings,
    output_dir: str,
    min_asks: int = 2,
    guides: Sequence[TableGuide] = (),
) -> DataFrame:
    """Draft SQL for each question cluster not covered by an agent's catalog.

    Writes and returns ``proposals``, each with status ``drafted``, ``declined`` or ``unbound`` (no
    table is bound). ``drafts`` holds each agent's new entries in the catalog format, and
    ``undrafted`` holds the remaining proposals with their reasons. The catalog is not modified.
    """
    spark = requests.sparkSession
    tables = open_tables(spark, tables)
    clusters = stage(
        find_uncovered_question_clusters(requests, agents, min_asks), "families"
    )
    is_bound = coalesce(col("table_name").isin(list(tables)), lit(False))
    context = discover_context(spark, tables, guides=guides)
    planned = plan_questions(
        clusters.filter(is_bound), context, tables
    ).outcomes.selectExpr(
        *clusters.columns,
        "IF(sql_query IS NULL, 'declined', 'drafted') AS status",
        *("sql_query", "reason"),
    )
    unbound = clusters.filter(~is_bound).selectExpr(
        "*", "'unbound'", "NULL", "'No table is bound'"
    )
    proposals = write_snapshot(planned.union(unbound), f"{output_dir}/proposals")
    entry_expr = (
        "struct(question AS natural_language_question, sql_query) AS example_query"
    )
    write_outputs(
        output_dir,
        drafts=proposals.filter("status = 'drafted'").selectExpr(
            "agent", "asks", entry_expr
        ),
        undrafted=proposals.filter("status != 'drafted'").drop("sql_query"),
    )
    return proposals
