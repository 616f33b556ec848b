"""Answer multi-turn conversations using the source tables and the results of earlier turns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from askloom.asking.evaluation import run_plans
from askloom.asking.guides import Context, discover_context
from askloom.asking.memory import MAX_REMEMBERED_ROWS
from askloom.asking.planning import classify_questions, plan_questions
from askloom.asking.tree import STORED_RESULTS_TABLE
from askloom.operators.joins import lookup, tiled_join
from askloom.operators.ordered import running
from askloom.sources.bindings import Bindings, open_tables
from askloom.sources.segments import SegmentContents, SegmentStore
from askloom.sources.workspace import stage, stage_and_measure

_TURN_KEYS = ["conversation_no", "turn_no"]
_TRANSCRIPT_SCHEMAS = {
    "turns": """conversation_no bigint, turn_no bigint, question string, status string,
        reason string, sql_query string, row_count bigint, history string""",
    "results": """conversation_no bigint, turn_no bigint, answer_id bigint, row_no bigint,
        labels array<string>, values array<double>""",
}


def hold_conversations(
    questions: DataFrame, tables: Bindings, output_dir: str
) -> DataFrame:
    """Answer each ``question`` in ``turn_no`` order within its ``conversation_no``.

    Transcripts are appended to the ``turns`` and ``results`` tables of the store in ``output_dir``.
    New questions are numbered after the conversation's last stored turn. A question already stored
    under the same turn number is skipped. Returns all turns of the input conversations, with one
    row per result row, or a single row with the ``reason`` for a declined turn.

    A standalone question starts a topic, and follow-ups refer to answers within that topic. All
    topics are processed in lockstep, so the tables are read once per step of the longest topic.
    """
    spark = questions.sparkSession
    tables = open_tables(spark, tables)
    store = SegmentStore(spark, f"{output_dir}/transcripts", _TRANSCRIPT_SCHEMAS)
    deduplicated = (
        questions.dropna(subset=_TURN_KEYS)
        .groupBy(*_TURN_KEYS)
        .agg(F.min("question").alias("question"))
    )
    conversations = stage(
        deduplicated.select("conversation_no").distinct(), "conversations"
    )

    def read_stored(table: str) -> DataFrame:
        return lookup(
            store.read(table).drop("segment"),
            conversations,
            ["conversation_no"],
            "left_semi",
        )

    context = discover_context(spark, tables)
    new_turns, last_step = _schedule_turns(deduplicated, read_stored("turns"), context)
    if last_step is not None:
        turns = [read_stored("turns")]
        results = [read_stored("results")]
        for step in range(last_step + 1):
            step_tables = {
                **tables,
                STORED_RESULTS_TABLE: reduce(DataFrame.unionByName, results),
            }
            step_turns, rows = _answer_step(
                new_turns.filter(f"step = {step}"), turns[-1], context, step_tables
            )
            turns.append(step_turns)
            results.append(rows)
        new_rows = (
            reduce(DataFrame.unionByName, batches[1:]) for batches in (turns, results)
        )
        store.append(SegmentContents(dict(zip(_TRANSCRIPT_SCHEMAS, new_rows))))
        store.merge()
    transcript = read_stored("turns").drop("history", "row_count")
    rows = lookup(read_stored("results").drop("answer_id"), transcript, _TURN_KEYS)
    return rows.unionByName(
        transcript.filter("status = 'declined'"), allowMissingColumns=True
    )


def _schedule_turns(
    questions: DataFrame, stored_turns: DataFrame, context: Context
) -> tuple[DataFrame, int | None]:
    """Return the new turns with their final ``turn_no`` and topic ``step``, and the maximum step."""
    existing = stored_turns.select(questions.columns)
    new_turns = lookup(
        questions, existing, questions.columns, "left_anti", null_safe=True
    )
    last_turns = stored_turns.groupBy("conversation_no").agg(
        F.max("turn_no").alias("last_no")
    )
    ranked = running(new_turns, _TURN_KEYS[:1], "turn_no", totals={"arrival": lit(1)})
    numbered = lookup(ranked, last_turns, _TURN_KEYS[:1]).selectExpr(
        "conversation_no",
        "zeroifnull(last_no) + arrival AS turn_no",
        "question",
        "arrival",
    )
    classified = classify_questions(stage(numbered, "turns"), context)
    starts_topic = expr("arrival = 1 OR readable AND NOT (refers_back OR repeats)")
    topics = running(
        classified,
        _TURN_KEYS[:1],
        "turn_no",
        latest={"opened": when(starts_topic, col("turn_no"))},
    )
    steps = topics.selectExpr(*_TURN_KEYS, "question", "turn_no - opened AS step")
    return stage_and_measure(steps, "steps", F.max("step"))


def _answer_step(
    questions: DataFrame, previous_turns: DataFrame, context: Context, tables: Bindings
) -> tuple[DataFrame, DataFrame]:
    """Return the turns and results for one step, using the history in ``previous_turns``."""
    histories = previous_turns.selectExpr(
        "conversation_no", "turn_no + 1 AS turn_no", "history"
    )
    outcomes, plans = plan_questions(
        questions.join(histories, _TURN_KEYS, "left"), context, tables
    )
    answers = run_plans(plans, tables, tables[STORED_RESULTS_TABLE])
    answer_id = xxhash64(*_TURN_KEYS).alias("answer_id")
    results = tiled_join(answers, outcomes.select(*_TURN_KEYS, "plan_id"), ["plan_id"])
    results = stage(
        results.select(*_TURN_KEYS, answer_id, "row_no", "labels", "values"), "results"
    )

    history_row = when(col("row_no") < MAX_REMEMBERED_ROWS, struct("row_no", "labels"))
    summaries = results.groupBy(*_TURN_KEYS).agg(
        count("*").alias("size"),
        sort_array(collect_list(history_row))["labels"].alias("rows"),
    )
    outcome = struct(answer_id, "size", "rows").alias("outcome")
    turns = outcomes.join(summaries, _TURN_KEYS, "left").select(
        *_TURN_KEYS,
        "question",
        expr("IF(plan_id IS NULL, 'declined', 'answered') AS status"),
        *("reason", "sql_query"),
        expr("IF(plan_id IS NULL, NULL, zeroifnull(size)) AS row_count"),
        to_json(struct("state", outcome)).alias("history"),
    )
    return stage(turns, "answered_turns"), results
