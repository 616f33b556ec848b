"""Tests that follow-ups use their own conversation's stored answers. Chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict

from askloom.asking.tree import STORED_RESULTS_TABLE
from askloom.jobs.conversations import hold_conversations
from askloom.sources.segments import SegmentStore
from askloom.sources.tables import local_table
from tests.test_any_table import assert_answers_match_sql

LAMPS = """VALUES ('North', 'Arc', 40), ('North', 'Arc', 50), ('North', 'Globe', 60),
    (NULL, 'Globe', 70), (NULL, NULL, 80), ('Quay', 'Arc', 900) AS t(ward, model, watts)"""


def run_conversations(spark, conversations, tables, output_dir):
    """Return answer rows (None if declined) and SQL, both keyed by (conversation_no, turn_no)."""
    turns = [
        {"conversation_no": conversation_no, "turn_no": turn_no, "question": question}
        for conversation_no, questions in conversations.items()
        for turn_no, question in enumerate(questions, start=1)
    ]
    turns_df = local_table(
        spark, turns, "conversation_no bigint, turn_no bigint, question string"
    )
    answers, statements = defaultdict(list), {}
    for row in (
        hold_conversations(turns_df, tables, output_dir).orderBy("row_no").collect()
    ):
        turn_key = row.conversation_no, row.turn_no
        answers[turn_key] = (
            None if row.reason else [*answers[turn_key], (*row.labels, *row.values)]
        )
        statements[turn_key] = row.sql_query
    return answers, statements


def test_references_resolve_multiple_values_within_own_conversation(spark, out):
    conversations = {
        1: {
            "Top 3 wards": [("North", 3), (None, 2), ("Quay", 1)],
            "Split the second one by model": [(None, "Globe", 1), (None, None, 1)],
            "Same for the other two": [
                ("North", "Arc", 2),
                ("North", "Globe", 1),
                ("Quay", "Arc", 1),
            ],
            "Total watts of all three together": [(1200,)],
        },
        2: {
            "Top 2 models with watts under 100": [("Arc", 2), ("Globe", 2)],
            "What colour are they?": None,
            "Which of them has the highest mean watts?": [("Globe", 65)],
            "And the third one?": None,
        },
        3: {
            "How many of those are there?": None,
            "How many Arc lamps are there?": [(3,)],
            "And by ward?": [("North", 2), ("Quay", 1)],
            "What is their largest watts?": [("Quay", 900), ("North", 50)],
        },
        4: {
            "Total depth per site": [(str(n), n) for n in range(79, -1, -1)],
            "Total depth of the last 3 together": [(3,)],
        },
    }
    wells_df = spark.range(80).selectExpr("string(id) AS site", "id AS depth")
    tables = {"a.b.lamps": spark.sql(LAMPS), "a.b.wells": wells_df}
    answers, statements = run_conversations(spark, conversations, tables, out)
    assert answers == {
        (conversation_no, turn_no): rows
        for conversation_no, turns in conversations.items()
        for turn_no, rows in enumerate(turns.values(), start=1)
    }
    assert (
        "ward IS NULL" in statements[1, 2] and STORED_RESULTS_TABLE in statements[4, 2]
    )
    assert_answers_match_sql(spark, answers, statements)


def test_resumes_from_stored_answer_and_reruns_are_idempotent(spark, out):
    for _ in range(2):
        run_conversations(
            spark,
            {1: ["Top ward"], 2: ["Top model"]},
            {"a.b.lamps": spark.sql(LAMPS)},
            out,
        )
    filtered_df = spark.sql(LAMPS).filter("watts >= 60")
    answers, _ = run_conversations(
        spark, {1: ["Total watts of that ward"]}, {"a.b.lamps": filtered_df}, out
    )
    assert answers == {(1, 1): [("North", 3)], (1, 2): [("North", 60)]}
    assert SegmentStore(spark, f"{out}/transcripts").read("turns").count() == 3
