"""Follow-up questions resolve identically on both transports. All conversations are synthetic."""

from __future__ import annotations

import pytest

from askloom.plans.asking.queries import answer_free_form_questions
from askloom.plans.conversations.queries import (
    query_lineage,
    suggest_followup_questions,
)
from askloom.plans.envelopes.queries import a2a_result_lineage
from askloom.plans.questions import queries
from askloom.plans.trees.table import TREES
from askloom.sources.snapshots import read_snapshot
from tests import builders as b
from tests.comparing import collect_sorted

TREE_ROWS = [
    *[("Unlisted ::", "Town", "1")] * 4,
    ("Oak", "Town", "10"),
    ("Oak", "Town", "20"),
    ("Oak", "Yard", " "),
    ("Elm", "Yard", "4"),
    ("Fir", "Yard", None),
]
RANKING_SQL = f"SELECT species, count(*) AS n FROM `{TREES}` GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3"
RANKING_TURN = (
    "Which species is most prevalent?",
    "species n",
    [("Unlisted ::", "4.0"), ("Oak", "5")],
)
BREAKDOWN_TURN = (
    "Break down the trees by species and caretaker",
    "species care_taker",
    [("Oak", "Town")],
)
MEAN_DBH_TURN = ("What is the mean dbh per species?", "species mean", [("Oak", "15")])
CARETAKER_RANKING_TURN = ("Rank the caretakers", "care_taker n", [("Town", "6")])
FOLLOW_UP_TURN = (
    "For that top species, who manages the most?",
    "care_taker n",
    [("Town", "2")],
)

# Each case is (prior turns, question, expected (row count, first label, first value)).
CASES = [
    ([RANKING_TURN], FOLLOW_UP_TURN[0], (1, "Town", 2)),
    (
        [RANKING_TURN, FOLLOW_UP_TURN],
        "What is the average DBH of those trees?",
        (1, None, 15),
    ),
    ([BREAKDOWN_TURN], "Split the first one by care taker", (2, "Town", 2)),
    ([BREAKDOWN_TURN], "Does care taker matter for the one on top?", (2, "Town", 2)),
    (
        [BREAKDOWN_TURN],
        "Within that leading species, who looks after most of them?",
        (1, "Town", 2),
    ),
    ([MEAN_DBH_TURN], "Same again, but only for the winner", (1, "Oak", 15)),
    ([MEAN_DBH_TURN], "The same per caretaker", (2, "Town", 34 / 6)),
    ([RANKING_TURN], "How many trees are there that lack a dbh?", (1, None, 2)),
    ([RANKING_TURN], "How many of those have a dbh over 12?", (1, None, 1)),
    ([CARETAKER_RANKING_TURN], "Split the first one by care taker", (None, None, None)),
    (
        [CARETAKER_RANKING_TURN],
        "What is the mean dbh of that species?",
        (None, None, None),
    ),
    ([RANKING_TURN, ("Why?", "", [])], "Same again", (None, None, None)),
    ([], "Which caretaker manages the most species?", (1, "Yard", 3)),
    ([], "Find blank dbh entries by care taker", (2, "Yard", 2)),
    ([], "How many Oak trees are there?", (1, None, 3)),
    ([], "How large is dbh on average, species by species?", (4, "Oak", 15)),
    ([], "Where is dbh missing per caretaker?", (2, "Yard", 2)),
    ([], "Top two species", (2, "Unlisted ::", 4)),
    ([], "What is the largest dbh?", (1, None, 20)),
]
TRANSPORTS = ("native", "a2a")


def request_id(transport, case_no, turn_no):
    return 1000 * TRANSPORTS.index(transport) + 10 * case_no + turn_no


def build_native_turn(req_id, conv_id, question, columns, rows):
    sql_message = (
        b.matched(question, RANKING_SQL)
        if question == RANKING_TURN[0]
        else b.generated("SELECT 1")
    )
    result = b.result(
        "r",
        " ".join(f"{c}:{'FLOAT' if c == 'n' else 'STRING'}" for c in columns),
        *rows,
    )
    replies = b.query(b.TREES_REF), sql_message, b.job("j"), result, b.answer("Done.")
    return b.conversation(
        conv_id,
        b.user_message(question),
        *replies,
        start=10 * req_id,
        request_id=req_id,
    )


def build_a2a_turn(req_id, conv_id, question, columns, rows):
    is_verified = question == RANKING_TURN[0]
    markdown_table = "\n".join(
        f"| {' | '.join(row)} |" for row in [columns, ["---"] * len(columns), *rows]
    )
    parts = [
        b.part(
            "query_datasource",
            data=dict(zip(("projectId", "datasetId", "tableId"), TREES.split("."))),
        ),
        (
            b.part("matched_query_sql", RANKING_SQL)
            if is_verified
            else b.part("generated_sql", "")
        ),
        b.part("big_query_job", data={"jobId": "j"}),
    ]
    context_id = f"projects/p/locations/global/conversations/{conv_id}"
    thought = b.status(
        "t",
        b.part("thought", "Running a query"),
        b.part("thought", "Executing: SELECT 1"),
    )
    result = b.artifact(
        "t", "a", b.part("result_name", "r"), b.part("result_data", markdown_table)
    )
    return [
        b.response(
            f"{req_id}a",
            req_id,
            [thought, b.artifact("t", "a", *parts, contextId=context_id)],
        ),
        b.response(f"{req_id}b", req_id, [result]),
    ]


@pytest.fixture(scope="module")
def chats(spark, tmp_path_factory):
    requests, messages, responses = [], [], []
    for case_no, (prior_turns, last_question, _) in enumerate(CASES):
        for turn_no, (question, columns, rows) in enumerate(
            [*prior_turns, (last_question, "", [])]
        ):
            native_id, a2a_id = (
                request_id(transport, case_no, turn_no) for transport in TRANSPORTS
            )
            requests += [b.request(native_id, question=question)]
            requests += [b.request(a2a_id, question=question, transport="a2a")]
            messages += build_native_turn(
                native_id, f"c{case_no}", question, columns.split(), rows
            )
            responses += build_a2a_turn(
                a2a_id, f"c{case_no}", question, columns.split(), rows
            )
    tree_columns = ("tree_id", "species", "care_taker", "dbh")
    return b.write_tables(
        tmp_path_factory.mktemp("chats"),
        trees=[dict(zip(tree_columns, (n, *row))) for n, row in enumerate(TREE_ROWS)],
        chat_requests=requests,
        chat_messages=messages,
        a2a_responses=responses,
    )


def test_each_question_is_answered_correctly_or_declined(spark, chats):
    answers = {
        row.request_id: row
        for row in answer_free_form_questions(spark, chats).collect()
    }
    for transport in TRANSPORTS:
        actual = [
            answers[request_id(transport, n, len(case[0]))]
            for n, case in enumerate(CASES)
        ]
        assert [row[-3:] for row in actual] == [expected for *_, expected in CASES]
        assert {row.status for row in actual if row.row_count is None} == {
            "no_referent"
        }


def test_follow_ups_skip_placeholder_and_accumulate_filters(spark, chats, out):
    answers = queries.answer_followups_job(spark, chats, out).filter(
        "conversation IN ('c1', 'c9')"
    )
    assert collect_sorted(answers) == [
        row
        for transport in TRANSPORTS
        for row in [
            (request_id(transport, 1, 1), transport, "c1", "Oak", None, "Town", 3, 15),
            (
                request_id(transport, 1, 2),
                transport,
                "c1",
                "Oak",
                "Town",
                "Town",
                2,
                15,
            ),
            (
                request_id(transport, 9, 1),
                transport,
                "c9",
                None,
                None,
                None,
                None,
                None,
            ),
        ]
    ]


def test_lineage_matches_across_transports(spark, chats):
    columns = (
        "result_name",
        "row_count",
        "source_tables",
        "sql_origin",
        "sql_text",
        "job_id",
    )
    a2a_lineage = a2a_result_lineage(spark, chats)
    assert collect_sorted(a2a_lineage, *columns) == collect_sorted(
        query_lineage(spark, chats), *columns
    )
    assert collect_sorted(
        a2a_lineage.filter("request_id IN (1010, 1011)"), *columns, "sql_recovered"
    ) == [
        ("r", 1, TREES, "generated", "SELECT 1", "j", True),
        ("r", 2, TREES, "matched", RANKING_SQL, "j", False),
    ]


def test_suggestions_exclude_placeholder_values(spark, chats):
    suggestions = suggest_followup_questions(spark, chats).filter(
        "kind = 'suggestion' AND conv_id = 'c0'"
    )
    texts = [text for (text,) in collect_sorted(suggestions, "text")]
    assert 'Show more detail for the species "Oak".' in texts
    assert not any("Unlisted" in text for text in texts)


def test_replay_reports_only_mismatched_cells(unaided_spark, tmp_path, out):
    sql = "VALUES ('Oak', 120), (NULL, 3), (' Elm', 1) AS t(species, n)"
    logged_rows = [("Oak", "120.0", "x"), ("", "3.1", "")]
    markdown_table = "| species | n | n |\n|-|\n| Oak | 120.0000000001 | 7 |\n| | three |\n| Elm | 1 |"
    parts = b.part("matched_query_sql", f"```sql\n{sql}\n```"), b.part(
        "result_data", markdown_table
    )
    messages = b.conversation(
        "c",
        *(
            b.matched("q", sql),
            b.result("r", "species:STRING n:INTEGER note:STRING", *logged_rows),
        ),
        *(b.matched("q", "DROP TABLE t"), b.result("r", "")),
        *(b.matched("q", None), b.result("r", "")),
        *(b.generated(sql), b.result("r", "")),
    )
    responses = [b.response("e", 1, [b.artifact("t", "a", *parts)])] * 2
    data_dir = b.write_tables(
        tmp_path, chat_messages=messages * 2, a2a_responses=responses
    )
    report = queries.replayed_versus_logged_results(unaided_spark, data_dir, out)
    assert collect_sorted(report.drop("transport", "part_no")) == [
        ("c", 1, 0, "note", "only_logged", "x", None, None),
        ("c", 1, 1, "n", "changed", "3.1", None, 3),
        ("c", 1, 1, "note", "only_logged", "", None, None),
        ("c", 1, 1, "species", "changed", "", None, None),
        ("c", 1, 2, "n", "only_replayed", None, None, 1),
        ("c", 1, 2, "species", "only_replayed", None, " Elm", None),
        ("c", 3, -1, "", "not_replayed", None, None, None),
        ("c", 5, -1, "", "not_replayed", None, None, None),
        ("e", 0, 1, "n", "changed", "three", None, 3),
    ]
    assert collect_sorted(
        read_snapshot(unaided_spark, f"{out}/refused"), "sql_query"
    ) == [("DROP TABLE t",)]
