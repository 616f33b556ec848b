"""Questions without a verified query are either translated to equivalent SQL or declined.

All questions are synthetic.
"""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from askloom.asking import planning
from askloom.asking.guides import Context
from askloom.plans.asking.queries import (
    answer_free_form_questions,
    propose_verified_queries,
)
from askloom.plans.trees.queries import FEATURED_SPECIES
from askloom.plans.trees.table import TREE_GUIDE, TREES, tree_bindings
from askloom.sources.snapshots import read_snapshot
from askloom.sources.tables import read_table
from askloom.workers import map_rows
from tests import builders as b
from tests import odd_rows
from tests.comparing import collect_sorted

# Question -> expected (status, row count, first label, first value) on the edge-case trees table.
CASES = {
    "How many trees are on record?": ("answered", 1, None, 24),
    "Hello! Which species shows up most often?": ("answered", 1, "Unlisted ::", 8),
    "Rank each species by its number of trees": ("answered", 8, "Unlisted ::", 8),
    "Break down the trees by species and care taker.": (
        "answered",
        13,
        "Unlisted :: / Town",
        8,
    ),
    "mean dbh per caretaker": ("answered", 7, "～", 9999),
    "Who forgets to enter the dbh?": ("answered", 7, "Town", 2),
    "What legal status is most frequent?": ("answered", 1, "(none)", 24),
    "How many trees were planted in 2020?": ("not_understood", None, None, None),
    "Which species is missing?": ("not_understood", None, None, None),
    "How many species are there?": ("answered", 1, None, 7),
    "What is the total species?": ("not_understood", None, None, None),
    "Count most trees": ("not_understood", None, None, None),
    "Show the trees": ("not_understood", None, None, None),
    None: ("not_understood", None, None, None),
    "Same again, but only for the winner.": ("no_referent", None, None, None),
}


def test_answers_follow_ups_and_declined_questions(spark, tmp_path, out):
    extra_requests = [
        b.request(100 + n, question=question) for n, question in enumerate(CASES)
    ]
    tables = odd_rows.TABLES | {
        "chat_requests": odd_rows.TABLES["chat_requests"] + extra_requests
    }
    data_dir = b.write_tables(tmp_path, **tables)
    answers = answer_free_form_questions(spark, data_dir, out).collect()

    actual = {
        row.request_id: (row.status, row.row_count, row.first_label, row.first_value)
        for row in answers
    }
    assert {question: actual[100 + n] for n, question in enumerate(CASES)} == CASES
    assert 1 not in actual and actual[16][0] == "other_table"

    # The third turn refers to the species from the first answer and the caretaker from the second.
    assert actual[2] == ("answered", 1, "(none)", 3)
    assert actual[3] == ("answered", 1, None, 3.75)
    third_turn_sql = next(row.sql_query for row in answers if row.request_id == 3)
    assert (
        rf"WHERE species = '{FEATURED_SPECIES}' AND care_taker = 'Owner\'s Yard'"
        in third_turn_sql
    )

    read_table(spark, data_dir, "trees").createOrReplaceTempView(f"`{TREES}`")
    stored_results = read_snapshot(spark, f"{out}/results").collect()
    for sql in {row.sql_query for row in answers} - {None}:
        shared_scan_rows = {
            (*row.labels, *row.values) for row in stored_results if row.sql_query == sql
        }
        assert shared_scan_rows == set(collect_sorted(spark.sql(sql)))


def test_frequent_questions_are_drafted_as_verified_queries_or_reported(
    spark, tmp_path, out
):
    questions = [
        *[("Mean dbh per caretaker", TREES), ("mean  dbh per caretaker", None)] * 2,
        ("Mean dbh per caretaker?", "x.y.z"),
        *[("Split the first one by species", TREES), ("Count the benches", "x.y.z")]
        * 2,
        *[
            ("Count the trees, then tidy up", TREES),
            ("Known", TREES),
            ("Anything", None),
        ]
        * 2,
        ("How many trees are on record?", TREES),
    ]
    requests = [
        b.request(n, agent=b.agent_name(agent), question=question, table_name=table)
        for n, (agent, (question, table)) in enumerate(
            (a, q) for a in ("a", "gone") for q in questions
        )
    ]
    data_dir = b.write_tables(
        tmp_path,
        chat_requests=requests * 2,
        agents=[b.agent("a", b.context(b.entry("known", "SELECT 1")))],
        trees=[
            {"tree_id": n, "care_taker": "Town", "dbh": dbh}
            for n, dbh in enumerate("24x")
        ],
    )
    proposals = propose_verified_queries(spark, data_dir, out)
    assert collect_sorted(proposals, "question", "asks", "table_name", "status") == [
        ("anything", 2, None, "unbound"),
        ("count the benches", 2, "x.y.z", "unbound"),
        ("count the trees, then tidy up", 2, TREES, "declined"),
        ("mean dbh per caretaker", 5, TREES, "drafted"),
        ("split the first one by species", 2, TREES, "declined"),
    ]
    (draft,) = read_snapshot(spark, f"{out}/drafts").collect()
    assert collect_sorted(spark.sql(draft.example_query.sql_query)) == [("Town", 3)]
    assert read_snapshot(spark, f"{out}/undrafted").filter("reason != ''").count() == 4


def test_question_parsing_uses_all_cores_for_small_inputs(spark, odd_dir, monkeypatch):
    partition_counts = []
    parallelism = spark.sparkContext.defaultParallelism

    def spy_map_rows(*args):
        mapped = map_rows(*args)
        partition_counts.append(mapped.select(spark_partition_id()).distinct().count())
        return mapped

    monkeypatch.setattr(planning, "map_rows", spy_map_rows)
    questions = spark.range(1, 50 * parallelism).selectExpr(
        "concat('Top ', id, ' species') AS question"
    )
    context = Context({TREES: TREE_GUIDE})
    planning.classify_questions(questions, context)
    planning.plan_questions(questions, context, tree_bindings(odd_dir))
    assert partition_counts == [parallelism, parallelism]
