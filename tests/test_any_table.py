"""Tests for question answering on tables without predefined metadata. Questions are synthetic."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from askloom.asking import evaluation, rollup
from askloom.jobs.questions import answer_questions
from askloom.plans.asking.queries import answer_questions_on_any_table
from askloom.sources.tables import local_table
from tests.comparing import connect, collect_sorted

LAMPS = r"""VALUES ('North', 'Arc#7', 40, '3.5'), ('North', 'Globe', 60, 'n/a'),
    (NULL, 'Arc#7', 60, '5'), ('Old Quay', 'Mayor\'s $\{x}', 1200, '-1')
    AS t(l_ward, l_lampmodel, l_watts, l_pole_height)"""
SPECIAL_CHARS_VALUE = "Mayor's ${x}"

# Maps each question to its expected rows in order, or a substring of its decline reason.
CASES = {
    "Top 2 wards": [("North", 2), ("Old Quay", 1)],
    "Rank wards": [("North", 2), ("Old Quay", 1), (None, 1)],
    "How many ARC#7 lamps are in North?": [(1,)],
    "How many Mayor's lamps are there?": [(1,)],
    "How many Neon lamps are there?": [(0,)],
    "Total watts per lamp model": [
        (SPECIAL_CHARS_VALUE, 1200),
        ("Arc#7", 100),
        ("Globe", 60),
    ],
    "Average pole height of lamps with watts at most 60": [(4.25,)],
    "Smallest pole-height with watts over 1,500": [(None,)],
    "Count lamps with pole height < -0.5": [(1,)],
    "Count lamps whose ward is quay": [(1,)],
    "How many different models are there?": [(3,)],
    "Count lamps by watts": [("60", 2), ("1200", 1), ("40", 1)],
    "How many lamps are not in North?": [(2,)],
    "Count lamps in North and Old Quay": [(3,)],
    "Count lamps with watts != 60": [(2,)],
    "Largest watts and smallest watts": [(1200, 40)],
    "How many lamps have a ward?": [(3,)],
    "Average watts of solar lamps per ward": [],
    "Which ward is least common?": [("Old Quay", 1)],
    "Which ward has the smallest pole height?": [("Old Quay", -1)],
    "Which model has the lowest average pole height?": [(SPECIAL_CHARS_VALUE, -1)],
    "Top 2 models by lowest watts": [("Arc#7", 40), ("Globe", 60)],
    "Which ward has the most watts?": [("Old Quay", 1200)],
    "Which ward has the most models?": [("North", 2)],
    "Top ward per model": [
        ("Arc#7", "North", 1),
        ("Globe", "North", 1),
        (SPECIAL_CHARS_VALUE, "Old Quay", 1),
    ],
    "How many wards have only one lamp?": [(2,)],
    "How many models appear more than twice?": [(0,)],
    "How many wards have no Globe lamps?": [(2,)],
    "Models with average watts under 100": [("Globe", 60), ("Arc#7", 50)],
    "Top 2 wards with their shares": [("North", 50), ("Old Quay", 25)],
    "What percentage of North lamps have watts over 50?": [(50,)],
    "Break the top model down by ward, with shares and counts": [
        ("Arc#7", "North", 50, 1),
        ("Arc#7", None, 50, 1),
    ],
    "For each ward: number of lamps, valid pole height count and mean watts": [
        ("North", 2, 1, 50),
        ("Old Quay", 1, 1, 1200),
        (None, 1, 1, 60),
    ],
    "Average number of lamps per ward": [(1.5,)],
    "How many broken lamps are there?": "called 'broken'",
    "Average watts of tall lamps per ward": "called 'tall'",
    "Top 2 wards by watts": "which figure of l_watts",
    "Which wards have only Globe lamps?": "unclear what 'only'",
    "Average ward": "holds no numbers",
    "How many of those lamps?": "earlier answer",
    "How many?": "several tables",
    None: "no count",
}


def run_questions(spark, questions, tables, output_dir, foreign_keys=()):
    """Return the answers (rows or decline reason) and generated SQL, both keyed by question."""
    rows = [{"question_no": n, "question": text} for n, text in enumerate(questions)]
    questions_df = local_table(spark, rows, "question_no bigint, question string")
    answers = {question: [] for question in questions}
    statements = {}
    for row in (
        answer_questions(questions_df, tables, output_dir, foreign_keys)
        .orderBy("row_no")
        .collect()
    ):
        answers[row.question] = row.reason or [
            *answers[row.question],
            (*row.labels, *row.values),
        ]
        statements[row.question] = row.sql_query
    return answers, statements


def normalize_answers(answers, cases):
    """Return the answers, replacing each decline reason with its expected substring if present."""
    return {
        question: (
            expected
            if expected and str(expected) in answers[question]
            else answers[question]
        )
        for question, expected in cases.items()
    }


def assert_answers_match_sql(spark, answers, statements):
    def run_sql(sql):
        rows = spark.sql(sql).collect()
        return [
            tuple(float(v) if isinstance(v, int) else v for v in row) for row in rows
        ]

    queries = {question: sql for question, sql in statements.items() if sql}
    with ThreadPoolExecutor(6) as pool:
        assert dict(zip(queries, pool.map(run_sql, queries.values()))) == {
            q: answers[q] for q in queries
        }


def test_questions_return_expected_rows_or_decline_reason(spark, out):
    empty_posts_df = spark.sql("SELECT '' AS sign WHERE false")
    tables = {"a.b.lamps": spark.sql(LAMPS), "a.b.posts": empty_posts_df}
    answers, statements = run_questions(spark, CASES, tables, out)
    assert normalize_answers(answers, CASES) == CASES
    assert_answers_match_sql(spark, answers, statements)


@pytest.mark.parametrize("session", ["spark", "unaided_spark"])
def test_shared_scan_matches_per_question_sql(request, session, out):
    spark = request.getfixturevalue(session)
    lamps_df = spark.sql(
        """VALUES ('North', 'Arc', 40, '3.5', 0.1F), ('North', 'North Star', 60, 'n/a', 0F),
        (NULL, 'North Star', 60, '5', FLOAT('-0.0')), ('Quay', 'Searchlight', NULL, '5.0', NULL),
        ('Quay', ' ', 9007199254740993, '-1', FLOAT('NaN')), ('', NULL, 9007199254740992, NULL, 2F)
        AS t(ward, model, watts, height, tilt)"""
    )
    questions = [
        "How many lamps?",
        "How many Arc lamps are there?",
        "How many Neon lamps are there?",
        "Count Neon lamps per ward",
        "Count lamps in North",
        "Count lamps whose ward is quay",
        "Average height in North with watts at most 60 per model",
        "Count lamps with height over 3 and height under 5",
        "Count lamps with height exactly 5",
        "Count lamps with height not between -1 and 3.5",
        "Count lamps with watts over 9007199254740992",
        "Count lamps with tilt over 0.1",
        "Smallest height with watts under 1",
        "Total height with watts at least 60",
        "Top 2 wards with watts at least 60",
        "Count lamps by watts",
        "Count lamps by tilt",
        "Lamps without a model per ward",
        "How many different models per ward?",
        "How many different heights?",
        "How many different tilts?",
        "How many different wards with watts over 50?",
        "How many different wards with watts under 1?",
        "For each of the top 3 wards, which model has the highest mean height?",
        "Share of total height by ward",
        "How many models per ward have exactly one lamp?",
    ]
    answers, statements = run_questions(spark, questions, {"a.b.lamps": lamps_df}, out)
    assert all(statements.values()) and answers["Count Neon lamps per ward"] == []
    assert_answers_match_sql(spark, answers, statements)


def test_mostly_non_numeric_column_is_usable_as_measure(spark, out):
    trees_df = spark.sql(
        "VALUES ('n/a', 'n/a'), ('', '1e308'), ('12', '1e308') AS t(dbh, age)"
    )
    answers, _ = run_questions(
        spark, ["What is the largest dbh?", "Mean age"], {"a.b.trees": trees_df}, out
    )
    assert list(answers.values()) == [[(12,)], [(1e308,)]]


def test_custom_questions_on_sales_and_trees_match_reference_sql(spark, data_dir):
    cases = {
        "How many trees have a caretaker?": "NULL, count(nullif(trim(care_taker), '')) FROM trees",
        "Which caretaker has the smallest dbh?": r"""care_taker, min(dbh::DOUBLE) FROM trees
            WHERE regexp_full_match(dbh, '-?\d+') GROUP BY 1 ORDER BY 2, 1 LIMIT 1""",
        "Top 3 brands by lowest retail price": """p_brand, min(p_retailprice) FROM part
            GROUP BY 1 ORDER BY 2, 1 LIMIT 3""",
        "Which return flag has the most quantity?": """l_returnflag, sum(l_quantity) FROM lineitem
            GROUP BY 1 ORDER BY 2 DESC LIMIT 1""",
    }
    expected = [
        (question_no, row_no, "answered", *row)
        for question_no, sql in enumerate(cases.values(), start=1)
        for row_no, row in enumerate(connect(data_dir).sql(f"SELECT {sql}").fetchall())
    ]
    questions = [*cases, "Top 3 brands by retail price"]
    answers_df = answer_questions_on_any_table(spark, data_dir, asked=questions)
    assert collect_sorted(answers_df) == [*expected, (5, 0, "declined", None, None)]


def test_job_count_stays_bounded_and_join_output_scales_with_matches(
    spark, out, monkeypatch
):
    lamps_df = spark.range(4000).selectExpr(
        "'m' || id % 2000 || 'x' AS model", "id AS watts"
    )
    joined_dfs, tiled_join = [], evaluation.tiled_join

    def tiled_join_spy(*args):
        joined_dfs.append(tiled_join(*args))
        return joined_dfs[-1]

    def count_spark_jobs(questions_per_type):
        cases = {f"How many M{n}x lamps?": [(2,)] for n in range(questions_per_type)}
        cases |= {
            f"Count lamps with watts over {n * 7}": [(3999 - n * 7,)]
            for n in range(questions_per_type)
        }
        spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "")
        assert run_questions(spark, cases, {"a.b.lamps": lamps_df}, out)[0] == cases
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    monkeypatch.setattr(evaluation, "tiled_join", tiled_join_spy)
    assert count_spark_jobs(100) + 3 >= count_spark_jobs(500)
    assert joined_dfs[-2].count() == 500 and joined_dfs[-1].count() < 500 + 500 * 30


def test_predicates_are_pushed_down_for_small_question_batches(
    spark, data_dir, monkeypatch, capsys
):
    stage = rollup.stage
    monkeypatch.setattr(
        rollup, "stage", lambda df, label: df.explain() or stage(df, label)
    )
    questions = [
        "Top 3 brands of parts with size over 40",
        "Count parts with size under 3",
    ]
    answer_questions_on_any_table(spark, data_dir, asked=questions)
    expected_scan = "[Or(GreaterThan(p_size,40),LessThan(p_size,3))], ReadSchema: struct<p_brand:string,p_si"
    assert expected_scan in capsys.readouterr().out
