"""Compare the edit-distance join with a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from askloom.operators.similarity import edits as searching
from askloom.operators.similarity.edits import candidate_pairs, edit_distance_join
from askloom.plans.review.queries import correct_misspellings
from askloom.sources.tables import local_table
from askloom.sources.workspace import stage
from tests.brute_force import normal_form
from tests.comparing import connect, collect_sorted


def distance(source, target, max_distance):
    """Return the Levenshtein distance, or some value above ``max_distance`` if it exceeds that."""
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        if abs(len(source) - len(target)) > max_distance or min(row) > max_distance:
            return max_distance + 1
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(text, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "🌳"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(("session", "most"), [("spark", 1), ("unaided_spark", 2)])
def test_edit_distance_join_matches_brute_force(request, session, most):
    spark = request.getfixturevalue(session)
    rng = random.Random(most)
    lengths = rng.choices([0, 2, 7, 12, 13, 30], k=90)
    words = ("".join(rng.choices("ab🌳\n", k=length)) for length in lengths)
    templated = (f"lamps in ward {n}" for n in range(100, 400, 3))
    candidates = sorted({(rng.randrange(2), text) for text in (*words, *templated)})
    texts = sorted({(scope, add_typos(text, rng)) for scope, text in candidates})
    input_dfs = (
        local_table(
            spark, [{"k": k, name: text} for k, text in rows], f"k int, {name} string"
        )
        for name, rows in (("text", texts), ("candidate", candidates))
    )
    matches_df = edit_distance_join(*input_dfs, ["k"], most)
    assert collect_sorted(matches_df, "k", "text", "candidate", "distance") == [
        (scope, text, candidate, edits)
        for (scope, text), (candidate_scope, candidate) in itertools.product(
            texts, candidates
        )
        if scope == candidate_scope
        and (edits := distance(text, candidate, most)) <= most
    ]


@pytest.mark.parametrize("slots", ["left(md5(string(id)), 6)", "md5(string(id))"])
def test_templated_texts_yield_few_candidate_pairs(spark, slots):
    text_expr = f"'lamps near ' || {slots} AS text"
    candidates_df = spark.range(3000).selectExpr("0L AS _scope", "id AS _id", text_expr)
    texts_df = candidates_df.selectExpr("_scope", "_id", "'x' || text AS text")
    pair_counts = (
        candidate_pairs(texts_df, candidates_df, 2)
        .selectExpr("count_if(_id = _other)", "count(*)")
        .first()
    )
    assert pair_counts[0] == 3000 and pair_counts[1] < 3000**2 / 100


def test_ngrams_are_not_broadcast_even_for_small_inputs(spark, monkeypatch, capsys):
    def explain_and_stage(df, label):
        df.explain()
        return stage(df, label)

    monkeypatch.setattr(searching, "stage", explain_and_stage)
    candidates_df = spark.range(100).selectExpr(
        "id % 3 AS k", "md5(string(id)) AS candidate"
    )
    matches_df = edit_distance_join(
        candidates_df.selectExpr("k", "candidate || 'x' AS text"),
        candidates_df,
        ["k"],
        2,
    )
    assert explain_and_stage(matches_df, "found").count() == 100
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_corrections_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    connection = connect(folder)
    frequencies = Counter()
    questions_by_agent = {}
    questions_sql = """SELECT DISTINCT request_id, agent, question
        FROM chat_requests WHERE inline_context IS NULL"""
    for _, agent, question in connection.sql(questions_sql).fetchall():
        frequencies["question", agent, normal_form(question)] += 1
    catalog = connection.sql(
        "SELECT name, published_context.example_queries FROM agents"
    )
    for agent, entries in catalog.fetchall():
        questions_by_agent[agent] = {
            normal_form(e["natural_language_question"]) for e in entries or () if e
        }
    for column in ("species", "care_taker", "legal_status"):
        cells = connection.sql(f"SELECT {column} FROM trees").fetchall()
        frequencies.update(("value", column, normal_form(cell)) for (cell,) in cells)
    expected = []
    for (kind, scope, text), count in frequencies.items():
        frequent_values = {
            key[2]
            for key, n in frequencies.items()
            if key[1] == scope and n >= 10 * count
        }
        candidates = (
            frequent_values if kind == "value" else questions_by_agent.get(scope, set())
        )
        if text and text not in candidates:
            edits, nearest = min(
                ((distance(text, c, 2), c) for c in candidates if c), default=(3, None)
            )
            expected += (
                [(kind, scope, text, count, nearest, edits)] if edits <= 2 else []
            )
    assert collect_sorted(correct_misspellings(spark, folder)) == sorted(expected)
