"""Tests that sketches stay within their error bounds and the match model beats its baseline.

All questions and callers are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from askloom.jobs.training import learn_verified_match
from askloom.operators import estimates
from askloom.operators.match_model import MatchModel, with_similarity_features
from askloom.sources.snapshots import read_snapshot
from askloom.sources.tables import read_table, read_tables
from tests import builders as b
from tests.brute_force import normal_form
from tests.comparing import connect, collect_sorted


def test_finds_frequent_questions_when_cardinality_exceeds_sketch_capacity(spark):
    questions = [f"Rare {n}" for n in range(60_000)] + [None, " "] * 500
    for n, count in enumerate([3000, 500, 360, 340, 300, 250, 100]):
        questions += [f"Common  {n}", f"common {n}"] * (count // 2)
    random.Random(6).shuffle(questions)
    rows = [b.request(n, question=question) for n, question in enumerate(questions)]
    estimated_counts = dict(
        collect_sorted(
            estimates.estimate_frequent_questions(
                b.table(spark, "chat_requests", rows + rows[:1] * 900)
            )
        )
    )

    exact_counts = Counter(filter(None, map(normal_form, questions)))
    total = exact_counts.total()
    assert {
        question for question, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for question, estimate in estimated_counts.items():
        assert (
            exact_counts[question] >= 0.004 * total
            and abs(estimate - exact_counts[question]) <= 0.001 * total
        )


def test_estimates_distinct_callers_per_week_and_overall(unaided_spark):
    week_seconds = 7 * 86_400
    rows = [
        b.request(n, agent="busy", caller=f"user:{n % 50_000}", ts=b.at(10 * n))
        for n in range(80_000)
    ]
    rows += [b.request(-1, agent="quiet", caller=None, ts=b.at(week_seconds - 1))] * 2
    rows += [
        b.request(-2, agent="quiet", caller="", ts=b.at(week_seconds)),
        b.request(-3),
    ]
    actual = collect_sorted(
        estimates.estimate_callers_per_agent(
            b.table(unaided_spark, "chat_requests", rows)
        )
    )
    first_week = b.at(0).date()
    second_week = b.at(week_seconds).date()
    assert actual == [
        ("busy", None, 80_000, pytest.approx(50_000, rel=0.03)),
        ("busy", first_week, 60_480, pytest.approx(50_000, rel=0.03)),
        ("busy", second_week, 19_520, pytest.approx(19_520, rel=0.03)),
        ("quiet", None, 2, 1),
        ("quiet", first_week, 1, 0),
        ("quiet", second_week, 1, 1),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_latency_percentiles_are_within_rank_error_bounds(
    unaided_spark, request, folder
):
    folder = request.getfixturevalue(folder)
    latencies_by_day = defaultdict(list)
    for day, seconds in (
        connect(folder)
        .sql(
            """SELECT min(ts)::DATE, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 FROM chat_messages
        WHERE request_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY request_id HAVING count(DISTINCT (conv_id, seq)) > 1"""
        )
        .fetchall()
    ):
        latencies_by_day[day].append(seconds)
    daily_stats = estimates.estimate_turn_latency(
        read_table(unaided_spark, folder, "chat_messages")
    ).collect()
    assert {
        row.utc_day for row in daily_stats
    } == latencies_by_day.keys() and daily_stats
    for row in daily_stats:
        latencies = latencies_by_day[row.utc_day]
        assert (row.turns, row.max_seconds) == (len(latencies), max(latencies))
        for percentile in estimates.LATENCY_PERCENTILES:
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in latencies
            assert (
                sum(x <= estimate for x in latencies)
                >= (percentile / 100 - 0.005) * row.turns
            )
            assert (
                sum(x < estimate for x in latencies)
                <= (percentile / 100 + 0.005) * row.turns
            )


def test_match_model_beats_baseline_without_holdout_leakage(spark, data_dir, out):
    requests_df, messages_df, agents_df = read_tables(
        spark, data_dir, "chat_requests", "chat_messages", "agents"
    )
    scores_df = learn_verified_match(requests_df, messages_df, agents_df, out)
    rows = scores_df.collect()
    metrics = read_snapshot(spark, f"{out}/evaluation").first()
    mse = sum((row.probability - row.verified) ** 2 for row in rows) / len(rows)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert mse == pytest.approx(metrics.mean_squared_error)
    assert mse < metrics.baseline_error / 2

    expected = collect_sorted(scores_df, "request_id", "probability")
    holdout_df = requests_df.join(scores_df, "request_id", "left_semi").distinct()
    reloaded_scores_df = MatchModel.load(spark, f"{out}/model").score(
        with_similarity_features(holdout_df, agents_df), agents_df
    )
    assert collect_sorted(reloaded_scores_df, "request_id", "probability") == expected

    is_holdout = messages_df.request_id.isin([row.request_id for row in rows])
    filtered_messages_df = messages_df.filter(
        ~is_holdout | messages_df.system_message.data.matched_query.isNull()
    )
    retrained_scores_df = learn_verified_match(
        requests_df.repartition(5), filtered_messages_df, agents_df, out
    )
    assert retrained_scores_df.filter("verified").isEmpty()
    assert collect_sorted(retrained_scores_df, "request_id", "probability") == expected
