"""Tests for questions about time periods, percentiles and Nth-ranked values, on synthetic data."""

from __future__ import annotations

import pytest

from askloom.asking import rollup
from askloom.asking.guides import discover_context
from askloom.asking.planning import plan_questions
from askloom.operators.links import ForeignKey
from tests.test_any_table import (
    normalize_answers,
    run_questions,
    assert_answers_match_sql,
)
from tests.test_conversations import run_conversations

LAMPS = """VALUES
    (1, 'North', 40, '3.5', DATE'2019-12-31'), (2, 'North', 60, 'n/a', DATE'2020-01-01'),
    (3, 'North', 60, '5', DATE'2020-12-31'), (4, 'Old Quarter', 100, '1', DATE'2020-12-01'),
    (5, 'Old Quarter', NULL, '8', DATE'2021-01-01'), (6, NULL, 10, NULL, NULL)
    AS t(id, ward, watts, height, install_date)"""
FAULTS = """VALUES
    (1, 10, TIMESTAMP'2021-12-31 23:59:59', TIMESTAMP_NTZ'2022-01-03 08:00:00'),
    (2, 20, TIMESTAMP'2022-01-01 00:00:00', TIMESTAMP_NTZ'2022-01-03 09:00:00'),
    (2, 40, TIMESTAMP'2021-06-01 12:00:00', NULL) AS t(lamp_id, cost, created_at, fixed_at)"""
FAULT_TO_LAMP_LINK = ForeignKey("a.b.faults", "lamp_id", "a.b.lamps", "id")

# Maps each question to its expected rows in order, or a substring of its rejection reason.
CASES = {
    "Count lamps by year": [("2019", 1), ("2020", 3), ("2021", 1), (None, 1)],
    "How many lamps were installed each year?": [("2019", 1), ("2020", 3), ("2021", 1)],
    "How has the mean height changed over time?": [
        ("2019", 3.5),
        ("2020", 3),
        ("2021", 8),
        (None, None),
    ],
    "Total watts by quarter in 2020": [("2020-Q1", 60), ("2020-Q4", 160)],
    "Which month has the most lamps?": [("2020-12", 2)],
    "How many lamps were installed before 2020?": [(1,)],
    "How many lamps were not installed in 2020?": [(3,)],
    "Count North lamps since 2020": [(2,)],
    "Count lamps with install year != 2020": [(2,)],
    "Count lamps with install year between 2019 and 2020": [(4,)],
    "What percentage of lamps were installed in 2020?": [(50,)],
    "How many install years have more than one lamp?": [(1,)],
    "How many lamps are in Old Quarter?": [(2,)],
    "Total cost of faults created in 2021": [(50,)],
    "Total cost of faults created after 2021": [(20,)],
    "How many faults were fixed per day?": [("2022-01-03", 2)],
    "Total cost of faults created in 2021 and fixed in 2022": [(10,)],
    "Total cost of faults created in 2021, for lamps since 2020": [(40,)],
    "Total cost by year of install date": [("2019", 10), ("2020", 60)],
    "Median height": [(4.25,)],
    "Median height of lamps with watts over 500": [(None,)],
    "Upper quartile of watts, mean height and number of lamps by ward": [
        ("Old Quarter", 100, 4.5, 2),
        ("North", 60, 4.25, 3),
        (None, 10, None, 1),
    ],
    "25th percentile of watts in North": [(50,)],
    "How does median height vary by ward?": [
        ("Old Quarter", 4.5),
        ("North", 4.25),
        (None, None),
    ],
    "Wards with a median watts under 80": [("North", 60), (None, 10)],
    "What is the second most common ward?": [("Old Quarter", 2)],
    "What is the ninth most common ward?": [],
    "Which ward has the second lowest median watts?": [("North", 60)],
    "Second most common ward per year": [("2020", "Old Quarter", 1)],
    "Break the second most common ward down by year": [
        ("Old Quarter", "2020", 1),
        ("Old Quarter", "2021", 1),
    ],
    "Total cost per year": "'year' can mean several columns",
    "Count lamps whose month is March": "unclear which month",
    "Count lamps with year over 3": "compares a year",
    "What percentage of lamps are in North in 2020?": "the part or the whole",
    "Median number of lamps per ward": "unclear what 'median'",
    "Top 2 wards with the second most lamps": "one place",
}


def test_questions_return_expected_rows_or_rejection_reason(unaided_spark, out):
    tables = {
        "a.b.lamps": unaided_spark.sql(LAMPS),
        "a.b.faults": unaided_spark.sql(FAULTS),
    }
    answers, statements = run_questions(
        unaided_spark, CASES, tables, out, [FAULT_TO_LAMP_LINK]
    )
    assert normalize_answers(answers, CASES) == CASES
    assert_answers_match_sql(unaided_spark, answers, statements)


def test_follow_ups_resolve_period_and_rank_references(spark, out):
    conversations = {
        1: ["Which year has the most lamps?", "Median watts of that year by ward"],
        2: ["Second most common ward", "Total height of that ward"],
    }
    answers, statements = run_conversations(
        spark, conversations, {"a.b.lamps": spark.sql(LAMPS)}, out
    )
    assert answers[1, 2] == [("2020", "Old Quarter", 100), ("2020", "North", 60)]
    assert answers[2, 2] == [("Old Quarter", 9)]
    assert_answers_match_sql(spark, answers, statements)


def test_year_filter_is_pushed_down_as_date_range(
    spark, tmp_path, out, monkeypatch, capsys
):
    spark.sql(LAMPS).write.parquet(path := str(tmp_path / "lamps"))
    stage = rollup.stage
    monkeypatch.setattr(
        rollup, "stage", lambda df, _: df.explain("formatted") or stage(df, "t")
    )
    run_questions(spark, ["Count lamps installed in 2020"], {"a.b.lamps": path}, out)
    pushed_filters = (
        "GreaterThanOrEqual(install_date,2020-01-01), LessThan(install_date,2021-01-01)"
    )
    assert pushed_filters in capsys.readouterr().out


def test_percentile_with_range_filter_keeps_one_aggregate_per_value(spark):
    date_expr = "make_date(2019 + int(id % 4), 1, 1) AS install_date"
    tables = {"a.b.lamps": spark.range(400).selectExpr("id AS watts", date_expr)}
    questions_df = spark.sql("SELECT 'Median watts of lamps since 2020' AS question")
    plans = plan_questions(questions_df, discover_context(spark, tables), tables).plans
    values = sorted(row["min"] for row in rollup.roll_up(plans, tables).collect())
    assert values == [watts for watts in range(400) if watts % 4]


def test_pre_aggregation_preserves_multi_grain_rollup_results(spark, monkeypatch):
    lamps = spark.sql(LAMPS).drop("id").crossJoin(spark.range(9)).drop("id")
    tables = {"a.b.lamps": lamps}
    questions = [
        "Count lamps by year",
        "Median height",
        "Variance of watts by ward since 2020",
    ]
    questions_df = spark.sql("SELECT explode(?) AS question", [questions])
    plans = plan_questions(questions_df, discover_context(spark, tables), tables).plans

    def collect_aggregates():
        rows = rollup.roll_up(plans, tables).collect()
        return {
            (str(row[:3]), name): row[name] for row in rows for name in rollup.FOLDS
        }

    baseline = collect_aggregates()
    monkeypatch.setattr(rollup, "MANY_GRAINS", 1)
    assert plans.count() == 3 and rollup._is_mostly_duplicates(lamps, lamps.columns)
    assert collect_aggregates() == pytest.approx(baseline)
