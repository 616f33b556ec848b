"""Tests for comparisons against prior periods, averages and totals. Questions are synthetic."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from askloom.functions.moments import pooled_deviations, sum_squared_deviations
from askloom.operators.links import ForeignKey
from tests.test_any_table import (
    normalize_answers,
    run_questions,
    assert_answers_match_sql,
)
from tests.test_conversations import run_conversations

LAMPS = """VALUES
    (1, 'North', 'Arc', 20, DATE'2019-12-31'), (2, 'North', 'Globe', 40, DATE'2020-01-01'),
    (3, 'North', 'Arc', 60, DATE'2020-02-29'), (4, 'Quay', 'Arc', 100, DATE'2020-02-01'),
    (5, 'Quay', 'Globe', NULL, DATE'2022-01-01'), (6, NULL, 'Arc', 10, NULL),
    (7, 'Hill', 'Globe', 50, DATE'2020-01-01'), (8, ' ', NULL, 70, NULL)
    AS t(id, ward, model, watts, install_date)"""
FAULTS = "VALUES (1, 10), (2, 20), (2, 40), (2, 30) AS t(lamp_id, cost)"
FAULT_LAMP_LINK = ForeignKey("a.b.faults", "lamp_id", "a.b.lamps", "id")

# Maps each question to its expected rows in order, or a substring of its decline reason.
CASES = {
    "Cumulative number of lamps per year": [("2019", 1), ("2020", 5), ("2022", 6)],
    "Running total of watts per year and model": [
        ("2019", "Arc", 20),
        ("2020", "Arc", 180),
        ("2020", "Globe", 90),
        ("2022", "Globe", 90),
    ],
    "Count lamps and the change in lamps, year over year": [
        ("2019", 1, None),
        ("2020", 4, 3),
        ("2022", 1, None),
    ],
    "Growth in total watts per quarter before 2021": [
        ("2019-Q4", None),
        ("2020-Q1", 1150),
    ],
    "Change in median watts per month before 2021": [
        ("2019-12", None),
        ("2020-01", 25),
        ("2020-02", 35),
    ],
    "Which day had the largest growth in lamps?": [("2020-01-01", 100)],
    "Months with a growth in lamps over 50%": [("2020-01", 100)],
    "How many lamps were installed in February 2020?": [(2,)],
    "How many lamps were installed on 2020-02-29?": [(1,)],
    "Count Arc lamps since Q1 2020": [(2,)],
    "How many lamps were installed in 2019 or 2022?": [(2,)],
    "Count lamps with watts under 20 or over 60": [(3,)],
    "How many lamps are in Quay or have watts under 30?": [(4,)],
    "Count Arc lamps that are in Quay or have no ward": [(2,)],
    "What percentage of lamps are Globe or have watts over 60?": [(62.5,)],
    "How many lamps are neither Arc nor in North?": [(3,)],
    "Count lamps with above-average watts by model": [("Arc", 2), (None, 1)],
    "Which wards have more lamps than average?": [("North", 3)],
    "Which wards have fewer Arc lamps than average?": [("Hill", 0)],
    "How many wards have a total watts above the average?": [(2,)],
    "Models with mean watts below the overall average": [("Arc", 47.5), ("Globe", 45)],
    "How many lamps have more faults than average?": [(2,)],
    "Total cost of lamps with below-average watts": [(100,)],
    "Which wards account for at least 25% of all lamps?": [
        ("North", 37.5),
        ("Quay", 25),
    ],
    "Which wards have over 90% Globe lamps?": [("Hill", 100)],
    "Average number of lamps per ward": [(2,)],
    "Average number of Arc lamps per ward": [(1,)],
    "Average number of lamps in 2020 per month": [(2,)],
    "Minimum number of models per ward": [(1,)],
    "For each model, the maximum number of lamps per ward": [("Arc", 2), ("Globe", 1)],
    "Which model has the highest average number of lamps per ward?": [("Arc", 1.5)],
    "Average number of lamps per ward, for watts over 500": [(None,)],
    "Average number of faults per lamp": [(0.5,)],
    "Average total cost per lamp": [(50,)],
    "Standard deviation and variance of watts in North": [(20, 400)],
    "Variance of watts for lamps with watts between 40 and 60": [(100,)],
    "Standard deviation of watts in Quay": [(None,)],
    "List all models": [("Arc", 4), ("Globe", 3), (None, 1)],
    "Cumulative number of lamps per ward": "one period to follow",
    "Cumulative mean watts per year": "adds up over time",
    "Change in watts per year": "which figure of watts",
    "Year over year growth in lamps in 2020": "periods to compare with",
    "Count lamps installed on 2021-02-29": "compares a day",
    "Which wards have more lamps than average, per model?": "which average",
    "Which wards have above-average watts?": "some rows of a group or for all",
    "Which wards have over 10% of Arc lamps?": "the part or the whole",
    "Total watts, and the average number of lamps per ward": "across groups",
}


def test_questions_return_expected_rows_or_decline_reason(unaided_spark, out):
    tables = {
        "a.b.lamps": unaided_spark.sql(LAMPS),
        "a.b.faults": unaided_spark.sql(FAULTS),
    }
    answers, statements = run_questions(
        unaided_spark, CASES, tables, out, [FAULT_LAMP_LINK]
    )
    assert normalize_answers(answers, CASES) == CASES
    assert_answers_match_sql(unaided_spark, answers, statements)


def test_follow_ups_inherit_above_average_filter(spark, out):
    conversations = {
        1: [
            "Which wards have more lamps than average?",
            "Cumulative watts of those per year",
        ],
        2: ["Count lamps with above-average watts", "Break those down by model"],
    }
    answers, statements = run_conversations(
        spark, conversations, {"a.b.lamps": spark.sql(LAMPS)}, out
    )
    assert answers[1, 2] == [("North", "2019", 20), ("North", "2020", 120)]
    assert answers[2, 2] == [("Arc", 2), (None, 1)]
    assert_answers_match_sql(spark, answers, statements)


def test_pooled_deviations_are_numerically_stable_for_large_values(spark):
    values = [1e9 + n * n % 17 for n in range(500)]
    df = spark.range(500).selectExpr("1e9 + id * id % 17 AS x", "int(sqrt(id)) AS part")
    partial_aggs_df = df.groupBy("part").agg(
        count("x"), F.sum("x"), sum_squared_deviations("x")
    )
    pooled_df = partial_aggs_df.toDF("part", "n", "sum", "own").agg(
        pooled_deviations("n", "sum", "own")
    )
    assert pooled_df.first()[0] / 499 == pytest.approx(
        statistics.variance(values), rel=1e-6
    )
