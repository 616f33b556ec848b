"""Test foreign key discovery and questions that join on those keys. All rows are synthetic."""

from __future__ import annotations

import pytest

from askloom.operators.links import (
    ForeignKey,
    collect_accepted_foreign_keys,
    discover_foreign_keys,
)
from tests.comparing import collect_sorted
from tests.test_any_table import (
    normalize_answers,
    run_questions,
    assert_answers_match_sql,
)


@pytest.fixture(scope="module")
def harbour(spark):
    trips = spark.range(3000).selectExpr(
        "id AS trip_no",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'lost' ELSE 'B' || id % 600 END AS vessel",
        "id % 5 AS crew",
        "'pier ' || id % 3 AS berth",
    )
    boats = spark.range(1000).selectExpr(
        "'B' || id AS call_sign", "id % 10 AS home_port_id"
    )
    ports = spark.range(8).selectExpr(
        "id", "IF(id < 2, 'West', 'East') AS coast", "id * 10 AS fee"
    )
    berths = spark.sql(
        "VALUES ('pier 0'), ('pier 0'), ('pier 1'), ('pier 2') AS t(label)"
    )
    tables = {
        "a.b.trips": trips,
        "a.b.boats": boats,
        "a.b.ports": ports,
        "a.b.berths": berths,
    }
    return tables, discover_foreign_keys(tables)


def test_discovers_foreign_keys_by_name_or_significant_value_overlap(harbour):
    _, report = harbour
    assert collect_accepted_foreign_keys(report) == [
        ForeignKey("a.b.boats", "home_port_id", "a.b.ports", "id"),
        ForeignKey("a.b.trips", "vessel", "a.b.boats", "call_sign"),
    ]
    report_columns = (
        "column named row_count null_rows dangling_rows inclusion repeated_keys".split()
    )
    assert collect_sorted(report, *report_columns) == [
        ("berth", True, 3000, 0, 0, 1.0, 1),
        ("home_port_id", True, 1000, 0, 200, 0.8, 0),
        ("vessel", False, 3000, 1, 1, 600 / 601, 0),
    ]


def test_questions_join_on_foreign_keys_without_fan_out_or_row_loss(
    spark, harbour, out
):
    tables, report = harbour
    cases = {
        "Number of trips per coast": [("East", 1800), (None, 602), ("West", 598)],
        "Total crew of trips in the West coast": [(299,)],
        "How many boats have no trips?": [(400,)],
        "How many boats have fewer than 5 trips?": [(402,)],
        "Average fee of ports having a trip with crew over 3": [(40,)],
        "Largest fee per berth": [("pier 0", 70), ("pier 1", 70), ("pier 2", 70)],
        "Total fee per crew": "several times",
        "Number of trips per label": "links to all",
    }
    answers, statements = run_questions(
        spark, cases, tables, out, collect_accepted_foreign_keys(report)
    )
    assert normalize_answers(answers, cases) == cases
    assert_answers_match_sql(spark, answers, statements)
