"""Tests for ranking and drill-down operators on a table unrelated to the trees dataset."""

from __future__ import annotations

import pytest

from askloom.operators import analytics, joins
from tests.comparing import collect_sorted


@pytest.fixture
def lamps(spark):
    return spark.sql("""SELECT ward, model, crew, height FROM VALUES
            ('n/a', 'A', 'x', '1', 9), (NULL, 'A', 'x', '1', 9),
            ('north', 'A', 'x', '2', 3), ('north', 'A', 'y', '4', 2), ('north', 'A', 'z', '6', 1),
            ('north', NULL, 'x', '1', 8), ('north', 'B', 'x', 'tall', 1),
            ('north', 'C', 'x', '1', 1),
            ('east', 'B', 'y', '3.5', 2), ('west', 'B', 'y', '9', 2)
        AS t(ward, model, crew, height, copies)
        LATERAL VIEW explode(sequence(1, copies)) repeated""")


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_drill_down_chain_keeps_top_k_across_three_levels(
    lamps, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_LEADERS", broadcast_limit)
    result_df = analytics.drill_down_chain(
        lamps, ["ward", "model", "crew"], "height", 2, ["n/a"]
    )
    columns = ("ward", "ward_rows", "model", "model_rows", "crew", "row_count", "mean")
    assert collect_sorted(result_df, *columns) == [
        ("east", 2, "B", 2, "y", 2, 3.5),
        ("north", 16, "A", 6, "x", 3, 2.0),
        ("north", 16, "A", 6, "y", 2, 4.0),
        ("north", 16, "B", 1, "x", 1, None),
    ]


def test_single_level_drill_down_chain_profiles_top_group(lamps):
    result_df = analytics.drill_down_chain(lamps, ["ward"], "height")
    assert collect_sorted(result_df, "ward", "row_count", "valid_count", "mean") == [
        ("north", 16, 15, 1.93)
    ]


def test_top_k_breaks_ties_ascending_with_nulls_last(lamps):
    top_wards_df = analytics.top_k_by_count(lamps.repartition(7), "ward", 4)
    assert collect_sorted(top_wards_df) == [
        (1, "north", 16),
        (2, "n/a", 9),
        (3, None, 9),
        (4, "east", 2),
    ]


def test_drill_down_matches_null_keys_from_previous_answer(lamps):
    previous_df = analytics.top_k_by_count(lamps, "ward", 3)
    assert collect_sorted(
        analytics.row_count(analytics.drill_down(lamps, previous_df, ["ward"]))
    ) == [(34,)]


def test_group_shares_are_percentages_rounded_to_one_decimal(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('a', 8511), ('a', 2898), (NULL, 1), (NULL, 15) AS t(k, n)"
    )
    shares_df = analytics.with_group_share(counts_df, ["k"], "n")
    assert collect_sorted(shares_df, "n", "share_pct") == [
        (1, 6.3),
        (15, 93.8),
        (2898, 25.4),
        (8511, 74.6),
    ]
