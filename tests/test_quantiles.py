"""Sort-based exact quantiles match Spark's built-in percentile aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, get, lit, percentile

from askloom.operators.quantiles import exact_quantiles
from tests.comparing import collect_sorted


@pytest.mark.parametrize("session", ["spark", "unaided_spark"])
def test_quantiles_match_percentile_when_group_spans_many_blocks(request, session):
    df = (
        request.getfixturevalue(session)
        .range(90_000)
        .selectExpr(
            "IF(id % 2 = 0, NULL, id % 101) AS key",
            "IF(id % 17 = 0, NULL, xxhash64(id) % 20000 / 8D) AS number",
            "id % 3 AS times",
            "coalesce(key, 37) / 100D AS fraction",
        )
    )
    percentiles = percentile("number", [n / 100 for n in range(101)], col("times"))
    expected_df = df.groupBy("key").agg(
        get(percentiles, expr("int(coalesce(key, 37))"))
    )
    assert collect_sorted(
        exact_quantiles(df, ["key"], "number", "times", "fraction")
    ) == collect_sorted(expected_df)


def test_median_handles_single_infinite_and_null_values(spark):
    df = spark.sql(
        """VALUES ('one', 7D), ('two', 1), ('two', 4), ('two', NULL), ('none', NULL),
        ('huge', DOUBLE('inf')), ('huge', DOUBLE('inf')) AS t(key, number)"""
    )
    medians_df = exact_quantiles(df, ["key"], "number", lit(1), lit(0.5))
    assert collect_sorted(medians_df) == [
        ("huge", float("inf")),
        ("one", 7),
        ("two", 2.5),
    ]
