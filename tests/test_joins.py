"""Salted joins return the same rows as standard joins and distribute hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from askloom.operators import joins
from tests.comparing import collect_sorted


@pytest.fixture
def facts(unaided_spark):
    key_expr = "CASE WHEN id < 200 THEN 1 WHEN id < 400 THEN NULL WHEN id < 450 THEN 2 ELSE id END"
    return unaided_spark.range(600).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(unaided_spark):
    return unaided_spark.sql(
        "VALUES (1, 'a'), (1, 'b'), (NULL, 'c'), (500, 'd'), (-1, 'e') AS t(key, value)"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(facts, dimension, how):
    salted = joins.lookup(facts, dimension, ["key"], how, rows_per_slice=10)
    expected = facts.join(dimension, ["key"], how)
    assert salted.columns == expected.columns
    assert collect_sorted(salted) == collect_sorted(expected)


def test_null_safe_lookup_matches_hot_null_key(facts, dimension):
    joined = joins.lookup(
        facts, dimension, ["key"], "inner", null_safe=True, rows_per_slice=10
    )
    assert collect_sorted(joined.groupBy("value").count()) == [
        ("a", 200),
        ("b", 200),
        ("c", 200),
        ("d", 1),
    ]


def test_keys_beyond_max_hot_keys_still_join(facts, dimension, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    salted = joins.lookup(facts, dimension, ["key"], rows_per_slice=10)
    assert collect_sorted(salted) == collect_sorted(
        facts.join(dimension, ["key"], "left")
    )


def test_tiled_join_matches_standard_join(facts):
    right = facts.filter("id >= 150").withColumnRenamed("id", "other_id")
    assert collect_sorted(
        joins.tiled_join(facts, right, ["key"], 20)
    ) == collect_sorted(facts.join(right, ["key"]))


@pytest.mark.parametrize(
    "row_id", ["id", "IF(id < 500000, 0, id)"], ids=["distinct", "copies"]
)
@pytest.mark.parametrize("sources", [1, 2])
def test_hot_key_is_distributed_across_partitions(unaided_spark, row_id, sources):
    session = unaided_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "120")
    df = session.range(600_000, numPartitions=120)
    df = df.union(session.range(0)) if sources == 2 else df
    facts = df.selectExpr(f"{row_id} AS id", "IF(id < 500000, 0, id) AS key")
    joined = joins.lookup(
        facts, session.range(1000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    partition_sizes = [
        size for _, size in collect_sorted(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 180_000


def test_small_dimension_stays_broadcast_after_threshold_change(spark, capsys):
    session = spark.newSession()
    joined = joins.lookup(
        session.range(10**9), session.range(10).selectExpr("id", "-id"), ["id"]
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_lookup_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        joins.lookup(facts, dimension, ["key"], "full")


def test_lookup_with_precomputed_counts_matches_standard_join(facts):
    key_counts = facts.groupBy(col("key").cast("int").alias("key")).count()
    salted = joins.lookup(facts, key_counts, ["key"], counts="count", rows_per_slice=10)
    assert collect_sorted(salted) == collect_sorted(
        facts.join(key_counts, ["key"], "left")
    )


@pytest.mark.parametrize("bound", [0, 1000])
def test_results_are_independent_of_broadcast_threshold(facts, monkeypatch, bound):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", bound)
    subset = facts.filter("id < 50")
    assert collect_sorted(
        joins.deduplicate_log(facts.union(subset).union(subset), "id")
    ) == collect_sorted(facts)
    unmatched = joins.join_narrow_table(facts, subset.select("id"), "id", "left_anti")
    assert collect_sorted(unmatched) == collect_sorted(facts.filter("id >= 50"))
