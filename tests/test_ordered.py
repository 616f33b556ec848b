"""Block-partitioned running aggregates match a sequential reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from askloom.operators import ordered
from askloom.sources.tables import local_table
from tests.comparing import collect_sorted


def generate_rows_with_gaps():
    """Generate dense runs, wide gaps and int64 boundary values per key, including a null key."""
    rng = random.Random(1)
    rows = []
    for key in ("a", "b", None):
        seqs = {-(2**63), 2**63 - 1, *range(2**14 - 20, 2**14 + 20), *range(-5, 5)}
        seqs |= {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (18, 30, 40, 62)
            for _ in range(40)
        }
        for seq in seqs:
            mark = f"m{seq}" if rng.random() < 0.05 else None
            rows.append(
                {"key": key, "seq": seq, "n": rng.choice([None, 1, 7]), "mark": mark}
            )
    return rows


@pytest.mark.parametrize("levels", [2, 3])
@pytest.mark.parametrize(
    "include_current, descending", [(True, False), (False, False), (False, True)]
)
def test_running_matches_sequential_scan(
    spark, monkeypatch, levels, include_current, descending
):
    if levels == 3:
        monkeypatch.setattr(ordered, "_FEW_BLOCKS_BYTES", 0)
    rows = generate_rows_with_gaps()
    expected = {}
    state = defaultdict(lambda: (0, None))
    for row in sorted(rows, key=lambda row: row["seq"], reverse=descending):
        before = state[row["key"]]
        after = state[row["key"]] = (
            before[0] + (row["n"] or 0),
            row["mark"] or before[1],
        )
        expected[row["key"], row["seq"]] = after if include_current else before

    actual = ordered.running(
        local_table(
            spark, rows, "key string, seq bigint, n int, mark string"
        ).repartition(5),
        ["key"],
        "seq",
        totals={"total": col("n")},
        latest={"last_mark": col("mark")},
        include_current=include_current,
        descending=descending,
    ).collect()
    assert len(actual) == len(rows)
    assert {
        (row.key, row.seq): (row.total, row.last_mark) for row in actual
    } == expected


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1_000_000).selectExpr(
        "IF(id >= 0, 'hot', 'cold') AS key", "id AS seq"
    )
    running_df = ordered.running(df, ["key"], "seq", totals={"n": lit(1)})
    partition_stats_df = running_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), expr("count_if(n != seq + 1) AS wrong")
    )
    sizes, mismatch_counts = zip(*collect_sorted(partition_stats_df, "rows", "wrong"))
    assert sum(sizes) == 1_000_000 and not any(mismatch_counts)
    assert max(sizes) < 300_000


def test_concat_in_order_sorts_and_skips_nulls(spark):
    values = [
        ("a", 2, "y"),
        ("a", 10, "z"),
        ("a", 1, "x"),
        ("a", 3, None),
        ("b", 1, None),
    ]
    df = local_table(
        spark,
        [dict(zip("kot", value)) for value in values],
        "k string, o int, t string",
    )
    concatenated_df = df.groupBy("k").agg(ordered.concat_in_order("t", ["o"], "-"))
    assert collect_sorted(concatenated_df) == [("a", "x-y-z"), ("b", None)]


def test_running_applies_tiebreakers_and_carries_min_max_across_blocks(spark):
    df = spark.sql(
        """VALUES (0, 'b', 5), (0, 'a', 7), (0, 'c', NULL), (99999, 'a', 6), (99999, 'b', NULL)
        AS t(instant, tie, value)"""
    )
    value = col("value")
    running_df = ordered.running(
        df.withColumn("key", lit("k")),
        ["key"],
        "instant",
        ties=["tie"],
        latest={"latest": value},
        lowest={"lowest": value},
        highest={"highest": value},
        include_current=False,
    )
    assert collect_sorted(
        running_df, "instant", "tie", "latest", "lowest", "highest"
    ) == [
        (0, "a", None, None, None),
        (0, "b", 7, 7, 7),
        (0, "c", 5, 5, 7),
        (99999, "a", 5, 5, 7),
        (99999, "b", 6, 5, 7),
    ]
