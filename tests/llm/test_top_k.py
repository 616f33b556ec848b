"""Tests for the top-k threshold algorithm against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from askloom.llm.top_k import ScoreThresholds, SortedLists, top_k_search
from tests.comparing import collect_sorted


def brute_force(vectors, query_ids, k):
    quantized = {
        key: [math.floor(64 * x) for x in vector] for key, vector in vectors.items()
    }
    for query_id in sorted(query_ids):
        products = {
            key: math.sumprod(*zip((0, 0), *zip(quantized[query_id], quantized[key])))
            for key in quantized
        }
        scores = {
            key: max(min(product, 2**63 - 1), -(2**63))
            for key, product in products.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        yield from (
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        )


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns({"shard": lit("extra"), "score": lit("extra")})


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_breaks_ties_by_lowest_row_index(rows, k):
    vectors = np.array(rows, float)
    neighbors, _ = SortedLists(vectors).search(vectors, k, np.arange(len(rows)))
    for query_row, scores in enumerate(vectors @ vectors.T):
        expected = [
            row for row in np.argsort(-scores, stable=True) if row != query_row
        ][:k]
        assert neighbors[query_row][neighbors[query_row] >= 0].tolist() == expected


def test_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2)).astype(float)
    index = SortedLists(vectors)
    _, scores = index.search(vectors[:1], 5, np.array([-1]))
    assert scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert index.scores_computed < len(vectors) / 8


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 2), min_size=1, max_size=40),
    st.integers(-4, 4),
    st.integers(0, 40),
)
def test_returns_only_rows_ranked_above_threshold(rows, threshold, threshold_row):
    vectors = np.array(rows, float)
    thresholds = ScoreThresholds(
        np.full(len(rows), threshold), np.full(len(rows), threshold_row)
    )
    neighbors, _ = SortedLists(vectors).search(
        vectors, 4, np.arange(len(rows)), thresholds
    )
    for query_row, scores in enumerate(vectors @ vectors.T):
        candidates = [
            row for row in np.argsort(-scores, stable=True) if row != query_row
        ]
        expected = [
            row
            for row in candidates
            if (-scores[row], row) < (-threshold, threshold_row)
        ]
        assert neighbors[query_row][neighbors[query_row] >= 0].tolist() == expected[:4]


def test_search_stops_at_list_heads_when_threshold_exceeds_upper_bound():
    vectors = np.random.default_rng(1).integers(-9, 10, (5_000, 16)).astype(float)
    index = SortedLists(vectors)
    thresholds = ScoreThresholds(np.array([16 * 81 + 1]), np.array([0]))
    neighbors, _ = index.search(vectors[:1], 5, np.array([-1]), thresholds)
    assert (neighbors == -1).all() and index.scores_computed <= 2 * 16


def test_breaks_ties_by_id_across_three_search_rounds(unaided_spark):
    rng = np.random.default_rng(3)
    vectors = {n: (rng.integers(-1, 2, 3) / 2).tolist() for n in range(-200, 200)}
    vectors_df = table(unaided_spark, list(vectors.items()))
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 6, 64, rows_per_shard=3
    )
    assert collect_sorted(result_df) == list(
        brute_force(vectors, range(-200, 200, 10), 6)
    )


def test_matches_brute_force_with_many_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: rng.normal(size=5).tolist() if n % 3 else [0.5] * 5 for n in range(300)
    }
    vectors_df = table(spark, list(vectors.items()))
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, 64, 40, 8
    )
    assert collect_sorted(result_df) == list(brute_force(vectors, range(0, 300, 10), 7))


@pytest.mark.parametrize(("k", "rows_per_shard"), [(20, 100), (20, 1), (2, 1)])
def test_handles_extreme_values_and_short_or_invalid_vectors(spark, k, rows_per_shard):
    valid = {
        1: [1e7 + 0.3, 1.0],
        2: [1e7, 0.02],
        3: [1e30, -1e30],
        4: [0.5],
        5: [],
        6: [-1e30],
    }
    invalid = [
        (7, None),
        (8, [None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = table(spark, [*valid.items(), *invalid, (4, [0.5])])
    result_df = top_k_search(vectors_df, vectors_df, k, 64, rows_per_shard)
    assert collect_sorted(result_df) == list(brute_force(valid, valid, k))
