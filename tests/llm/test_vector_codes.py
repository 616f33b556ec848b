"""Tests for product quantization against brute-force k-means in exact integer arithmetic."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from askloom.llm.queries import vector_codes
from askloom.llm.vector_codes.bounds import follow, search
from askloom.llm.vector_codes.quantizer import (
    MAX_ERROR,
    compress_vectors,
    decoded,
    encode_vectors,
)
from askloom.sources.tables import local_table
from tests.comparing import collect_sorted


def nearest(part, codebook):
    """Return the nearest centroid's squared distance and index, breaking ties by lowest index."""
    distances = [
        sum((a - b) ** 2 for a, b in zip(part, centroid)) for centroid in codebook
    ]
    return min(distances), distances.index(min(distances))


def reference_codes(embeddings, parts=8, entries=16, rounds=6):
    """Return the code and quantization error for each vector ID, along with the codebooks."""
    vectors = {
        vec_id: [math.floor(4096 * x) for x in vector]
        for vec_id, vector in sorted(embeddings.items())
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    sub_dim = math.ceil(max(map(len, vectors.values()), default=0) / parts)
    padded = [
        vector + [0] * (parts * sub_dim - len(vector)) for vector in vectors.values()
    ]
    codebooks, subspace_matches = [], []
    for subspace in range(parts):
        points = [
            vector[subspace * sub_dim : (subspace + 1) * sub_dim] for vector in padded
        ]
        codebook = points[:entries]
        for _ in range(rounds):
            assignments = [nearest(point, codebook)[1] for point in points]
            for index in set(assignments):
                cluster = [
                    point for point, label in zip(points, assignments) if label == index
                ]
                codebook[index] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
        codebooks.append(codebook)
        subspace_matches.append([nearest(point, codebook) for point in points])
    codes = {
        vec_id: (
            bytes(index for _, index in matches),
            sum(error for error, _ in matches),
        )
        for vec_id, matches in zip(vectors, zip(*subspace_matches))
    }
    return codes, codebooks


def make_vectors(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return local_table(spark, records, "vec_id bigint, embedding array<double>")


def test_corpus_codes_match_reference(spark, corpus):
    rows = {
        row["vec_id"]: row
        for row in pq.read_table(f"{corpus}/embeddings.parquet").to_pylist()
    }
    codes, codebooks = reference_codes(
        {vec_id: row["embedding"] for vec_id, row in rows.items()}
    )
    components = ",".join(
        str(x) for codebook in codebooks for centroid in codebook for x in centroid
    )
    digest = hashlib.sha256(components.encode()).hexdigest()
    error_by_label = Counter()
    for vec_id, (_, error) in codes.items():
        error_by_label[rows[vec_id]["label"]] += error
    assert collect_sorted(vector_codes(spark, corpus)) == [
        (vec_id, code.hex(), error, error_by_label[rows[vec_id]["label"]], digest)
        for vec_id, (code, error) in codes.items()
    ]


@pytest.mark.parametrize(
    "embeddings",
    [
        [[], []],
        [[0.5, -0.3, 0.1]],
        [[n % 3 / 4096, -(n % 2) / 4096] for n in range(60)],
        [[(-1) ** n * 10.0 ** (n % 15), n / 7, -0.0001][: n % 4] for n in range(60)],
    ],
    ids=["no components", "one vector", "ties", "huge and ragged"],
)
def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(
    spark, embeddings
):
    rows = [*enumerate(embeddings), (0, embeddings[0]), (None, [9.0]), (99, None)]
    conflicting_columns = dict.fromkeys(
        ["vector", "bounds", "entries", "kept", "code"], lit("extra")
    )
    vectors_df = make_vectors(spark, rows).withColumns(conflicting_columns)
    result = compress_vectors(vectors_df, parts=2, entries=8, rounds=2, keep=["bounds"])
    codes, codebooks = reference_codes(
        dict(enumerate(embeddings)), parts=2, entries=8, rounds=2
    )
    assert result.codebooks.tolist() == codebooks
    assert collect_sorted(result.codes) == [
        (vec_id, code, min(error, MAX_ERROR), "extra")
        for vec_id, (code, error) in codes.items()
    ]


def test_bounds_prune_most_searches_and_fewer_are_tracked_as_centroids_converge(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(16, 8))[np.arange(3000) % 16] + rng.normal(size=(3000, 8)) / 8
    )
    vectors_df = make_vectors(spark, enumerate(points.tolist())).repartition(3)
    result = compress_vectors(vectors_df, parts=2, rounds=3)
    assert [len(counts) - 2 for counts in result.failures] == [4, 2, 2]
    assert all(sum(counts) == 6000 and counts[0] > 5400 for counts in result.failures)

    decoded_df = result.codes.select(
        "vec_id", "error", decoded(col("code"), result.codebooks)
    )
    for vec_id, error, vector in decoded_df.collect():
        assert (
            np.square(np.floor(points[vec_id] * 4096) - np.array(vector) * 4096).sum()
            == error
        )


def test_encodes_new_batch_with_existing_codebooks(spark):
    rng = np.random.default_rng(3)
    codebooks = rng.integers(-9, 9, (2, 8, 2))
    points = rng.integers(-9, 9, (50, 2, 2))
    rows = [
        *enumerate((points.reshape(50, 4) / 4096).tolist()),
        (50, [0.0] * 5),
        (51, None),
    ]
    matches = [
        list(map(nearest, point, codebooks.tolist())) for point in points.tolist()
    ]
    expected = [
        (n, bytes([a[1], b[1]]), a[0] + b[0]) for n, (a, b) in enumerate(matches)
    ]
    batch_df = make_vectors(spark, rows)
    assert collect_sorted(encode_vectors(batch_df, codebooks)) == [
        *expected,
        (50, None, None),
    ]
    assert collect_sorted(encode_vectors(batch_df, codebooks[:, :0])) == [
        (n, None, None) for n in range(51)
    ]


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([2, 50, 2**27]))
def test_bounds_and_assignments_stay_correct_after_centroid_updates(
    seed, entries, scale
):
    rng = np.random.default_rng(seed)
    points, codebook = (
        rng.integers(-scale, scale, (count, 3)) for count in (80, entries)
    )
    num_tracked = int(rng.integers(entries))
    state = search(points, codebook, num_tracked)
    for step in (scale, 2, 1, 1):
        prev_codebook = codebook
        codebook = codebook + rng.integers(-step, step, codebook.shape)
        num_tracked = max(num_tracked - int(rng.integers(2)), 0)
        state, _ = follow(points, state.narrowed(num_tracked), prev_codebook, codebook)
        squared_distances = np.square(points[:, None] - codebook).sum(axis=2)
        assert state.entries[:, 0].tolist() == squared_distances.argmin(axis=1).tolist()
        distances = np.sqrt(squared_distances)
        tracked_distances = np.take_along_axis(
            distances, state.entries.astype(int), axis=1
        )
        np.put_along_axis(distances, state.entries.astype(int), np.inf, axis=1)
        assert (state.bounds[:, 0] >= tracked_distances[:, 0]).all()
        assert (state.bounds[:, 1:-1] <= tracked_distances[:, 1:]).all()
        assert (state.bounds[:, -1] <= distances.min(axis=1)).all()
        assert (state.bounds[:, 1:-1] <= state.bounds[:, 2:]).all()
