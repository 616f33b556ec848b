"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from askloom.llm.jaccard.boxes import search_tiles
from askloom.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from askloom.llm.jaccard.routing import build_grid_tiles
from askloom.llm.jaccard.rtree import CountTree
from askloom.llm.jaccard.shingles import Similarity, count_vector
from askloom.llm.queries import near_duplicate_groups
from askloom.operators import joins
from tests.comparing import collect_sorted
from tests.llm.corpora import documents, edge_case_documents, prose, read_texts


def shingle_sets(texts, width):
    words_by_doc = {
        n: re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        for n, text in texts.items()
    }
    return {
        n: {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for n, words in words_by_doc.items()
    }


def brute_force_pairs(shingles, threshold):
    for a, b in itertools.combinations(sorted(shingles), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 2 * min_size >= max_size:
            overlap = len(shingles[a] & shingles[b])
            if overlap and overlap >= threshold * (min_size + max_size - overlap):
                yield a, b, overlap, min_size + max_size - overlap


def brute_force_groups(texts, similarity):
    shingles = shingle_sets(texts, similarity.width)
    groups = {n: {n} for n in texts}
    for a, b, *_ in brute_force_pairs(shingles, similarity.threshold):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return [(n, len(shingles[n]), min(groups[n])) for n in sorted(texts)]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowds():
    """Return two clusters near the threshold, an edit chain, and texts sharing only a long prefix."""
    texts = [apply_random_edits(prose(n % 2, 120), n % 5, n) for n in range(160)]
    texts += itertools.accumulate(
        range(25), lambda text, n: apply_random_edits(text, 1, n), initial=prose(7, 90)
    )
    texts += [prose(8, 100) + " " + prose(100 + n, 5 + n) for n in range(30)]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force_groups(read_texts(corpus), Similarity(4, Fraction(85, 100)))
    assert collect_sorted(near_duplicate_groups(spark, corpus)) == expected


def test_groups_match_brute_force_with_many_slices(unaided_spark, crowds, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    join = JaccardJoin(
        documents(unaided_spark, list(crowds.items())), slice_weight=12_000
    )
    assert collect_sorted(join.groups()) == brute_force_groups(crowds, Similarity())


def test_pairs_and_exact_duplicates_cover_all_matches(spark, crowds):
    join = JaccardJoin(documents(spark, list(crowds.items())), slice_weight=30_000)
    shingles = shingle_sets(crowds, 5)
    copies = dict(collect_sorted(join.copies()))
    assert copies and all(
        first < n and shingles[first] == shingles[n] for n, first in copies.items()
    )
    distinct = {
        n: shingle_set for n, shingle_set in shingles.items() if n not in copies
    }
    assert collect_sorted(join.pairs()) == list(
        brute_force_pairs(distinct, Fraction(4, 5))
    )


def test_deduplication_threshold_is_inclusive_and_edge_case_rows_are_kept(spark):
    words = [f"w{n}" for n in range(14)]
    at_threshold = [(20, words), (21, words[:12])]
    below_threshold = [(30, words[::-1]), (31, words[:2:-1])]
    boundary_docs = documents(
        spark, [(n, " ".join(tokens)) for n, tokens in at_threshold + below_threshold]
    )
    docs = edge_case_documents(spark).unionByName(
        boundary_docs, allowMissingColumns=True
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [n for (n,) in collect_sorted(deduped_df, "doc_id")] == [
        -7,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        20,
        30,
        31,
    ]


def test_tree_candidates_match_brute_force_weighted_jaccard(crowds):
    similarity = Similarity()
    rows = np.arange(len(crowds))
    points = np.array(
        [count_vector(similarity.shingles(text.encode())) for text in crowds.values()]
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(rows, 2)
        if 5 * np.minimum(points[a], points[b]).sum()
        >= 4 * np.maximum(points[a], points[b]).sum()
    ]
    assert (
        sorted(CountTree(points, rows, similarity).candidates(rows, rows.copy()))
        == expected
    )


def test_tiling_cost_is_linear_in_connected_component_size(spark):
    members_df = spark.range(50_000).selectExpr(
        "0L AS cell", "id AS doc_id", "100L AS size", "least(id, 5) AS label"
    )
    sizes = [
        size
        for _, size in build_grid_tiles(members_df, 2**18)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert sum(sizes) < 55_000 and max(sizes) < 400


def test_templated_pages_are_paired_at_most_once_and_pruned_by_bounding_boxes(
    spark, monkeypatch
):
    def make_page(seed):
        words = prose(0, 100).split()
        rng = random.Random(seed)
        for slot in range(8):
            words[12 * slot + 5] = f"value{rng.randrange(3)}"
        return " ".join(words) + f" {prose(1, 40)}" * (seed % 2)

    def spy_search_tiles(*args):
        search_results.append(search_tiles(*args))
        return search_results[-1]

    texts = {n: make_page(n) for n in range(400)}
    search_results = []
    tiles = defaultdict(list)
    monkeypatch.setattr("askloom.llm.jaccard.join.search_tiles", spy_search_tiles)
    join = JaccardJoin(documents(spark, list(texts.items())), slice_weight=25_000)
    assert collect_sorted(join.groups()) == brute_force_groups(texts, Similarity())
    for tile, side, doc_id in collect_sorted(
        search_results[0], "tile", "side", "doc_id"
    ):
        tiles[tile].append((side, doc_id))
    pair_counts = Counter(
        frozenset((id_a, id_b))
        for members in tiles.values()
        for (side_a, id_a), (side_b, id_b) in itertools.combinations(members, 2)
        if side_a + side_b == 0
    )
    assert max(pair_counts.values()) == 1 and len(pair_counts) < 0.6 * 400 * 399 / 2


def test_small_tree_prunes_by_bounding_boxes(monkeypatch):
    similarity = Similarity()
    rows = np.arange(8)
    calls = []
    texts = [
        apply_random_edits(prose(n % 4, 100 + 50 * (n % 4)), 1, n)
        for n in rows.tolist()
    ]
    points = np.array(
        [count_vector(similarity.shingles(text.encode())) for text in texts]
    )
    monkeypatch.setattr(
        CountTree, "_pairs", lambda _, *args: calls.append(args[:2]) or ()
    )
    list(CountTree(points, rows, similarity).candidates(rows, rows.copy()))
    assert sum(len(queries) * len(members) for queries, members in calls) == 16
