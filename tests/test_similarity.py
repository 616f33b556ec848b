"""Similarity searches with candidate filtering find every match that brute force finds."""

from __future__ import annotations

import itertools
import random

import pytest

from askloom.functions.text import word_tokens
from askloom.operators import verified
from askloom.operators.similarity import bands
from askloom.operators.similarity import links as linking
from askloom.operators.similarity.bands import (
    find_lsh_candidates,
    find_approximate_matches,
)
from askloom.operators.similarity.links import build_similarity_edges
from askloom.operators.similarity.prefix_filter import stage_with_ids
from askloom.sources.tables import local_table
from tests import builders as b
from tests.brute_force import components, similarity
from tests.comparing import collect_sorted


def generate_near_duplicate_texts(
    seed: int, count: int, sizes=(3, 6, 10, 13, 15, 18, 30)
) -> list[str]:
    """Generate texts from a small vocabulary, most differing from an earlier one by a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = [rng.sample(vocabulary, size) for size in sizes * 2]
    while len(texts) < count:
        words = rng.choice(texts)
        sampled_words = rng.sample(words, max(1, len(words) - rng.randrange(4)))
        texts.append(sampled_words + rng.sample(vocabulary, rng.randrange(4)))
    return sorted({" ".join(words) for words in texts})


def find_similar_pairs(
    spark, texts: list[tuple[str, str]], threshold: float
) -> list[tuple]:
    df = local_table(
        spark, [{"agent": a, "text": t} for a, t in texts], "agent string, text string"
    )
    staged_df = stage_with_ids(df.withColumn("tokens", word_tokens("text")), "texts")
    texts_by_id = {row.id: (row.agent, row.text) for row in staged_df.collect()}
    edges = collect_sorted(
        build_similarity_edges(staged_df, ["agent"], threshold), "id", "other_id"
    )
    return [(texts_by_id[src], texts_by_id[dst]) for src, dst in edges]


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_connected_components_match_brute_force(spark, threshold):
    texts = [("a", text) for text in [*generate_near_duplicate_texts(1, 350), "?", "!"]]
    texts += [("b", text) for _, text in texts[::3]]
    pairs = [
        (x, y)
        for x, y in itertools.combinations(texts, 2)
        if x[0] == y[0] and similarity(x[1], y[1]) >= threshold
    ]
    assert sorted(components(find_similar_pairs(spark, texts, threshold))) == sorted(
        components(pairs)
    )


def test_near_duplicate_clusters_avoid_quadratic_edge_count(spark):
    def make_cluster(size):
        return [
            ("a", " ".join([*(f"s{size}w{n}" for n in range(size)), f"own{k}"]))
            for k in range(400)
        ]

    # The outlier is similar to only one member of the cluster of longer texts.
    outlier = ("a", make_cluster(24)[123][1] + " x1 x2 x3 x4 x5 x6")
    edges = find_similar_pairs(
        spark, [*make_cluster(9), *make_cluster(24), outlier], 0.8
    )
    assert sorted(map(len, components(edges))) == [400, 401]
    assert len(edges) < 3 * 801


@pytest.mark.parametrize("common_from", [12, 1000])
def test_matches_closest_entry_in_small_and_large_catalogs(
    unaided_spark, monkeypatch, common_from
):
    spark = unaided_spark
    monkeypatch.setattr("askloom.operators.similarity.nearest._COMMON", common_from)
    texts = generate_near_duplicate_texts(2, 260, sizes=(2, 5, 9))
    random.Random(3).shuffle(texts)
    catalogs = {
        "small": [None, *texts[:20], texts[0]],
        "large": [None, *texts[:150], texts[0]],
    }
    assert (
        len(catalogs["small"])
        <= verified.SMALL_CATALOG_THRESHOLD
        < len(catalogs["large"])
    )
    agents = [
        b.agent(
            name, b.context(*(b.entry(question, "SELECT 1") for question in entries))
        )
        for name, entries in catalogs.items()
    ]
    queries = list(
        itertools.product([*catalogs, "unknown"], [None, "?", texts[0], *texts[140:]])
    )
    requests = [
        b.request(n, agent=b.agent_name(a), question=q)
        for n, (a, q) in enumerate(queries)
    ]

    expected = []
    for n, (name, question) in enumerate(queries):
        scores = [similarity(question, entry) for entry in catalogs.get(name, [None])]
        best = max(scores)
        expected.append(
            (n, scores.index(best), best) if best >= 0.5 else (n, None, None)
        )
    matches_df = verified.match_verified_queries(
        b.table(spark, "chat_requests", requests), b.table(spark, "agents", agents), 0.5
    )
    assert collect_sorted(matches_df, "request_id", "entry_no", "score") == expected


def test_nearest_verified_question_finds_every_strong_match(spark):
    texts = generate_near_duplicate_texts(4, 400)
    corpus, queries = texts[::2], texts[1::2]
    agents = [
        b.agent(f"a{n}", b.context(b.entry(text.upper(), None)))
        for n, text in enumerate(corpus)
    ]
    requests = [
        b.request(n, question=q)
        for n, q in enumerate([*queries, *queries[:5], corpus[0], " ", None])
    ]
    rows = verified.find_nearest_verified_questions(
        b.table(spark, "chat_requests", requests), b.table(spark, "agents", agents)
    ).collect()

    actual = {row.question: row.score for row in rows}
    assert len(actual) == len(rows) and actual.keys() <= set(queries)
    for row in rows:
        assert row.verified_question in corpus
        assert 0.6 <= row.score == similarity(row.question, row.verified_question)
    best_scores = {
        question: max(similarity(question, other) for other in corpus)
        for question in queries
    }
    strong_matches = {
        question: score for question, score in best_scores.items() if score >= 0.7
    }
    assert len(strong_matches) > 50 and strong_matches.items() <= actual.items()


def test_dissimilar_clusters_sharing_rare_tokens_avoid_all_pairs_scoring(
    spark, monkeypatch
):
    def make_text(*words):
        return "a", " ".join(words)

    templates = [[f"{name}{n}" for n in range(20)] for name in "xy"]
    cluster_texts = [
        make_text(*template, "rare1", "rare2", f"own{template[0]}{k}")
        for template in templates
        for k in range(400)
    ]
    # These texts make each cluster's template tokens more frequent than the two shared tokens.
    background_texts = [
        make_text(*templates[0], *templates[1], *(f"o{k}w{n}" for n in range(12)))
        for k in range(450)
    ]
    pair_counts, score_pairs = [], linking.score_pairs

    def spy_score_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return score_pairs(pairs_df, *args)

    monkeypatch.setattr(linking, "score_pairs", spy_score_pairs)
    assert sorted(
        map(
            len,
            components(
                find_similar_pairs(spark, cluster_texts + background_texts, 0.8)
            ),
        )
    ) == [400, 400]
    assert sum(pair_counts) < 3 * len(cluster_texts)


def test_lsh_yields_few_candidates_with_high_recall_on_small_vocabulary(spark):
    rng = random.Random(6)
    sides = [
        [rng.sample([f"w{n}" for n in range(60)], 8) for _ in range(2500)]
        for _ in range(2)
    ]
    sides[0][:500] = [[*words[1:], "other"] for words in sides[1][:500]]
    rows = (
        [{"id": n, "tokens": words} for n, words in enumerate(side)] for side in sides
    )
    pairs = collect_sorted(
        find_lsh_candidates(
            *(
                local_table(spark, side, "id long, tokens array<string>")
                for side in rows
            )
        )
    )
    assert len(pairs) < 0.02 * 2500**2
    assert (
        sum(query_id == candidate_id < 500 for query_id, candidate_id in pairs)
        >= 0.99 * 500
    )


def test_unrelated_entries_do_not_affect_nearest_question(spark):
    queries = ["a b c d e f x", "a b c d e x y", "a b c d x y z"]
    requests_df = b.table(
        spark,
        "chat_requests",
        [b.request(n, question=q) for n, q in enumerate(queries)],
    )
    for unrelated_count in (0, 300):
        entries = ["a b c d e f", *(f"other thing {n}" for n in range(unrelated_count))]
        agents = [
            b.agent("a", b.context(*(b.entry(question, None) for question in entries)))
        ]
        nearest_df = verified.find_nearest_verified_questions(
            requests_df, b.table(spark, "agents", agents)
        )
        assert collect_sorted(nearest_df, "question", "score") == [
            (queries[0], 6 / 7),
            (queries[1], 5 / 8),
        ]


def test_long_texts_of_common_tokens_yield_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(7)
    originals = [
        rng.sample([f"w{n}" for n in range(60)], rng.randint(16, 26))
        for _ in range(1000)
    ]
    near_duplicates = [words[: -(len(words) // 5)] for words in originals[:50]]
    pair_counts = []
    candidate_pairs = linking.candidate_pairs

    def spy_candidate_pairs(overlaps_df):
        pair_counts.append(overlaps_df.select("id", "other_id").distinct().count())
        return candidate_pairs(overlaps_df)

    monkeypatch.setattr(linking, "candidate_pairs", spy_candidate_pairs)
    edges = find_similar_pairs(
        spark, [("a", " ".join(words)) for words in originals + near_duplicates], 0.8
    )
    assert list(map(len, components(edges))) == [2] * 50
    assert sum(pair_counts) < 0.1 * len(originals) ** 2 / 2


@pytest.mark.parametrize(
    ("session", "slots", "values"), [("spark", 3, 47), ("unaided_spark", 4, 9)]
)
def test_finds_best_match_among_many_templated_candidates(
    request, session, slots, values
):
    spark = request.getfixturevalue(session)
    combinations = itertools.product(
        *([f"s{s}v{v}" for v in range(values)] for s in range(slots))
    )
    corpus = [[*"abcdef", *slot_values] for slot_values in combinations]
    queries = [
        [*words, *"wxyz"[:slots]] for words in random.Random(8).sample(corpus, 200)
    ]
    # This pair collides only in small LSH buckets.
    corpus.append(list("ghijklm"))
    queries.append(list("ghijklmn"))
    input_dfs = (
        local_table(
            spark,
            [{name: n, "tokens": words} for n, words in enumerate(side)],
            f"{name} long, tokens array<string>",
        )
        for name, side in (("text", queries), ("choice", corpus))
    )
    actual = set(
        collect_sorted(
            find_approximate_matches(*input_dfs, 0.6), "text", "choice", "score"
        )
    )

    token_bits = {
        word: 1 << n for n, word in enumerate(set(itertools.chain(*corpus, *queries)))
    }
    query_masks, corpus_masks = (
        [sum(map(token_bits.get, words)) for words in side]
        for side in (queries, corpus)
    )
    expected = set()
    for n, query_mask in enumerate(query_masks):
        scores = [
            (query_mask & mask).bit_count() / (query_mask | mask).bit_count()
            for mask in corpus_masks
        ]
        best = max(scores)
        expected.add((n, scores.index(best), best))
    assert len(actual & expected) == len(queries) == len(actual)


def test_bucket_splitting_limits_exact_search_to_unresolved_texts(spark, monkeypatch):
    template = [f"w{n}" for n in range(17)]
    combinations = itertools.product(
        *([f"s{s}v{v}" for v in range(12)] for s in range(3))
    )
    corpus = [[*template, *slot_values] for slot_values in combinations] + [
        list("klmn")
    ]
    # Extra tokens, in order: absent from the corpus; one from another candidate;
    # three from another candidate; too many for any match.
    extra_tokens = ["xyz", "k", "klm", [f"new{n}" for n in range(14)]]
    queries = [[*corpus[n * 41], *extra_tokens[n % 4]] for n in range(40)]
    exact_search_ids = []
    exact_pairs = bands.exact_pairs

    def spy_exact_pairs(queries_df, *args):
        exact_search_ids.extend(collect_sorted(queries_df, "text"))
        return exact_pairs(queries_df, *args)

    monkeypatch.setattr(bands, "exact_pairs", spy_exact_pairs)
    queries_df = spark.createDataFrame(
        list(enumerate(queries)), "text long, tokens array<string>"
    )
    corpus_df = spark.createDataFrame(
        list(enumerate(corpus)), "choice long, tokens array<string>"
    )
    actual = dict(
        collect_sorted(
            find_approximate_matches(queries_df, corpus_df, 0.6, 0.05), "text", "score"
        )
    )
    best_scores = [
        max(similarity(" ".join(text), " ".join(other)) for other in corpus)
        for text in queries
    ]
    assert actual == {n: score for n, score in enumerate(best_scores) if score >= 0.6}
    assert exact_search_ids == [(n,) for n in range(2, 40, 4)]
