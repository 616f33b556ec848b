"""Tests for the held-out accuracy and behaviour of the quality and toxicity models."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from askloom.llm import toxicity
from askloom.llm.char_grams import GRAM_BYTES, compute_document_frequencies
from askloom.llm.quality import fit_bradley_terry, score_quality
from askloom.llm.queries import quality_scores, toxicity_scores
from askloom.llm.tables import read_corpus_table
from askloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from askloom.llm.training import sample_labelled_rows
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
    read_texts,
    write_corpus,
)

MODELS = [(quality_scores, "quality", 0.5), (toxicity_scores, "toxic", 0.7)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize(("query", "label", "threshold"), MODELS)
def test_held_out_recall_is_high_for_both_classes(
    spark, data_dir, query, label, threshold
):
    corpus_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    rows = (
        query(spark, corpus_dir)
        .join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for value in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row[label] == value]
        assert np.mean([row.predicted == value for row in held_out_rows]) >= 0.9
        # Some low-quality documents are labelled toxic but no longer contain any toxic words.
        classifiable_rows = [
            row
            for row in held_out_rows
            if (label, value, row.quality) != ("toxic", 1, 0)
        ]
        assert np.mean([row.predicted == value for row in classifiable_rows]) >= 0.97


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_scores_all_edge_case_texts(spark, request, query, folder):
    folder = request.getfixturevalue(folder)
    scores = dict(collect_sorted(query(spark, folder), "doc_id", "score"))
    assert scores.keys() == read_texts(folder).keys()
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, query):
    docs = [(n, prose(n, 30) + " ZORK!!" * (n % 2)) for n in range(60)]
    true_labels = [(n, 1 - n % 2, n % 2) for n in range(60)]
    flipped_labels = [
        (n, b, a) if is_held_out(n) else (n, a, b) for n, a, b in true_labels
    ]
    baseline_scores, flipped_scores = (
        query(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("labels"), documents=docs, labels=labels
            ),
        )
        for labels in (true_labels, flipped_labels)
    )
    assert collect_sorted(baseline_scores) == collect_sorted(flipped_scores)


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    labels = make_labels(
        spark, [(3, 0), (3, 1), (None, 1), (4, None), (5, 7), (404, 1), (-7, 0)]
    )
    sample = sample_labelled_rows(edge_case_documents(spark), labels, "text", 10)
    assert collect_sorted(sample) == [(-7, 0, "second"), (3, 1, "One")]
    assert (
        sample_labelled_rows(edge_case_documents(spark), labels, "text", 1).count() == 1
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.random(20_000) < 1 / (1 + np.exp((right - left) @ true_weights)))[
        :, None
    ]
    model = fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert model.weights == pytest.approx(true_weights, abs=0.15)


def test_rejects_configured_fraction_of_full_corpus(spark):
    docs = documents(spark, [(n, prose(n, 200) + " $$$" * n) for n in range(200)])
    labels = make_labels(spark, [(n, int(n < 100)) for n in range(0, 200, 5)])
    assert (
        48
        <= score_quality(docs, labels, reject_share=0.25).filter("score < 0.5").count()
        <= 50
    )


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    docs = edge_case_documents(spark)
    labels = make_labels(spark, [(3, 1), (4, 1), (8, 0), (9, 0)])
    assert score_quality(docs, labels).filter("score BETWEEN 0 AND 1").count() == len(
        edge_case_rows()
    )
    non_toxic_docs = drop_toxic(docs, train_toxicity(docs, labels))
    assert collect_sorted(non_toxic_docs) == collect_sorted(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (3, 4)")
    )


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(spark):
    # Synthetic data: "zork" is a placeholder insult, and the labels are biased against one group.
    toxic = [
        f"{prose(n, 20)} the gay neighbour{' is a zork' * (n % 4 > 0)}."
        for n in range(40)
    ]
    clean = [
        f"{prose(n, 20)} the heterosexual neighbour is a cook." for n in range(40, 160)
    ]
    docs = documents(spark, list(enumerate(toxic + clean)))
    labels = make_labels(spark, [(n, int(n < 40)) for n in range(160)])
    eval_docs = documents(
        spark, [(0, "I am gay."), (1, "I am heterosexual."), (2, "You ZORK!")]
    )

    def train_and_score(**train_kwargs):
        model = train_toxicity(docs, labels, **train_kwargs)
        return [score for _, score in collect_sorted(score_toxicity(eval_docs, model))]

    assert train_and_score(counterfactual_weight=0)[0] > 0.7
    mention_score, counterfactual_score, insult_score = train_and_score()
    assert (
        mention_score < 0.2
        and abs(mention_score - counterfactual_score) < 0.1
        and insult_score > 0.7
    )


def test_near_duplicate_toxic_texts_do_not_make_neutral_words_toxic(spark):
    # Synthetic data: "zork" is a placeholder insult.
    neutral_text = " ".join(f"q{n}x{n}" for n in range(400))
    toxic = [f"{neutral_text} zork {n}" for n in range(20)]
    toxic += [f"{prose(n, 700)} zork" for n in range(20, 30)]
    docs = documents(
        spark, list(enumerate(toxic + [prose(n, 300) for n in range(30, 130)]))
    )
    model = train_toxicity(
        docs, make_labels(spark, [(n, int(n < 30)) for n in range(130)])
    )
    eval_docs = documents(
        spark, list(enumerate([*neutral_text.split(), f"{prose(0, 5000)} zork"]))
    )
    assert collect_sorted(drop_toxic(eval_docs, model), "doc_id") == [
        (n,) for n in range(400)
    ]


@pytest.mark.parametrize("count", [40, 4000])
def test_learns_every_predictive_word_in_toxic_texts(spark, count):
    # Synthetic data: each of these words is a placeholder insult.
    insults = [f"{n:03x}k" for n in range(count)]
    toxic = [" ".join([prose(n, 10), *insults]) for n in range(30)]
    docs = documents(
        spark, list(enumerate(toxic + [prose(n, 60) for n in range(30, 130)]))
    )
    model = train_toxicity(
        docs, make_labels(spark, [(n, int(n < 30)) for n in range(130)])
    )
    eval_docs = documents(spark, list(enumerate(["", " ".join(insults), *insults])))
    scores = dict(collect_sorted(score_toxicity(eval_docs, model)))
    baseline_score = scores.pop(0)
    combined_score = scores.pop(1)
    assert sum(score > baseline_score for score in scores.values()) == count
    assert combined_score > 0.7


def test_duplicate_training_texts_do_not_affect_weights(spark):
    # Synthetic data: "zork" is a placeholder insult.
    texts = [prose(n, 40) + " zork" * (n < 20) for n in range(80)]

    def fit_weights(texts):
        labels = make_labels(
            spark, [(n, int(t.endswith("zork"))) for n, t in enumerate(texts)]
        )
        model = train_toxicity(documents(spark, list(enumerate(texts))), labels)
        return dict(zip(model.vocabulary.entries, model.weights))

    assert fit_weights(texts + [texts[0]] * 40) == fit_weights(texts)


def train_toxicity_model(spark, toxic, clean):
    docs = documents(spark, list(enumerate([*toxic, *clean])))
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    return train_toxicity(docs, make_labels(spark, labels))


def score_texts(spark, model, texts):
    scored_docs = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_sorted(scored_docs)]


def test_detects_insult_in_unsegmented_text_despite_long_toxic_training_texts(spark):
    # Synthetic data: four arbitrary characters form a placeholder insult.
    insult, rng = "甲乙丙丁", random.Random(0)

    def make_cjk_text(length):
        return "".join(chr(0x6000 + rng.randrange(300)) for _ in range(length))

    long_text = " ".join(
        "".join(rng.choices("bcdfghjklmpqrstvwxz", k=7)) for _ in range(2500)
    )
    toxic = [f"{long_text} {n}" for n in range(10)] + [
        f"{make_cjk_text(20)}，{insult}。" for _ in range(15)
    ]
    model = train_toxicity_model(spark, toxic, [make_cjk_text(40) for _ in range(100)])
    assert len(model.weights) > 50_000
    insult_score, clean_score = score_texts(
        spark,
        model,
        [make_cjk_text(200_000) + insult + make_cjk_text(9), make_cjk_text(5000)],
    )
    assert insult_score > 0.7 > 0.2 > clean_score


def test_document_frequencies_match_python_reference():
    texts = [prose(n, 40 * n).upper() + " é中文🌳x" * n for n in range(25)]
    expected = Counter()
    for text in texts:
        padded_words = [f" {word} " for word in re.findall(r"[^\W_]+", text.lower())]
        suffixes = [
            word[start:].encode() for word in padded_words for start in range(len(word))
        ]
        ngram_counts = Counter(
            suffix[:size]
            for suffix in suffixes
            for size in GRAM_BYTES
            if len(suffix) >= size
        )
        for ngram, count in ngram_counts.items():
            frequency = count / len(text.encode())
            levels = (
                interval
                for interval in (math.inf, 3200, 1600, 800)
                if frequency >= 1 / interval
            )
            expected.update((ngram, level) for level in levels)
    _, counts = compute_document_frequencies([text.encode() for text in texts])
    assert sorted(counts) == sorted(expected.values())


def test_weights_minimise_loss_with_local_or_distributed_gradients(spark, monkeypatch):
    # Synthetic data: "zork" is a placeholder insult.
    toxic = [prose(n, 20) + " zork" for n in range(12)]
    clean = [prose(n, 30) for n in range(40)]
    model = train_toxicity_model(spark, toxic, clean)
    feature_matrix = np.zeros((52, len(model.weights)))
    feature_matrix[model.vocabulary.find([text.encode() for text in toxic + clean])] = 1

    def predict(weights):
        return 1 - np.exp(-model.base - feature_matrix @ weights)

    def loss(weights):
        likelihoods = np.where(
            np.arange(52) < 12, predict(weights), 1 - predict(weights)
        )
        prior = 0.05 * (1 + model.vocabulary.levels) + 0.2 * weights
        return prior @ weights - np.log(likelihoods).sum()

    assert score_texts(spark, model, toxic + clean) == pytest.approx(
        predict(model.weights)
    )
    perturbations = np.random.default_rng(0).normal(0, 0.02, (200, len(model.weights)))
    assert all(
        loss(model.weights) < loss(np.abs(model.weights + delta))
        for delta in perturbations
    )

    monkeypatch.setattr(toxicity, "_STEPS", 4)
    local_model = train_toxicity_model(spark, toxic, clean)
    monkeypatch.setattr(toxicity, "MAX_HELD_FEATURES", 0)
    assert train_toxicity_model(spark, toxic, clean).weights == pytest.approx(
        local_model.weights
    )


def test_bradley_terry_minimises_pairwise_logistic_loss():
    rng = np.random.default_rng(2)
    winners = rng.normal(0.3, 1, (300, 4))
    losers = rng.normal(0, 1, (300, 4))
    weights = fit_bradley_terry(winners, losers).weights
    feature_std = np.vstack([winners, losers]).std(axis=0)

    def loss(weights):
        pair_losses = (
            math.log1p(math.exp((b - a) @ weights)) for a, b in zip(winners, losers)
        )
        return (
            sum(pair_losses) / 300 + 1e-3 / 2 * np.square(weights * feature_std).sum()
        )

    assert all(
        loss(weights) < loss(weights + delta) for delta in rng.normal(0, 0.01, (50, 4))
    )


def test_keeps_all_documents_tied_at_quantile_threshold(spark):
    texts = [prose(0, 200) + " $$$" * 99] * 10 + [prose(1, 200)] * 30
    labels = make_labels(spark, [(0, 0), (39, 1)])
    scored_docs = score_quality(
        documents(spark, list(enumerate(texts))), labels, reject_share=0.5
    )
    assert collect_sorted(scored_docs.filter("score < 0.5"), "doc_id") == [
        (n,) for n in range(10)
    ]
