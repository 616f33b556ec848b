"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's strength is a linear function of its text features, and it is preferred to another
with probability ``sigmoid(strength - other strength)``.
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, least, lit

from askloom.llm.training import MAX_TRAINING_ROWS, sample_labelled_rows
from askloom.llm.workers import map_texts
from askloom.sources.workspace import stage

PAIRS_PER_DOCUMENT = 4

_BYTE_CLASSES = tuple(
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#$%&*+<=>@\\^_`{|}~",
    )
)
_FEATURE_COUNT = 2 * (len(_BYTE_CLASSES) + 8) + 2
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 25
# Strengths are binned at this resolution and clipped to this magnitude to bound the histogram size.
_BINS_PER_UNIT = 64
_MAX_STRENGTH = 256.0


@dataclass(frozen=True)
class BradleyTerryModel:
    """A fitted Bradley-Terry model: feature weights and the feature vector with zero strength."""

    weights: np.ndarray
    origin: np.ndarray

    def strength(self, features_col: str = "features") -> Column:
        """Return each row's strength, with its magnitude clipped to ``_MAX_STRENGTH``."""
        terms = (
            (col(features_col)[index] - float(origin)) * float(weight)
            for index, (weight, origin) in enumerate(zip(self.weights, self.origin))
        )
        return greatest(lit(-_MAX_STRENGTH), least(lit(_MAX_STRENGTH), sum(terms)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a quality model and return each row's ``doc_id``, ``strength`` and ``score``.

    ``labels`` has ``doc_id`` and ``label``, where 1 is preferred to 0. The model is fitted on at
    most ``max_training_rows`` labelled rows. The score is the probability of being preferred to a
    document at the ``reject_share`` quantile of all strengths, so that fraction scores below 0.5;
    ties are not rejected. The default is the quantile that best separates the labels.

    Null text is treated as empty. Duplicate rows and rows with a null id are scored normally, and
    other columns are ignored. If either class is missing, there are no preference pairs and all
    rows score 0.5. Empty input gives an empty result. Time and memory are linear in text length.
    """
    features_df = map_texts(docs, _extract_feature_rows, "features array<float>")
    features_df = stage(features_df, "features")
    sample = sample_labelled_rows(features_df, labels, "features", max_training_rows)
    sample = sample.toArrow().sort_by("doc_id")
    features = _to_feature_matrix(sample["features"])
    is_positive = sample["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return features_df.selectExpr("doc_id", "0D AS strength", "0.5D AS score")
    model = fit_bradley_terry(
        *_build_preference_pairs(features[is_positive], features[~is_positive])
    )
    strengths_df = features_df.select("doc_id", model.strength().alias("strength"))
    quantiles, cdf = _compute_quantiles(strengths_df)
    if reject_share is None:
        threshold = _find_best_threshold(
            quantiles, (features - model.origin) @ model.weights, is_positive
        )
    else:
        threshold = quantiles[np.searchsorted(cdf, reject_share, "right") - 1]
    return strengths_df.withColumn(
        "score", 1 / (1 + exp(float(threshold) - col("strength")))
    )


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> BradleyTerryModel:
    """Minimise the logistic loss on pairwise feature differences using Newton's method."""
    features = np.concatenate([winners, losers])
    scale = np.maximum(features.std(axis=0), 1e-2)
    differences = (winners - losers) / scale
    ridge = _L2_PENALTY * len(differences) * np.eye(len(scale))
    weights = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences + ridge
        weights += np.linalg.solve(
            hessian, differences.T @ error_prob - ridge @ weights
        )
    return BradleyTerryModel(weights / scale, features.mean(axis=0))


def extract_text_features(text: bytes) -> list[float]:
    """Return character, word and line ratios, their square roots, and text length features.

    No feature depends on a vocabulary, so one model works for all languages.
    """
    words, lines = text.split(), text.splitlines()
    size, word_count, line_count = (
        max(len(items), 1) for items in (text, words, lines)
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    ratios = [
        *(
            (len(text) - len(text.translate(None, byte_class))) / size
            for byte_class in _BYTE_CLASSES
        ),
        len(words) / size,
        len(lines) / size,
        min(len(zlib.compress(text, 1)) / size, 1),
        np.count_nonzero((word_lengths > 1) & (word_lengths <= 3)) / word_count,
        np.count_nonzero(word_lengths > 12) / word_count,
        len(set(words)) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        (len(lines) - len(set(lines))) / line_count,
    ]
    return [*ratios, *map(math.sqrt, ratios), math.log(word_count), word_count**-0.5]


def _extract_feature_rows(texts: list[bytes]) -> list[tuple]:
    return [(extract_text_features(text),) for text in texts]


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    values = features.combine_chunks().flatten().to_numpy()
    return values.astype(float).reshape(-1, _FEATURE_COUNT)


def _build_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair positive with negative examples, sampling evenly within each class."""
    pair_count = PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
    shuffled = np.random.default_rng(0).permutation(pair_count)
    return (
        positives[np.arange(pair_count) % len(positives)],
        negatives[shuffled % len(negatives)],
    )


def _compute_quantiles(strengths_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the strength histogram's edges and the exact fraction of documents below each."""
    bin_counts = strengths_df.groupBy(
        floor(col("strength") * _BINS_PER_UNIT).alias("bin")
    ).count()
    histogram = bin_counts.toArrow().sort_by("bin")
    bins = histogram["bin"].to_numpy()
    counts = histogram["count"].to_numpy()
    edges = np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1])
    return edges / _BINS_PER_UNIT, np.cumsum([0, *counts]) / counts.sum()


def _find_best_threshold(
    thresholds: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the threshold with the fewest misclassifications, choosing the most central on ties."""
    false_negatives = np.searchsorted(np.sort(strengths[is_positive]), thresholds)
    true_negatives = np.searchsorted(np.sort(strengths[~is_positive]), thresholds)
    errors = false_negatives - true_negatives
    best = thresholds[errors == errors.min()]
    return best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]
