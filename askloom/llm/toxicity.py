"""A toxicity classifier with a counterfactual penalty on sensitivity to identity terms.

Each n-gram has a non-negative weight at each frequency level. A text scores
``1 - exp(-evidence)``, where the evidence is a base rate plus its feature weights (a noisy OR).
An explicit insult thus contributes regardless of text length, while an ambiguous word contributes
only when it is frequent.

Training minimises the log loss plus the squared change in evidence when identity terms are swapped
in the labelled sentences, following Garg et al., "Counterfactual fairness in text classification
through robustness" (2019).
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    size,
    struct,
)

from askloom.llm.char_grams import (
    Vocabulary,
    compute_document_frequencies,
    aggregate_by_slot,
)
from askloom.llm.identities import IDENTITY_GROUPS, IdentityTermSwapper
from askloom.llm.training import MAX_TRAINING_ROWS, sample_labelled_rows
from askloom.llm.workers import map_texts, text_bytes, select_text_bytes
from askloom.sources.workspace import stage, stage_and_measure
from askloom.workers import map_rows, prepare_workers

THRESHOLD = 0.7

# Fit on the driver when the examples have at most this many features in total (64 MB). Above that,
# each step aggregates its gradient in Spark. Both paths produce the same model.
MAX_HELD_FEATURES = 2**24

# Clean-document pseudocount added to every feature, and added again for each frequency level. When
# the training data is inconclusive, this favours a word's presence over its frequency.
_PRIOR_CLEAN_COUNT = 0.05
_RIDGE = 0.2
_MIN_LOG_RATIO = 5
_FIRST_WEIGHT = 1 / 64
_STEPS = 600
_STEP_SIZE = 0.1
_PAIRS_PER_BATCH = 256
_EXAMPLES_PER_BATCH = 64
_TEXTS_PER_COUNT = 64
_COUNTS_HELD = 2**20

_GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of toxicity features, their weights, and the base evidence (bias term)."""

    vocabulary: Vocabulary
    weights: np.ndarray
    base: float

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text gets the base rate."""
        prepare_workers(spark)

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                doc_indices, feature_indices = self.vocabulary.find(texts.to_pylist())
                evidence = self.base + np.bincount(
                    doc_indices, self.weights[feature_indices], len(texts)
                )
                yield pa.array(-np.expm1(-evidence))

        return toxicity(text_bytes(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with a null id.

    Null text is treated as empty, other columns are ignored, and empty input gives empty output.
    Time and memory are linear in text length.
    """
    return select_text_bytes(docs, "doc_id").select(
        "doc_id", model.score(docs.sparkSession).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Does not shuffle."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 10.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` documents whose ``label`` is 1 if toxic, else 0.

    Examples are deduplicated by text and label. Texts stay on the executors. Every discriminative
    feature is included in the fixed-size model. Without toxic examples, every text scores close
    to 0.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", text_bytes())
    labelled = sample_labelled_rows(texts, labels, "text", max_training_rows)
    sample, (n_toxic, n_total) = stage_and_measure(
        labelled.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id")),
        "examples",
        struct(count_if(col("label") == 1), count("*")),
    )
    slots = aggregate_by_slot(
        _select_discriminative_features(sample, n_toxic, n_total - n_toxic), "clean"
    )
    vocabulary = Vocabulary(slots)
    toxic_examples = map_texts(
        sample.filter("label = 1"),
        partial(_extract_feature_rows, vocabulary),
        "features array<int>",
    )
    penalty = _build_counterfactual_penalty(
        sample, vocabulary, IdentityTermSwapper(identity_groups)
    )
    prior = _PRIOR_CLEAN_COUNT * np.append(1 + vocabulary.levels, 1)
    clean_counts = np.append(slots["clean"].to_numpy(), n_total - n_toxic) + prior
    weights = _fit_weights(
        _make_gradient_fn(toxic_examples), clean_counts, penalty, counterfactual_weight
    )
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def _select_discriminative_features(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Select features that are overrepresented in toxic documents, by log-likelihood ratio.

    Clean texts are scanned only for features frequent enough in toxic texts to reach the threshold.
    """
    base_rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    # Small samples cannot reach the usual threshold for rejecting spurious features, so lower it.
    min_log_ratio = min(_MIN_LOG_RATIO, -math.log(base_rate) * n_toxic / 2)
    toxic_counts = _count_document_frequencies(sample.filter("label = 1"), "toxic")
    max_log_ratio = col("toxic") * -math.log(base_rate)
    candidates = stage(toxic_counts.filter(max_log_ratio >= min_log_ratio), "features")
    clean_counts = _count_document_frequencies(
        sample.filter("label = 0"), "clean", Vocabulary(aggregate_by_slot(candidates))
    )
    counts = candidates.join(clean_counts, "feature", "left").fillna(0, ["clean"])
    doc_count = col("toxic") + col("clean")
    log_ratio = sum(
        col(label) * log(greatest(label, lit(1)) / doc_count / rate)
        for label, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    return counts.filter(
        (col("toxic") > doc_count * base_rate) & (log_ratio >= min_log_ratio)
    )


def _count_document_frequencies(
    docs: DataFrame, name: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Count documents per ``feature``, pre-aggregating within each task before the shuffle."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        features, counts = map(np.concatenate, zip(*partial_counts))
        encoded = pa.array(features).dictionary_encode()
        totals = np.bincount(encoded.indices, counts).astype(np.int64)
        return encoded.dictionary.to_numpy(), totals

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, buffer = (
            text for batch in batches for text in batch["text"].to_pylist()
        ), []
        for text_batch in itertools.batched(texts, _TEXTS_PER_COUNT):
            buffer.append(compute_document_frequencies(text_batch, vocabulary))
            if sum(len(features) for features, _ in buffer) > _COUNTS_HELD:
                buffer = [merge_counts(buffer)]
                if len(buffer[0][0]) > _COUNTS_HELD // 2:
                    yield pa.record_batch(list(buffer.pop()), names=["feature", name])
        if buffer:
            yield pa.record_batch(list(merge_counts(buffer)), names=["feature", name])

    counts = select_text_bytes(docs).mapInArrow(
        count_partition, f"feature long, {name} long"
    )
    return counts.groupBy("feature").agg(F.sum(name).alias(name))


def _extract_feature_arrays(
    vocabulary: Vocabulary, texts: Sequence[bytes]
) -> list[np.ndarray]:
    doc_indices, feature_indices = vocabulary.find(texts)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return [feature_indices[start:end] for start, end in itertools.pairwise(offsets)]


def _extract_feature_rows(vocabulary: Vocabulary, texts: list[bytes]) -> list[tuple]:
    return [
        (features.tolist(),) for features in _extract_feature_arrays(vocabulary, texts)
    ]


def _build_counterfactual_penalty(
    sample: DataFrame, vocabulary: Vocabulary, swapper: IdentityTermSwapper
) -> pa.Table:
    """Build the sparse matrix G such that ``w G w`` sums the squared evidence changes over all swaps.

    A swap changes only identity-term features, so their count bounds the number of entries.
    """

    def sum_outer_products(
        rows: Iterator[tuple[bytes]],
    ) -> Iterator[tuple[int, int, int]]:
        pairs = (
            pair
            for (text,) in rows
            for pair in swapper.pairs(text.decode(errors="replace"))
        )
        entries: Counter[tuple[int, int]] = Counter()
        for batch in itertools.batched(pairs, _PAIRS_PER_BATCH):
            sentences = [sentence.encode() for pair in batch for sentence in pair]
            feature_sets = [
                set(features.tolist())
                for features in _extract_feature_arrays(vocabulary, sentences)
            ]
            for before, after in itertools.batched(feature_sets, 2):
                for row, column in itertools.product(before ^ after, repeat=2):
                    entries[row, column] += (
                        1 if (row in before) == (column in before) else -1
                    )
        return ((*coords, value) for coords, value in entries.items())

    entries = map_rows(
        select_text_bytes(sample), sum_outer_products, "row int, col int, value long"
    )
    summed = entries.groupBy("row", "col").agg(F.sum("value").alias("value"))
    return summed.toArrow().sort_by([("row", "ascending"), ("col", "ascending")])


def _fit_weights(
    pull: _GradientFn,
    clean_counts: np.ndarray,
    penalty: pa.Table,
    penalty_weight: float,
) -> np.ndarray:
    """Fit the feature weights, with the bias shared by all documents as the last element.

    A clean document's loss equals its evidence, so only feature counts are needed for clean
    documents. The problem is convex. Each step applies a multiplicative update, scaling a weight by
    the ratio of the negative to the positive part of its loss gradient, which keeps it positive.
    """
    n_weights = len(clean_counts)
    rows, columns, values = (column.to_numpy() for column in penalty.columns)
    weights = np.full(n_weights, _FIRST_WEIGHT)
    for _ in range(_STEPS):
        penalty_grad = 2 * penalty_weight * values * weights[columns]
        grad_neg = pull(weights) + np.bincount(
            rows, np.maximum(-penalty_grad, 0), n_weights
        )
        grad_pos = clean_counts + 2 * _RIDGE * weights
        grad_pos = grad_pos + np.bincount(rows, np.maximum(penalty_grad, 0), n_weights)
        weights *= (grad_neg / grad_pos).clip(1e-2, 1e2) ** _STEP_SIZE
    return weights


def _make_gradient_fn(examples: DataFrame) -> _GradientFn:
    """Return a function that maps weights to the log-likelihood gradient over all toxic examples."""
    examples, total_features = stage_and_measure(
        examples, "example_features", F.sum(size("features"))
    )
    if (total_features or 0) <= MAX_HELD_FEATURES:
        local_batches = (
            examples.toArrow().sort_by("doc_id").to_batches(_EXAMPLES_PER_BATCH)
        )
        return lambda weights: sum(
            _compute_toxic_gradient(batch["features"], weights)
            for batch in local_batches
        )

    def compute_distributed_gradient(weights: np.ndarray) -> np.ndarray:
        broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

        def compute_partition_gradient(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_grads = (
                _compute_toxic_gradient(batch["features"], broadcast_weights.value)
                for batch in batches
            )
            total = sum(batch_grads, np.zeros(len(broadcast_weights.value)))
            yield pa.record_batch(
                {"place": np.flatnonzero(total), "pull": total[total != 0]}
            )

        partial_grads = examples.mapInArrow(
            compute_partition_gradient, "place long, pull double"
        )
        indices, totals = partial_grads.groupBy("place").sum("pull").toArrow().columns
        broadcast_weights.destroy()
        return np.bincount(indices, totals, len(weights))

    return compute_distributed_gradient


def _compute_toxic_gradient(examples: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood gradient for a batch of toxic examples, with the bias term last."""
    doc_indices = np.repeat(
        np.arange(len(examples)), examples.value_lengths().to_numpy()
    )
    features = examples.flatten().to_numpy()
    evidence = np.bincount(doc_indices, weights[features], len(examples)) + weights[-1]
    example_grads = 1 / np.expm1(evidence.clip(1e-12, 500))
    return np.append(
        np.bincount(features, example_grads[doc_indices], len(weights) - 1),
        example_grads.sum(),
    )
