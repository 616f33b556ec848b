"""Convert documents to sets of hashed word shingles and summarize them as compact profiles."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from askloom.llm.workers import map_texts, select_text_bytes
from askloom.workers import map_groups, map_rows

NUM_GROUPS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_BITS = 22
_SKETCH_STRIPES = 1024
_PROFILE_SCHEMA = (
    "size bigint, digest binary, point binary, prefix array<bigint>, centrality bigint"
)


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles match if their Jaccard similarity meets ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order.

        The text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
        words produces a single shingle, or none if it has no words.
        """
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        mixed = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            mixed = (mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER + hashes[
                offset : offset + len(mixed)
            ]
        return _sorted_distinct(mixed)

    def reached(
        self, overlap: np.ndarray | int, union: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether ``overlap / union`` meets the threshold, using exact arithmetic."""
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def count_vector(shingles: np.ndarray, num_groups: int = NUM_GROUPS) -> np.ndarray:
    """Count the shingles in each hash group. ``num_groups`` must be a power of two."""
    counts = np.bincount(
        shingles.view(np.int64) & (num_groups - 1), minlength=num_groups
    )
    return _narrowed(counts)


def unpack_counts(packed: Sequence[bytes], length: int) -> np.ndarray:
    """Deserialize count vectors, each packed in its own smallest dtype, into a matrix."""
    return np.array([np.frombuffer(row, f"u{len(row) // length}") for row in packed])


def profile_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``size``, ``digest``, ``point``, ``prefix`` and ``centrality`` for each ``doc_id``.

    The prefix holds enough of the rarest shingles that any two matching sets share one. Centrality
    is high when even those shingles are common, as in the original of many edited copies.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(docs, similarity)
    )

    def build_profile(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        size = len(shingles)
        digest = xxh3_128_digest(shingles.tobytes())
        counts = frequencies.value[_shingles_to_slots(shingles)]
        min_overlap = math.ceil(size * similarity.threshold)
        rarest = np.argsort(counts, stable=True)[: size - min_overlap + 1]
        frequency_score = int(counts[rarest].sum()) * 256 // max(len(rarest), 1)
        centrality = frequency_score << 32 | int.from_bytes(digest[:4])
        point = count_vector(shingles).tobytes()
        prefix = shingles[rarest].view(np.int64)
        return size, digest, point, prefix, centrality

    return map_texts(docs, lambda texts: map(build_profile, texts), _PROFILE_SCHEMA)


def _build_frequency_sketch(docs: DataFrame, similarity: Similarity) -> np.ndarray:
    """Build an 8 MB sketch for ranking shingles by document frequency.

    Counter collisions can slow down the search, but results are exact under any ordering.
    """
    stripe_length = 2**_SKETCH_BITS // _SKETCH_STRIPES

    def count_shingles(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[int, bytes]]:
        counts = np.zeros(2**_SKETCH_BITS, np.uint32)
        for (text,) in rows:
            counts[_shingles_to_slots(similarity.shingles(text))] += 1
        stripes = counts.reshape(-1, stripe_length)
        for stripe_id in np.flatnonzero(stripes.any(axis=1)).tolist():
            yield stripe_id, _narrowed(stripes[stripe_id]).tobytes()

    def merge_counts(
        stripe_id: int, rows: Iterator[tuple[bytes]]
    ) -> Iterator[tuple[int, bytes]]:
        total = sum(unpack_counts(row, stripe_length).astype(np.int64) for row in rows)
        yield stripe_id, _narrowed(total).tobytes()

    schema = "stripe int, counts binary"
    sketch = np.zeros((_SKETCH_STRIPES, stripe_length), np.int64)
    for row in map_groups(
        map_rows(select_text_bytes(docs), count_shingles, schema), merge_counts, schema
    ).collect():
        sketch[row.stripe] = unpack_counts([row.counts], stripe_length)
    return (sketch.ravel() - sketch.min()).clip(max=2**16 - 1).astype(np.uint16)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The same as ``np.unique``, which hashes integers first and takes several times as long."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _shingles_to_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SKETCH_BITS)).view(np.int64)


def _narrowed(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
