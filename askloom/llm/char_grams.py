"""Hashed character n-gram features, vectorized over batches of texts.

A *feature* indicates that a text contains an n-gram at or above a given frequency level. It is
encoded as the n-gram's hash with the level in its lowest bits. Level 0 indicates presence only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, shiftrightunsigned

GRAM_BYTES = (3, 4, 5, 6, 7, 8, 10, 12)
SLOT_BITS = 18

# Minimum frequency, in occurrences per byte of text, for each level above 0.
_LEVEL_THRESHOLDS = np.array([1 / 3200, 1 / 1600, 1 / 800])
_NUM_LEVELS = len(_LEVEL_THRESHOLDS) + 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]+"
# Offsets of the 6-bit hash fields that select which signature bits to set.
_SIGNATURE_SHIFTS = range(10, 46, 6)
_POSITIONS_PER_BATCH = 2**17


def hash_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for the n-grams at every character, one length at a time.

    Words are lowercased and padded with spaces, which an n-gram may include but not cross. This
    allows a word to match inside compounds, and anywhere in scripts that are written without
    spaces.
    """
    strings = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(strings), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    parts = normalized.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *parts, b""]).translate(_SEPARATORS_TO_SPACES), np.uint8
    )
    ends = np.cumsum([len(part) + 1 for part in parts])
    is_start = (data[:-1] >> 6 != 2) & (data[1:] != _SPACE)
    for offset in range(0, len(is_start), _POSITIONS_PER_BATCH):
        starts = (
            np.flatnonzero(is_start[offset : offset + _POSITIONS_PER_BATCH]) + offset
        )
        text_ids = np.searchsorted(ends, starts, "right")
        hashes = data[starts] * _HASH_MULTIPLIER
        for length in range(2, GRAM_BYTES[-1] + 1):
            last_bytes = data[starts + length - 1]
            hashes = (hashes + last_bytes) * _HASH_MULTIPLIER
            if length in GRAM_BYTES:
                yield text_ids, hashes.view(np.int64) & -_NUM_LEVELS
            active = np.flatnonzero(last_bytes != _SPACE)
            starts = starts[active]
            text_ids = text_ids[active]
            hashes = hashes[active]


def compute_document_frequencies(
    texts: Sequence[bytes], vocabulary: Vocabulary | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and their document frequencies, for all n-grams or only a vocabulary's."""
    occurrences = vocabulary.occurrences(texts) if vocabulary else hash_ngrams(texts)
    text_ids, hashes = _concatenate_pairs(occurrences)
    encoded = pc.dictionary_encode(hashes)
    _, ngram_ids, levels = _compute_frequency_levels(
        texts, text_ids, encoded.indices.to_numpy()
    )
    counts = np.bincount(ngram_ids * _NUM_LEVELS + levels)
    bins = np.flatnonzero(counts)
    return (
        encoded.dictionary.to_numpy()[bins // _NUM_LEVELS] + bins % _NUM_LEVELS,
        counts[bins],
    )


def aggregate_by_slot(features: DataFrame, *sum_cols: str) -> pa.Table:
    """Aggregate any number of features into vocabulary entries, summing ``sum_cols``."""
    slot = shiftrightunsigned("feature", 64 - SLOT_BITS)
    entry = (slot * _NUM_LEVELS + col("feature").bitwiseAND(_NUM_LEVELS - 1)).alias(
        "entry"
    )
    bits = (
        expr(f"shiftleft(1L, int(shiftright(feature, {n}) & 63))")
        for n in _SIGNATURE_SHIFTS
    )
    signatures = bit_or(reduce(Column.bitwiseOR, bits)).alias("signatures")
    entries = features.groupBy(entry).agg(
        signatures, *(F.sum(name).alias(name) for name in sum_cols)
    )
    return entries.toArrow().sort_by("entry")


class Vocabulary:
    """Selected features in a fixed-size hash space, indexed by position in sorted ``entries``.

    No feature is dropped; features that collide in a slot are merged. Each slot also stores its
    n-gram signatures as a small Bloom filter. Without it, a long text would hit most slots by chance.
    """

    def __init__(self, slots: pa.Table) -> None:
        self.entries = slots["entry"].to_numpy()
        self._signatures = slots["signatures"].to_numpy()
        self.levels = self.entries % _NUM_LEVELS

    def occurrences(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the output of ``hash_ngrams``, filtered to n-grams in the vocabulary."""
        signatures = np.zeros(2**SLOT_BITS, np.int64)
        np.bitwise_or.at(signatures, self.entries // _NUM_LEVELS, self._signatures)
        is_occupied = signatures != 0
        for text_ids, hashes in hash_ngrams(texts):
            hits = np.flatnonzero(is_occupied[_hashes_to_slots(hashes)])
            for shift in _SIGNATURE_SHIFTS:
                probes = hashes[hits]
                hits = hits[
                    signatures[_hashes_to_slots(probes)] >> (probes >> shift & 63) & 1
                    == 1
                ]
            yield text_ids[hits], hashes[hits]

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and entry index of every match, in ascending order."""
        text_ids, hashes = _concatenate_pairs(self.occurrences(texts))
        text_ids, slots, levels = _compute_frequency_levels(
            texts, text_ids, _hashes_to_slots(hashes)
        )
        entry_keys = slots * _NUM_LEVELS + levels
        entry_indices = np.searchsorted(self.entries, entry_keys).clip(
            max=len(self.entries) - 1
        )
        is_match = self.entries[entry_indices] == entry_keys
        return text_ids[is_match], entry_indices[is_match]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - SLOT_BITS)).view(np.int64)


def _concatenate_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    empty = np.zeros(0, np.int64)
    return map(np.concatenate, zip((empty, empty), *pairs))


def _compute_frequency_levels(
    texts: Sequence[bytes], text_ids: np.ndarray, ngram_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences and return the text index, n-gram id and level for each threshold met."""
    pairs, counts = np.unique(text_ids << 32 | ngram_ids, return_counts=True)
    frequencies = (
        counts / np.array([len(text) for text in texts], np.int64)[pairs >> 32]
    )
    pair_indices, levels = np.nonzero(frequencies[:, None] >= [0, *_LEVEL_THRESHOLDS])
    return *np.divmod(pairs[pair_indices], 2**32), levels
