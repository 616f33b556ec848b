"""A cache of token ids per word, with vectorized batch lookup."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps distinct words to a flat array of token ids, plus each word's offset and token count.
Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]

_LANES = 3
_LONGEST_KEY = 8 * _LANES
_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRY_DTYPE = np.dtype(
    [("key", "u8", _LANES), ("start", "u4"), ("count", "u2"), ("length", "u2")]
)


class WordCache:
    """A fixed-size, direct-mapped cache: each word hashes to one slot and evicts the entry there.

    Slots store the word's bytes, so there are no false hits. Words too long for a slot are
    re-encoded in each batch. A Python dict of this size would be dominated by memory latency.
    """

    def __init__(self, encode: Encode, slot_bits: int = 20) -> None:
        self._encode = encode
        self._shift = 64 - slot_bits
        self._table = np.zeros(2**slot_bits, _ENTRY_DTYPE)
        self._ids = np.empty(4 * 2**slot_bits, np.uint32)
        self._used = 0

    def expand(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and cumulative counts for the non-empty words ``text[start:end]``."""
        if self._used > 3 * len(self._table):
            self._table["length"], self._used = 0, 0
        lengths = ends - starts
        lanes, slots = self._keys(text, starts, lengths)
        entries = self._table.take(slots)
        misses = entries["length"] != lengths
        for i, lane in enumerate(lanes):
            misses |= entries["key"][:, i] != lane
        misses = misses.nonzero()[0]
        offsets = entries["start"].astype(np.int64)
        counts = entries["count"].astype(np.int64)
        spans = map(slice, starts[misses].tolist(), ends[misses].tolist())
        offsets[misses], counts[misses] = self._learn(
            list(map(text.__getitem__, spans))
        )

        cacheable = misses[lengths[misses] <= _LONGEST_KEY]
        new_entries = np.empty(len(cacheable), _ENTRY_DTYPE)
        new_entries["key"] = np.column_stack([lane[cacheable] for lane in lanes])
        new_entries["start"], new_entries["count"], new_entries["length"] = (
            offsets[cacheable],
            counts[cacheable],
            lengths[cacheable],
        )
        self._table.put(slots[cacheable], new_entries)
        cumulative_counts = np.cumsum(counts)
        gather_offsets = np.repeat(offsets - cumulative_counts + counts, counts)
        return (
            self._ids.take(gather_offsets + np.arange(len(gather_offsets))),
            cumulative_counts,
        )

    def _keys(
        self, text: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each word's leading bytes packed into 8-byte lanes, and its slot index."""
        windows = np.ndarray(
            len(text) + _LONGEST_KEY - 7, "<u8", text + bytes(_LONGEST_KEY), 0, 1
        )
        lanes = []
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, _LONGEST_KEY, 8):
            lanes.append(
                windows[starts + offset] & _MASKS.take(lengths - offset, mode="clip")
            )
            hashes = (hashes ^ (hashes >> 32) ^ lanes[-1]) * _HASH_MULTIPLIER
        return lanes, (hashes >> self._shift).view(np.int64)

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, store their token ids, and return each word's offset and token count."""
        word_to_index: dict[bytes, int] = {}
        indices = [word_to_index.setdefault(word, len(word_to_index)) for word in words]
        token_ids, starts, counts = self._encode(list(word_to_index))
        offset, self._used = self._used, self._used + len(token_ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[offset : self._used] = token_ids
        return offset + starts[indices], counts[indices]
