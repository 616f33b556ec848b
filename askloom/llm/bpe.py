"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). Merges
therefore need not be replayed: the encoder takes the longest token compatible with the previous
one and backtracks when there is none.
"""

from __future__ import annotations

import base64
import functools
import math
import re
import struct
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askloom.llm.workers import map_texts
from askloom.workers import map_rows

# Pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. The regex package recognizes them, but the
# vocabularies' reference tokenizer does not and splits them off like any other symbol.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""
_NEWER_UNICODE_RANGES = [
    "-".join(chr(int(code, 16)) for code in span.split("-"))
    for span in _NEWER_UNICODE_CODE_POINTS.split()
]
# Fast prefilter that also matches every code point in the supplementary planes.
_NEWER_UNICODE_PREFILTER = re.compile(
    f"[{''.join(s for s in _NEWER_UNICODE_RANGES if s < '\uffff')}\U00010000-\U0010ffff]"
)

_PIECE_CACHE_SIZE = 2**19
_PAIR_CACHE_SIZE = 2**18
_MAX_CACHED_PIECE_LENGTH = 32


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, packed as little-endian uint32 values.

    Ranks are read from a ``.tiktoken`` file, with no special tokens. ``round_trip`` also decodes
    the IDs into a ``decoded`` column in the same pass. Null text is treated as empty. Duplicate
    rows and rows without an ID are encoded normally, and extra columns are ignored. Empty input
    produces empty output. No shuffle is needed, and time and memory are linear in the text length.
    """
    ranks = _broadcast_ranks(docs, ranks_path)

    def encode(texts: list[bytes]) -> Iterator[tuple]:
        codec = _load_codec(ranks.value, pattern)
        for text in texts:
            ids = codec.encode(text.decode(errors="replace"))
            yield (ids, codec.decode(ids)) if round_trip else (ids,)

    return map_texts(
        docs, encode, "ids binary, decoded binary" if round_trip else "ids binary"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes. Null ``ids`` decode to empty bytes."""
    ranks = _broadcast_ranks(encoded, ranks_path)

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = _load_codec(ranks.value, SPLIT_PATTERN)
        return ((doc_id, codec.decode(ids or b"")) for doc_id, ids in rows)

    rows = encoded.select(col("doc_id").cast("bigint"), "ids")
    return map_rows(rows, decode, "doc_id bigint, decoded binary")


class ByteCodec:
    """BPE encoder and decoder. Every multi-byte token must be a merge of lower-ranked tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._pattern = regex.compile(pattern)
        pinned = re.sub(
            r"\\p\{[LN]\w?\}", rf"[\g<0>--[{''.join(_NEWER_UNICODE_RANGES)}]]", pattern
        )
        self._pinned_pattern = regex.compile(pinned, regex.VERSION1)
        self._tokens = {rank: token for token, rank in ranks.items()}
        multibyte_tokens = {
            rank: token for rank, token in self._tokens.items() if len(token) > 1
        }
        self._halves = {
            rank: _find_last_merge(token, ranks)
            for rank, token in multibyte_tokens.items()
        }
        self._merged = {pair: rank for rank, pair in self._halves.items()}
        self._automaton = _automaton(ranks)
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._pieces = _PieceCache(self)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs."""
        pattern = (
            self._pinned_pattern
            if _NEWER_UNICODE_PREFILTER.search(text)
            else self._pattern
        )
        pieces = pattern.findall(text, concurrent=False)
        return b"".join(map(self._pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token IDs to bytes. Raises ``KeyError`` for an unknown ID."""
        return b"".join(
            map(self._tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids))
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token IDs for a single pre-tokenized piece.

        Each prefix has exactly one encoding, so the search never revisits a position it has
        backtracked from. This keeps the running time linear.
        """
        longest_matches = [None] * (len(piece) + 1)
        for end_index, match in self._automaton.iter(piece.decode("latin-1")):
            longest_matches[end_index + 1 - match[1]] = match
        stack = []
        dead_ends = set()
        position = 0
        match = longest_matches[0]
        while position < len(piece):
            if match is None:
                dead_ends.add(position)
                _, length, match = stack.pop()
                position -= length
                continue
            rank, length, prefix_match = match
            if (
                position + length in dead_ends
                or stack
                and not self._compatible(stack[-1][0], rank)
            ):
                match = prefix_match
            else:
                stack.append(match)
                position += length
                match = longest_matches[position]
        return [rank for rank, _, _ in stack]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes the merges that built the tokens in reverse order, checking at each step that no
        merge across the boundary would have applied first. Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False


class _PieceCache(dict):
    """Cache of packed token IDs for recent short pieces. Hits avoid a Python-level call."""

    def __init__(self, codec: ByteCodec) -> None:
        self._encode = codec.encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    lines = map(bytes.split, filter(None, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


@functools.lru_cache(maxsize=1)
def _load_codec(content: bytes, pattern: str) -> ByteCodec:
    return ByteCodec(parse_ranks(content), pattern)


def _automaton(ranks: Mapping[bytes, int]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that finds tokens in Latin-1 text.

    Each match holds the token's rank, its length and the match for its longest proper prefix.
    """
    automaton = ahocorasick.Automaton()
    for token in sorted(filter(None, ranks), key=len):
        word = token.decode("latin-1")
        prefixes = (
            automaton.get(word[:end], None) for end in range(len(word) - 1, 0, -1)
        )
        automaton.add_word(
            word, (ranks[token], len(token), next(filter(None, prefixes), None))
        )
    automaton.make_automaton()
    return automaton


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the ranks of the two tokens that are merged last to form ``token``."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        rank, index = min((ranks.get(pair, math.inf), index) for index, pair in pairs)
        if rank > ranks[token]:
            raise ValueError(f"The token {token!r} is not a merge of two earlier ones")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
