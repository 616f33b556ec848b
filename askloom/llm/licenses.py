"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed
exactly. An Aho-Corasick automaton finds all seeds in a single pass over the text, and the
expensive fuzzy matching runs only around those hits.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from askloom.llm.workers import map_texts


class Notice(NamedTuple):
    """A license phrase. Words in ``exact`` must match exactly to rule out similar licenses."""

    label: str
    phrase: str
    max_edits: int
    exact: tuple[str, ...] = ()


class Match(NamedTuple):
    """A notice matched at word index ``word``, spanning code points ``[start, end)``."""

    word: int
    start: int
    end: int
    label: str
    phrase: str
    edits: int


CORE_NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc", 0),
)
NOTICES = (
    *CORE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit", 2, ("mit",)),
    Notice("apache-2", "spdx license identifier apache 2", 2, ("2",)),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("proprietary", "all rights reserved", 1),
)

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not _WORD_PATTERN.match(chr(code)))
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_RESULT_SCHEMA = (
    "n_words bigint, matches array<struct<"
    "word: bigint, start: bigint, end: bigint, label: string, phrase: string, edits: int>>"
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``matches`` (see ``Match``) in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Edit
    distance is computed on the space-joined words, and matches align to word boundaries. All exact
    matches are reported. A fuzzy match is dropped if it overlaps an equally good or better match
    of the same notice.

    Null text is treated as empty. Duplicate rows and rows with a null id are scanned normally, and
    other columns are ignored. Empty input gives an empty result. No shuffle is needed, and time and
    memory are linear in the text length.
    """

    def scan_batch(texts: list[bytes]) -> Iterator[tuple]:
        return map(NoticeFinder(notices).scan, texts)

    return map_texts(docs, scan_batch, _RESULT_SCHEMA)


class NoticeFinder:
    """Finds notices by exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            phrase = _normalize_text(notice.phrase.encode())[1]
            if not 0 <= notice.max_edits < len(phrase.strip()) / 2:
                raise ValueError(
                    f"{notice.phrase!r} is too short for {notice.max_edits} edits"
                )
            self._patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase.strip())}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            seed_count = notice.max_edits + 1
            boundaries = (len(phrase) * n // seed_count for n in range(seed_count + 1))
            for start, end in itertools.pairwise(boundaries):
                entries = self._seeds.get(phrase[start:end], [])
                self._seeds.add_word(
                    phrase[start:end], [*entries, (notice, end, len(phrase))]
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Match]]:
        """Return the word count and notice matches for a text."""
        word_count, normalized = _normalize_text(text)
        candidates: dict[Notice, set[tuple[int, int]]] = {}
        for last_index, entries in (
            self._seeds.iter(normalized) if self._patterns else ()
        ):
            for notice, seed_end, length in entries:
                start = last_index + 1 - seed_end
                candidates.setdefault(notice, set()).add((start, start + length - 1))
        hits = [
            (start, end, notice, edits)
            for notice, spans in candidates.items()
            for edits, start, end in _select_non_overlapping_matches(
                self._verify(normalized, notice, spans)
            )
        ]
        return word_count, (
            _locate_matches(sorted(hits), normalized, text) if hits else []
        )

    def _verify(
        self, normalized: str, notice: Notice, candidates: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edit distance, start, end) for matching word-aligned spans near the candidates."""
        spans = {
            span
            for candidate in candidates
            for span in itertools.product(
                *(_find_nearby_spaces(normalized, pos, notice) for pos in candidate)
            )
        }
        patterns = self._patterns[notice]
        for start, end in spans:
            snippet = normalized[start + 1 : end]
            if patterns[-1].fullmatch(snippet) and set(notice.exact) <= set(
                snippet.split(" ")
            ):
                yield next(
                    n for n, p in enumerate(patterns) if p.fullmatch(snippet)
                ), start, end


def _normalize_text(text: bytes) -> tuple[int, str]:
    """Return the word count and normalized text, with one space before and after each word."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    return len(words), b" ".join([b"", *words, b""]).decode(errors="replace")


def _find_nearby_spaces(normalized: str, offset: int, notice: Notice) -> list[int]:
    window = range(
        max(offset - notice.max_edits, 0),
        min(offset + notice.max_edits + 1, len(normalized)),
    )
    return [pos for pos in window if normalized[pos] == " "]


def _select_non_overlapping_matches(
    matches: Iterator[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    covered: set[int] = set()
    for edits, start, end in sorted(matches):
        if not edits or covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            yield edits, start, end


def _locate_matches(
    hits: list[tuple[int, int, Notice, int]], normalized: str, text: bytes
) -> list[Match]:
    """Map sorted offsets in the normalized text to word indices and spans in the original text."""
    spans = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    matches, first_word, prev_start = [], 0, 0
    for start, end, notice, edits in hits:
        first_word = first_word + normalized.count(" ", prev_start, start)
        prev_start = start
        last_word = first_word + normalized.count(" ", start + 1, end)
        span = spans[first_word][0], spans[last_word][1]
        matches.append(Match(first_word, *span, notice.label, notice.phrase, edits))
    return matches
