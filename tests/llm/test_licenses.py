"""Tests for license notice detection against a naive word search and a reference edit distance."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from askloom.llm.licenses import (
    CORE_NOTICES,
    NOTICES,
    Notice,
    NoticeFinder,
    scan_licenses,
)
from askloom.llm.queries import license_notices
from tests.comparing import collect_sorted
from tests.llm.corpora import edge_case_documents, read_texts, write_corpus


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def test_exact_match_positions_agree_with_naive_search(spark, corpus):
    texts = read_texts(corpus)
    rows = license_notices(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        lowered = texts[row.doc_id].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        label_by_position = {
            position: notice.label
            for notice, phrase in (
                (notice, notice.phrase.split()) for notice in CORE_NOTICES
            )
            for position in range(len(words))
            if words[position : position + len(phrase)] == phrase
        }
        position_range = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        assert row[1:6] == (len(words), len(label_by_position), *position_range, labels)
        assert (
            set(label_by_position.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_misspelled_notices_add_labels_but_no_exact_matches(spark, tmp_path):
    # The misspellings are intentional.
    texts = [
        "Under the MIT Licence.",
        "under the MPL license",
        "CC-BY-NC, cc by nc; all rigts reserved",
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    spans = "cc-by-nc:0:8:0,cc-by-nc:10:18:0,proprietary:20:38:1"
    assert collect_sorted(license_notices(spark, corpus_dir)) == [
        (0, 4, 0, None, None, "", "mit", 1 - 1 / 21, "mit:0:21:1"),
        (1, 4, 0, None, None, "", "", 0.0, ""),
        (2, 9, 2, 0, 3, "cc-by-nc", "cc-by-nc,proprietary", 1.0, spans),
    ]


def test_span_offsets_refer_to_original_text():
    text = "🌳 é:  APACHE Lisense,\n Version 2.0 or Apache License, Version 1.1"
    _, (match,) = NoticeFinder(NOTICES).scan(text.encode())
    assert (match.word, match.edits) == (2, 1)
    assert text[match.start : match.end] == "APACHE Lisense,\n Version 2"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["ab", "ba", "abc", "cab", "c", "a", "bab", "abcab"]),
        max_size=8,
    )
)
def test_seeded_search_finds_best_match_within_max_edit_distance(words):
    phrase, text = "abc ab cab", " ".join(words)
    ngrams = (words[start:end] for end in range(len(words) + 1) for start in range(end))
    min_distance = min(
        (edit_distance(" ".join(ngram), phrase) for ngram in ngrams), default=3
    )
    _, matches = NoticeFinder([Notice("test", phrase, 2)]).scan(text.encode())
    assert min((match.edits for match in matches), default=3) == min(min_distance, 3)
    assert all(edit_distance(text[m.start : m.end], phrase) == m.edits for m in matches)


def test_scans_all_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    assert collect_sorted(scan_licenses(docs), "doc_id") == collect_sorted(
        docs, "doc_id"
    )
