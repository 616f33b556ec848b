"""Tests for Merkle fingerprints against a pure Python reference. All texts are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from askloom.llm.merkle import compare_versions, fingerprint_documents, locate_edits
from askloom.llm.queries import document_fingerprints
from askloom.llm.successors import with_next_text
from askloom.sources.tables import local_table
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
    read_texts,
)


def split_paragraphs(text):
    return re.findall(r"[^\n]+\n*|\n+", text or "")


def split_sentences(text):
    pattern = r"(?:[^.!?。！？]+[.!?。！？]*|[.!?。！？]+)[ \t\r\n]*"
    return [
        match
        for paragraph in split_paragraphs(text)
        for match in re.findall(pattern, paragraph)
    ]


def node(level, content):
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def tree(text):
    sections = [[]]
    for paragraph in split_paragraphs(text):
        leaves = [
            (node("sentence", sentence), len(sentence))
            for sentence in split_sentences(paragraph)
        ]
        digest = node("paragraph", "".join(leaf for leaf, _ in leaves))
        sections[-1].append((digest, "".join(f",{leaf[:16]}{n}" for leaf, n in leaves)))
        if paragraph.endswith("\n\n") or paragraph == "\r\n" or digest[0] in "0123":
            sections.append([])
    hashes, encoded_sections = [], []
    for section in filter(None, sections):
        hashes.append(node("section", "".join(digest for digest, _ in section)))
        encoded_sections.append(
            hashes[-1][:16] + "".join(f":{d[:16]}{leaves}" for d, leaves in section)
        )
    return "|".join([node("document", "".join(hashes)), *encoded_sections])


def overlap_ratio(old, new):
    common_sentences = Counter(split_sentences(old)) & Counter(split_sentences(new))
    total_length = len(old or "") + len(new or "")
    return (
        2 * sum(map(len, common_sentences.elements())) / total_length
        if total_length
        else 1.0
    )


def first_difference(old, new):
    if (old or "") == (new or ""):
        return None
    pairs = zip(split_sentences(old), split_sentences(new))
    return sum(
        len(sentence)
        for sentence, _ in itertools.takewhile(lambda pair: pair[0] == pair[1], pairs)
    )


def compare_pairs(spark, pairs):
    rows = [
        {"doc_id": n, "text": old, "new": new} for n, (old, new) in enumerate(pairs)
    ]
    versions_df = local_table(spark, rows, "doc_id bigint, text string, new string")
    return compare_versions(versions_df, ["new"])


def random_pairs():
    rng = random.Random(5)
    fragments = [
        "\n",
        "\r\n",
        "🌳é\n",
        "same\n",
        "gap\n\n",
        *(prose(n, 6) + "\n" for n in range(12)),
    ]
    fragments += ["One. ", "Two? ", "...", "木。", "open "]
    for _ in range(300):
        old = rng.choices(fragments, k=rng.randrange(25))
        start, end = sorted(rng.choices(range(len(old) + 1), k=2))
        new = old[:start] + rng.choices(fragments, k=rng.randrange(3)) + old[end:]
        yield "".join(old), "".join(new) + rng.choice(["", "tail"])


def test_corpus_fingerprints_match_reference(spark, corpus):
    actual = collect_sorted(
        document_fingerprints(spark, corpus), "doc_id", "fingerprint"
    )
    assert dict(actual) == {
        doc_id: tree(text) for doc_id, text in read_texts(corpus).items()
    }


def test_fingerprinting_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    actual = fingerprint_documents(edge_case_documents(spark)).collect()
    expected = [
        (doc_id, tree(text)[:64], tree(text)) for doc_id, text in edge_case_rows()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_similarity_and_first_difference_match_reference(spark):
    pairs = [
        (None, ""),
        (None, "a"),
        ("a\n", "a\na\n"),
        ("a\nb\n", "b\na\n"),
        *random_pairs(),
    ]
    actual = collect_sorted(
        compare_pairs(spark, pairs), "doc_id", "near_new", "new_differs_at"
    )
    assert actual == [
        (n, overlap_ratio(*p), first_difference(*p)) for n, p in enumerate(pairs)
    ]


def test_locate_edits_returns_added_and_removed_sentences(spark):
    pairs = list(random_pairs())
    edits_df = locate_edits(
        compare_pairs(spark, pairs), "fingerprint", "new_fingerprint"
    )
    actual = Counter(
        (doc_id, change, pairs[doc_id][change == "added"][start:end])
        for doc_id, change, start, end in edits_df.collect()
    )
    expected = Counter()
    for doc_id, texts in enumerate(pairs):
        old, new = (Counter(split_sentences(text)) for text in texts)
        expected.update(
            (doc_id, "removed", sentence) for sentence in (old - new).elements()
        )
        expected.update(
            (doc_id, "added", sentence) for sentence in (new - old).elements()
        )
    assert actual == expected


def test_locates_edit_in_single_paragraph_text(spark):
    old = "Oaks grow. Elms fall! Firs stay."
    comparison_df = compare_pairs(spark, [(old, old.replace("fall", "rise"))])
    assert collect_sorted(comparison_df, "near_new", "new_differs_at") == [
        (21 / 32, 11)
    ]
    edits_df = locate_edits(comparison_df, "fingerprint", "new_fingerprint")
    assert collect_sorted(edits_df) == [(0, "added", 11, 22), (0, "removed", 11, 22)]


def test_insertion_into_long_text_changes_one_branch(spark):
    lines = [f"line {n}\n" for n in range(100_000)]
    old = "".join(lines)
    new = "".join([*lines[:70_000], "inserted\n", *lines[70_000:]])
    start = len("".join(lines[:70_000]))
    comparison_df = compare_pairs(spark, [(old, new)])
    row = comparison_df.first()
    assert row.new_differs_at == start and 0.9999 < row.near_new < 1
    assert (
        len(set(row.fingerprint.split("|")[1:]) - set(row.new_fingerprint.split("|")))
        <= 1
    )
    edits_df = locate_edits(
        comparison_df.union(comparison_df), "fingerprint", "new_fingerprint"
    )
    assert collect_sorted(edits_df) == [(0, "added", start, start + 9)]


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir, capsys):
    document_fingerprints(spark, data_dir).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize(
    "ids", [[], [7], range(500), [-(2**63), -5, *range(10**6, 10**9, 7**8), 2**63 - 1]]
)
def test_with_next_text_finds_successor_for_any_id_distribution(spark, ids):
    ids = list(ids)
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in ids[::-1]])
    expected = [
        (doc_id, str(doc_id), str(next_id))
        for doc_id, next_id in zip(ids, ids[1:] + ids[:1])
    ]
    assert collect_sorted(with_next_text(docs, rows_per_block=4)) == expected


def test_with_next_text_skips_null_and_duplicate_ids(spark):
    actual = collect_sorted(with_next_text(edge_case_documents(spark)))
    assert (
        actual[0] == (-7, "second", "")
        and actual[-1][2] == "second"
        and len(actual) == 11
    )
