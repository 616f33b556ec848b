"""Tests for secret detection against Python regex matching. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from askloom.llm.queries import secret_spans
from askloom.llm.secret_scan import OwnershipConfig, mask_secrets, scan_secrets
from tests.comparing import collect_sorted
from tests.llm.corpora import documents, edge_case_documents, read_texts, write_corpus

BY_SOURCE = OwnershipConfig("source", "lang")
KEY = "AKIA" + "Q7W3E9R5T1Y8U2I4"
HEX = "0123456789abcdef" * 2
GENERIC_SECRET = "Zx81Qw72Er63Ty54Ui45Op36As"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def assert_spans_match(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = secret_spans(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind, *_ in RULES
        )


def test_spans_match_python_regex(spark, corpus):
    assert_spans_match(spark, corpus)


def test_spans_in_concatenated_fragments_use_code_point_offsets(
    unaided_spark, tmp_path
):
    fragments = [
        "TOKEN",
        "secret",
        "api_Key",
        "toKen",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "🌳",
        "é",
    ]
    fragments += [KEY, "AKIA", HEX, HEX[:17], "short", "\n", "password="]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    assert_spans_match(unaided_spark, write_corpus(tmp_path, documents=rows))


def test_assignment_span_starts_at_keyword_and_precedes_nested_span(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, f"🌳 Token = '{HEX}' secret=short")]
    )
    actual = collect_sorted(
        secret_spans(spark, corpus_dir), "n_assign", "n_access", "n_hex", "spans"
    )
    assert actual == [(1, 0, 1, "assign:2:43,hex:11:43")]


def test_spans_handle_minimum_lengths_and_control_characters(spark, tmp_path):
    fragments = [
        "apikey",
        "PASSWD",
        "\u017fecret",
        "=",
        ":",
        " ",
        "\t",
        "\r\n",
        "\0",
        "\u2028",
    ]
    fragments += [
        KEY[:15],
        KEY[:16],
        HEX[:31],
        HEX,
        "1234567",
        "8",
        "e\u0301",
        "\U0010ffff",
        "İ",
    ]
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)]
    assert_spans_match(spark, write_corpus(tmp_path, documents=[*rows, (-1, None)]))


def test_example_verdict_depends_on_distinct_owners_not_occurrence_count(spark):
    rows = [(n, f"use {KEY} {GENERIC_SECRET}", "repo", f"owner{n}") for n in range(3)]
    rows += [
        (10 + n, f"{HEX} {GENERIC_SECRET[::-1]}", f"repo{n}", "busy") for n in range(20)
    ]
    rows += [(40 + n, "token=h7Gk2mPq9z", f"repo{n}", f"team{n % 2}") for n in range(6)]
    rows += [
        (50, "password=changeme123", None, None),
        (51, "secret: aaaaaaaaaa", None, None),
    ]
    findings = {
        row.doc_id: [
            (f.kind, f.owners, f.repositories, f.verdict) for f in row.findings
        ]
        for row in scan_secrets(documents(spark, rows), BY_SOURCE).collect()
    }
    assert findings[0] == [("access", 3, 3, "example")]
    assert findings[10] == [("hex", 1, 20, "live"), ("opaque", 1, 20, "live")]
    assert findings[40] == [("assign", 2, 6, "example")]
    assert findings[50] == findings[51] == [("assign", 1, 1, "placeholder")]


def test_masking_merges_overlapping_findings_and_skips_unconfigured_verdicts(spark):
    text = f"🌳 token = '{HEX}' é {KEY}{HEX} password=changeme123."
    docs = documents(spark, [(1, text), (1, text), (None, KEY), (1, "clean")])
    masked_text = "🌳 token = '#' é # password=changeme123."
    assert collect_sorted(
        mask_secrets(docs, BY_SOURCE, {"live": "#"}), "doc_id", "text"
    ) == [
        (None, "#"),
        (1, "clean"),
        (1, masked_text),
        (1, masked_text),
    ]


def test_masks_all_secrets_in_long_text(spark):
    docs = documents(spark, [(1, f"é {KEY} " * 100_000)])
    assert mask_secrets(docs, BY_SOURCE).first().text == "é <SECRET> " * 100_000


def test_edge_case_rows_without_secrets_are_unchanged(spark):
    docs = edge_case_documents(spark)
    masked_df = mask_secrets(docs, BY_SOURCE)
    assert masked_df.dtypes == docs.dtypes and collect_sorted(
        masked_df
    ) == collect_sorted(docs)
    assert collect_sorted(scan_secrets(docs, BY_SOURCE)) == [
        (n, []) for (n,) in collect_sorted(docs, "doc_id")
    ]


def test_classifies_long_secret_without_truncation(spark):
    docs = documents(
        spark, [(1, f"é {'abcde' * 10**6} é"), (2, f"é {'abcde' * 10**6}f é")]
    )
    masked_rows = collect_sorted(mask_secrets(docs, BY_SOURCE), "text")
    assert masked_rows == [("é <PLACEHOLDER> é",), ("é <SECRET> é",)]


def test_owner_and_repository_counts_match_reference(unaided_spark):
    rng = random.Random(2)
    repos_by_secret = defaultdict(set)
    rows = [
        (
            n,
            f"token=h7Gk2mPq9z{int(rng.expovariate(0.2))}",
            *rng.choices([*"abcd", None], k=2),
        )
        for n in range(300)
    ]
    for _, text, repository, owner in rows:
        repos_by_secret[text].add((owner, repository))
    findings = dict(scan_secrets(documents(unaided_spark, rows), BY_SOURCE).collect())
    for doc_id, text, *_ in rows:
        num_owners = len({owner for owner, _ in repos_by_secret[text]})
        num_repos = len(repos_by_secret[text])
        verdict = (
            "example"
            if num_owners >= 3 or num_owners > 1 and num_repos >= 6
            else "live"
        )
        assert [finding[-3:] for finding in findings[doc_id]] == [
            (num_owners, num_repos, verdict)
        ]
