"""Tests for the corpus pipeline on injected cases. The toxic word and the credential are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from askloom.llm.tables import read_corpus_table
from askloom.sources.workspace import stage
from tests.comparing import collect_sorted
from tests.llm.corpora import edge_case_documents, prose, write_corpus


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    clean = {n: prose(n, 150) for n in range(60)}
    toxic = {n: f"{prose(n, 70)} zork {prose(-n, 70)}" for n in range(100, 120)}
    injected = {
        200: clean[1].upper(),
        201: clean[2] + " more",
        202: "log in with token=h7Gk2mPq9z",
    }
    texts = clean | toxic | injected
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, 1, int(n in toxic)) for n in [*clean, *range(100, 115)]],
    )
    docs = read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (name, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic), {1}, {201}, set()]
    ):
        docs, remaining_ids = (
            stage(transform(spark, docs, corpus_dir), name),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_dtypes and collect_sorted(docs, "doc_id") == [
            (n,) for n in sorted(remaining_ids)
        ]
    expected_texts = texts | {202: "log in with token=<SECRET>"}
    assert collect_sorted(docs, "doc_id", "text", "n_chars") == [
        (n, expected_texts[n], len(expected_texts[n])) for n in sorted(remaining_ids)
    ]
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack(spark, docs, corpus_dir).collect()
    } == remaining_ids


def test_pipeline_packs_edge_case_documents(spark, odd_corpus):
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, odd_corpus).collect()
    }
    assert packed_ids == {1, 2, 4, 5, 6, 7, 8, 9}


@pytest.mark.parametrize(("place", "rows"), [(0, 14), (1, 9), (2, 10), (3, 14)])
def test_each_stage_handles_duplicate_rows_and_conflicting_columns(
    spark, empty_corpus, place, rows
):
    docs = edge_case_documents(spark)
    result_df = corpus_pipeline.STAGES[place][1](spark, docs, empty_corpus)
    assert (
        result_df.dtypes == docs.dtypes
        and len(actual := collect_sorted(result_df)) == rows
    )
    assert set(actual) <= set(collect_sorted(docs))


def test_packs_each_edge_case_doc_id_once(spark, empty_corpus):
    packed_df = corpus_pipeline.pack(spark, edge_case_documents(spark), empty_corpus)
    assert collect_sorted(packed_df.filter("start = 0"), "doc_id") == [
        (n,) for n in (-7, *range(10))
    ]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
