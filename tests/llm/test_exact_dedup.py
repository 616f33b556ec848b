"""Tests for exact deduplication with the digest index across batches and Spark sessions."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from askloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from askloom.llm.queries import exact_duplicates
from tests.comparing import collect_sorted
from tests.llm.corpora import documents, edge_case_documents, read_texts

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_earlier_batches_take_precedence_and_add_is_idempotent(
    spark, unaided_spark, tmp_path
):
    path = str(tmp_path / "it's an index")
    DigestIndex(spark, path, buckets=3).add(documents(spark, [(1, "Oak"), (2, "oAK")]))
    reopened_index = DigestIndex(unaided_spark, path)
    batch = documents(
        unaided_spark, [(9, "oak"), (3, "elm"), (4, "ELM"), (5, "Ölm"), (6, "ölm")]
    )
    expected = [
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (9, 2, 1, False),
    ]
    assert collect_sorted(reopened_index.add(batch), *DECISION_COLUMNS) == expected
    assert collect_sorted(reopened_index.add(batch), *DECISION_COLUMNS) == expected
    compacted_index = reopened_index.compacted(str(tmp_path / "compact"))
    assert collect_sorted(compacted_index.entries(), "keep_id") == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_index_is_sorted_and_joins_without_index_side_shuffle(
    unaided_spark, out, capsys
):
    index = DigestIndex(unaided_spark, out, buckets=8)
    decisions = index.add(documents(unaided_spark, [(n, str(n)) for n in range(500)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(out).rglob("*.parquet")
    ]
    assert len(digests_per_file) == 8 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    batch = unaided_spark.createDataFrame(decisions.toArrow())
    batch.join(index.entries(), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_counts_duplicate_rows_and_does_not_keep_null_ids(spark, out):
    decisions = collect_sorted(
        DigestIndex(spark, out).add(edge_case_documents(spark)), *DECISION_COLUMNS
    )
    assert decisions.count((3, 4, 3, False)) == 2
    assert {(None, None, 1, False), (0, 1, 2, False), (1, 1, 2, True)} <= set(decisions)


def test_drop_exact_duplicates_returns_unique_ids_and_preserves_schema(spark, out):
    docs = edge_case_documents(spark)
    deduplicated_docs = drop_exact_duplicates(docs, DigestIndex(spark, out))
    assert deduplicated_docs.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_docs, "doc_id")] == [
        -7,
        1,
        2,
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_dedup_decisions_match_python_reference(spark, corpus):
    ids_by_text = defaultdict(list)
    for doc_id, text in read_texts(corpus).items():
        ids_by_text[text.encode().lower()].append(doc_id)
    assert collect_sorted(exact_duplicates(spark, corpus)) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
