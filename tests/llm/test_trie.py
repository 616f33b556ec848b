"""Tests for the conversation trie against a pure Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from askloom.llm.queries import shared_prefixes
from askloom.llm.tables import CORPUS_TABLES
from askloom.llm.trie.nodes import build_conversation_trie
from askloom.llm.trie.products import Monoid
from askloom.llm.trie.turns import TurnStore, splice_prefixes
from askloom.sources.tables import local_table
from tests.comparing import collect_sorted
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS
from tests.llm.plain_trie import ordered_turns, apply_splices, trie_rows

SPLICES_SCHEMA = "conv_id bigint, base_id bigint, head bigint"


def table(spark, rows, schema=CORPUS_TABLES["conversations"]):
    column_names = [column.split()[0] for column in schema.split(",")]
    return local_table(spark, [dict(zip(column_names, row)) for row in rows], schema)


def edge_case_conversation_rows():
    """Return conversations with few distinct turns, plus nulls, ties, duplicates and edge-case texts."""
    rng = random.Random(3)
    rows = [
        (conv_id, rng.choice([None, turn, turn]), rng.choice(["user", None]), text)
        for conv_id in range(-20_000, 200_000, 1_000)
        for turn, text in enumerate(
            rng.choices(["a b", "c", None], k=rng.randint(1, 5))
        )
    ]
    rows += [
        (conv_id, n, "user", text)
        for conv_id in (1, 2)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *rows[:9],
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
        (None, 0, "user", "no id"),
    ]


@pytest.fixture(scope="module")
def tangled(unaided_spark):
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "depth", "turn_ref", "words"], lit("extra")
    )
    store = TurnStore(
        table(unaided_spark, edge_case_conversation_rows()).withColumns(extra_columns)
    )
    conversations = ordered_turns(edge_case_conversation_rows())
    rng = random.Random(4)
    base_ids = [*list(conversations)[:5], 1, 404]
    splices = [
        (c, rng.choice(base_ids), rng.randrange(5)) for c in list(conversations)[10:]
    ]
    return store, conversations, splices


def test_corpus_trie_matches_reference(spark, corpus):
    rows = pq.read_table(f"{corpus}/conversations.parquet").to_pylist()
    expected = trie_rows(ordered_turns(row.values() for row in rows))
    assert collect_sorted(shared_prefixes(spark, corpus).drop("turn_ref")) == expected


def test_splices_with_streamed_digests_match_reference(unaided_spark, tangled):
    store, conversations, splices = tangled
    nodes_df = build_conversation_trie(
        store, table(unaided_spark, splices, SPLICES_SCHEMA), max_ends_at_once=3
    )
    rebuilt = apply_splices(conversations, splices)
    assert [] in rebuilt.values() and collect_sorted(
        nodes_df.drop("turn_ref")
    ) == trie_rows(rebuilt)
    last_turns = nodes_df.join(store.contents(), "turn_ref").collect()
    assert all(
        rebuilt[row.conv_id][row.depth - 1] == (row.role, row.text)
        for row in last_turns
    )


def test_composed_monoid_products_match_rebuilt_conversations(unaided_spark, tangled):
    store, conversations, splices = tangled
    rebuilt = apply_splices(conversations, splices).items()
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in rebuilt
        for n, turn in enumerate(turns)
    ]
    monoid = Monoid(7)
    composed_df = splice_prefixes(
        store.prefixes(monoid), table(unaided_spark, splices, SPLICES_SCHEMA), monoid
    )
    assert collect_sorted(composed_df) == collect_sorted(
        TurnStore(table(unaided_spark, rows)).prefixes(monoid)
    )


def test_detects_fingerprint_collisions_without_merging_nodes(tangled):
    store, conversations, _ = tangled
    weak_monoid = Monoid(primes=(3, 3, 3, 3))
    with pytest.raises(RuntimeError, match="same fingerprint"):
        build_conversation_trie(store, monoids=[weak_monoid])
    nodes_df = build_conversation_trie(store, monoids=[weak_monoid, Monoid()])
    assert collect_sorted(nodes_df.drop("turn_ref")) == trie_rows(conversations)


def test_detects_turn_reference_collisions(spark, monkeypatch):
    monkeypatch.setattr("askloom.llm.trie.turns._REFERENCE_BYTES", 1)
    with pytest.raises(RuntimeError, match="same reference"):
        TurnStore(table(spark, [(n, 0, "user", f"turn {n}") for n in range(300)]))


def test_conversations_longer_than_a_block_share_their_prefix(spark):
    rows = [
        (conv_id, n, "user", f"turn {n}") for conv_id in (1, 2) for n in range(17_000)
    ]
    rows += [(2, 17_000, "user", "more"), *[(3, None, None, "again")] * 17_000]
    nodes_df = build_conversation_trie(TurnStore(table(spark, rows)))
    assert collect_sorted(nodes_df.drop("turn_ref")) == trie_rows(ordered_turns(rows))
