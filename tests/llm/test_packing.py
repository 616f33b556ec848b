"""Tests that sequence packing includes every token exactly once, in order, at minimum cost."""

from __future__ import annotations

import itertools
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askloom.llm.corpus import pack_corpus, get_tokenizer_path
from askloom.llm.packing import WindowCosts, find_optimal_split_points, pack_documents
from askloom.llm.queries import packed_sequences
from askloom.llm.word_memo import WordCache
from askloom.llm.word_tokens import WordTokenizer
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
    read_texts,
)

EDGE_CASE_FRAGMENTS = [
    *" \n.,!éaIJ\u0301\u0307\u030c",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "x" * 24,
]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def by_word(tokenizer):
    return WordTokenizer(tokenizer.to_str())


def sequence_lengths(packed_df, texts, tokenizer):
    """Assert that the chunks reconstruct the documents in order, and return the sequence lengths."""
    sorted_chunks = sorted(packed_df.collect(), key=lambda c: (c.sequence_id, c.offset))
    lengths = {}
    chunks_by_doc = [
        (n, list(chunks))
        for n, chunks in itertools.groupby(sorted_chunks, lambda c: c.doc_id)
    ]
    assert [doc_id for doc_id, _ in chunks_by_doc] == sorted(texts)
    for doc_id, chunks in chunks_by_doc:
        token_ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        start = 0
        for chunk in chunks:
            token_bytes = struct.pack(
                f"<{chunk.length}I", *token_ids[start : start + chunk.length]
            )
            assert (chunk.start, chunk.doc_tokens) == (start, len(token_ids))
            assert chunk.ids_crc32 == zlib.crc32(token_bytes)
            assert chunk.offset == lengths.get(chunk.sequence_id, 0)
            start, lengths[chunk.sequence_id] = (
                start + chunk.length,
                chunk.offset + chunk.length,
            )
        assert start == len(token_ids)
    return list(lengths.values())


def test_packs_each_token_once_with_little_padding(spark, corpus, tokenizer):
    lengths = sequence_lengths(
        packed_sequences(spark, corpus), read_texts(corpus), tokenizer
    )
    assert all(length <= 4096 for length in lengths)
    assert len(lengths) <= 1.01 * sum(lengths) / 4096 + 1


def test_packing_skips_null_and_duplicate_doc_ids(spark, tokenizer):
    texts = {
        doc_id: text or "" for doc_id, text in edge_case_rows() if doc_id is not None
    }
    assert sequence_lengths(pack_corpus(edge_case_documents(spark)), texts, tokenizer)


def test_blocks_preserve_order_regardless_of_input_partitioning(
    spark, vocabulary, tokenizer
):
    texts = {(n - 50) * 10**15: prose(n, 3 * n) for n in range(100)}
    docs = documents(spark, list(texts.items()))
    packed_df, repartitioned_packed_df = (
        pack_documents(
            df, vocabulary, 2, WindowCosts(capacity=100), documents_per_block=20
        )
        for df in (docs, docs.repartition(7))
    )
    assert collect_sorted(packed_df) == collect_sorted(repartitioned_packed_df)
    checksum_df = packed_df.selectExpr("*", "crc32(ids) AS ids_crc32")
    assert max(sequence_lengths(checksum_df, texts, tokenizer)) <= 100
    assert packed_df.selectExpr("shiftright(sequence_id, 32)").distinct().count() == 5


def test_splits_prefer_document_then_sentence_boundaries(spark, vocabulary):
    docs = documents(spark, [(1, "a b c. d e."), (2, "a b c d. e f g h i. j")])
    packed_df = pack_documents(docs, vocabulary, 2, WindowCosts(capacity=10))
    assert collect_sorted(
        packed_df, "sequence_id", "doc_id", "length", "sequence_padding"
    ) == [
        (0, 1, 8, 0),
        (1, 2, 5, 5),
        (2, 2, 8, 0),
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_split_points_minimize_cost(steps):
    positions = list(itertools.accumulate(gap for gap, _ in steps))
    penalties = dict(zip(positions, (penalty for _, penalty in steps)))

    def compute_cost(splits):
        padding = [
            10 - (end - start) for start, end in itertools.pairwise([0, *splits])
        ]
        return (
            sum(padding) + sum(map(penalties.get, splits))
            if min(padding) >= 0
            else float("inf")
        )

    candidates = (
        itertools.combinations(positions[:-1], n) for n in range(len(positions))
    )
    min_cost = min(
        compute_cost([*splits, positions[-1]])
        for splits in itertools.chain(*candidates)
    )
    assert (
        compute_cost(find_optimal_split_points(positions, list(penalties.values()), 10))
        == min_cost
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, by_word, fragments):
    text = "".join(fragments)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert by_word.encode([text.encode()])[0].tolist() == expected


@given(st.lists(st.lists(st.text("a\0", min_size=1, max_size=30)), max_size=6))
def test_word_cache_returns_correct_tokens_after_overflow(batches):
    def encode_as_bytes(words):
        counts = np.array([len(word) for word in words], int)
        return (
            np.frombuffer(b"".join(words), np.uint8),
            np.cumsum(counts) - counts,
            counts,
        )

    cache = WordCache(encode_as_bytes, slot_bits=4)
    for words in batches:
        text, starts, counts = encode_as_bytes([word.encode() for word in words])
        assert (
            cache.expand(text.tobytes(), starts, starts + counts)[0].tolist()
            == text.tolist()
        )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(
            Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str()
        )
