"""Tests comparing the backtracking BPE encoder with tiktoken's merge-based implementation."""

from __future__ import annotations

import hashlib
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from askloom.llm.bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from askloom.llm.corpus import get_tokenizer_path
from askloom.llm.queries import token_round_trip
from tests.comparing import collect_sorted
from tests.llm.corpora import edge_case_documents, read_texts

MULTILINGUAL_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def load_ranks(name):
    return parse_ranks(Path(get_tokenizer_path(name)).read_bytes())


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text):
        token_ids = encoding.encode_ordinary(text)
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    return encode


@pytest.fixture(
    scope="module", params=[MULTILINGUAL_TOKENIZER, "byte_bpe_50k.tiktoken"]
)
def encoders(request):
    ranks = load_ranks(request.param)
    return ByteCodec(ranks), make_reference_encoder(ranks)


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus):
    reference_encode = make_reference_encoder(load_ranks(MULTILINGUAL_TOKENIZER))
    texts = sorted(read_texts(corpus).items())
    assert collect_sorted(token_round_trip(spark, corpus)) == [
        (
            doc_id,
            len(packed_ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (packed_ids, text.encode())),
        )
        for doc_id, text, packed_ids in (
            (doc_id, text, reference_encode(text)) for doc_id, text in texts
        )
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.text() | st.text("aeinrst", max_size=80) | st.text("ab =-_.'\n01", max_size=80)
)
def test_arbitrary_text_encoding_matches_tiktoken_and_round_trips(encoders, text):
    codec, reference_encode = encoders
    assert codec.encode(text) == reference_encode(text)
    assert codec.decode(codec.encode(text)) == text.encode()


@pytest.mark.parametrize("unit", ["a", "ab", "-", " ", "0", "é", "ana"])
def test_long_repetitive_text_encoding_matches_tiktoken(encoders, unit):
    codec, reference_encode = encoders
    assert codec.encode(unit * 20_001) == reference_encode(unit * 20_001)


def test_edge_case_documents_round_trip_with_separate_decode_step(spark):
    docs = edge_case_documents(spark)
    tokenizer_path = get_tokenizer_path(MULTILINGUAL_TOKENIZER)
    expected = docs.selectExpr("doc_id", "binary(coalesce(text, ''))")
    assert collect_sorted(
        decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path)
    ) == collect_sorted(expected)


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        ByteCodec({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_pretokenization_matches_tiktoken_for_all_code_points():
    ranks = load_ranks(MULTILINGUAL_TOKENIZER)
    codec = ByteCodec(ranks)
    reference_encode = make_reference_encoder(ranks)
    for start in range(0, 0x110000, 0x800):
        if start != 0xD800:
            text = "".join(
                f"{chr(code_point)}'s" for code_point in range(start, start + 0x800)
            )
            assert codec.encode(text) == reference_encode(text), hex(start)
