"""Fixtures that provide corpus data directories."""

from __future__ import annotations

import math

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    html_pages = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["é" * 50, "a" * 99] * 2]
    vectors = [
        [0.5, -0.25],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.0, 0.0],
    ] * 12
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=list(enumerate(EDGE_CASE_TEXTS)),
        labels=[
            (0, 0, 1),
            (1, None, None),
            (3, 1, 0),
            (5, 1, 1),
            (9, 1, 0),
            (404, 0, 1),
        ],
        pages=[(page_id, None, html) for page_id, html in enumerate(html_pages)],
        embeddings=[(n, vector, n % 5 or None) for n, vector in enumerate(vectors)],
        conversations=[
            (n % 3, n // 6 or None, None, text)
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
