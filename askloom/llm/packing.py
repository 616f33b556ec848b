"""Pack documents into training sequences of bounded length, preserving their order."""

from __future__ import annotations

import itertools
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from askloom.llm.tables import deduplicate_by_id
from askloom.llm.word_tokens import WordTokenizer, load_word_tokenizer
from askloom.llm.workers import text_bytes
from askloom.workers import map_groups

DOCUMENTS_PER_BLOCK = 2048
BYTES_PER_RUN = 2**24

_BYTES_PER_BATCH = 2**17
_BYTES_PER_ROW = 64
_MAX_BLOCKS = 2**17
_SAMPLES_PER_BLOCK = 16
_SEQUENCES_PER_BLOCK = 2**32
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, sequence_padding bigint"
)


@dataclass(frozen=True)
class WindowCosts:
    """Sequence capacity and document split penalties, measured in tokens of unused capacity.

    Splitting between documents has no penalty. A sentence may also be split every ``stride``
    tokens, so that sentences longer than a sequence can still be packed.
    """

    capacity: int = 4096
    between_sentences: int = 16
    within_sentence: int = 64
    stride: int = 32

    def padding(self, length: int) -> int:
        """Return the padding needed to reach capacity, or 0 if ``length`` is a power of two."""
        return 0 if length.bit_count() == 1 else self.capacity - length


class _TokenStream(NamedTuple):
    ids: np.ndarray
    document_ends: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    costs: WindowCosts = WindowCosts(),
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and split the stream into sequences.

    Returns one row per document chunk: ``doc_id``, ``start`` and ``length`` within the document,
    the token ``ids`` as little-endian 32-bit integers, ``doc_tokens``, ``sequence_id``, the
    ``offset`` in the sequence, and ``sequence_padding``. Sorting the chunks by sequence and offset
    restores the documents in id order. Sequence ids are increasing but not consecutive.

    Documents are range-partitioned by id into blocks of about ``documents_per_block``. Each block
    is packed independently, in runs of at most ``BYTES_PER_RUN`` plus one document. Split points
    are optimal within each run and do not depend on the input partitioning. Null or empty text
    yields only ``eos_id``. Rows with a null id are dropped, the rest are deduplicated by id, and
    other columns are ignored. Empty input gives an empty result. A very long text is tokenized in
    full and spans as many sequences as needed.
    """
    tokenizer_definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), text_bytes()))

    def pack_block(block_id: int, rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        sequence_ids = itertools.count(block_id * _SEQUENCES_PER_BLOCK)
        for run in _batch_by_size(rows, BYTES_PER_RUN):
            stream = _build_token_stream(
                run, load_word_tokenizer(tokenizer_broadcast.value), eos_id
            )
            yield from _pieces(
                [doc_id for doc_id, _ in run], stream, costs, sequence_ids
            )

    return map_groups(
        _assign_block_ids(texts, documents_per_block),
        pack_block,
        _PIECES_SCHEMA,
        ["doc_id"],
    )


def find_optimal_split_points(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the split points that minimize unused capacity plus penalties.

    The last position is always included. Unused capacity up to a position is the window count times
    the capacity, minus that position. A split therefore costs one capacity plus its penalty more
    than the cheapest reachable earlier split. A monotonic queue tracks that minimum, so the search
    takes linear time.
    """
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        previous = queue[0]
        cost = previous[0] + capacity + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, previous))
    split_points = []
    _, position, previous = queue[-1]
    while previous:
        split_points.append(position)
        _, position, previous = previous
    return split_points[::-1]


def _assign_block_ids(texts: DataFrame, documents_per_block: int) -> DataFrame:
    """Assign blocks by id range, taking the boundaries from a bounded, hash-based sample of ids."""
    doc_count = texts.count()
    block_count = min(math.ceil(doc_count / documents_per_block), _MAX_BLOCKS)
    stride = max(doc_count // max(block_count * _SAMPLES_PER_BLOCK, 1), 1)
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(stride)) == 0).select("doc_id")
    sample_ids = sample.toArrow()["doc_id"].to_numpy() if block_count > 1 else []
    if not len(sample_ids):
        return texts.select(lit(0).alias("block"), "doc_id", "text")
    bounds = np.unique(
        np.sort(sample_ids)[
            np.arange(1, block_count) * len(sample_ids) // block_count
        ].astype(float)
    )
    splits = [-math.inf, *bounds.tolist(), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="doc_id", outputCol="block"
    ).transform(texts)
    return bucketed.select(col("block").cast("int"), "doc_id", "text")


def _batch_by_size(
    rows: Iterable[tuple[int, bytes]], target_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Batch consecutive documents, flushing once a batch reaches or exceeds ``target_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[1]) + _BYTES_PER_ROW
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _build_token_stream(
    rows: list[tuple[int, bytes]], tokenizer: WordTokenizer, eos_id: int
) -> _TokenStream:
    """Tokenize documents into one stream, appending ``eos_id`` to the last sentence of each."""
    parts, offset = [], 0
    for batch in _batch_by_size(rows, _BYTES_PER_BATCH):
        token_ids, text_ends, sentence_ends = tokenizer.encode(
            [text for _, text in batch]
        )
        doc_indices = np.searchsorted(text_ends, sentence_ends)
        inner_ends = (sentence_ends + doc_indices)[
            sentence_ends < text_ends[doc_indices]
        ]
        document_ends = text_ends + np.arange(len(batch)) + 1
        ids_with_eos = np.insert(token_ids, text_ends, eos_id)
        parts.append((ids_with_eos, offset + document_ends, offset + inner_ends))
        offset += document_ends[-1]
    return _TokenStream(*map(np.concatenate, zip(*parts)))


def _pieces(
    doc_ids: list[int],
    stream: _TokenStream,
    costs: WindowCosts,
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    documents = np.split(stream.ids, stream.document_ends[:-1])
    positions, penalties = _get_split_candidates(
        stream.document_ends, stream.sentence_ends, costs
    )
    split_points = find_optimal_split_points(
        positions.tolist(), penalties.tolist(), costs.capacity
    )
    lengths = iter(np.diff(split_points, prepend=0).tolist())
    offset = length = 0
    for doc_id, token_ids in zip(doc_ids, documents):
        start = 0
        while start < len(token_ids):
            if offset == length:
                sequence_id = next(sequence_ids)
                offset = 0
                length = next(lengths)
            chunk = token_ids[start : start + length - offset].astype("<u4")
            sequence_fields = sequence_id, offset, costs.padding(length)
            yield doc_id, start, len(chunk), chunk.tobytes(), len(
                token_ids
            ), *sequence_fields
            start = start + len(chunk)
            offset = offset + len(chunk)


def _get_split_candidates(
    document_ends: np.ndarray, sentence_ends: np.ndarray, costs: WindowCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in ascending order, with their penalties."""
    stride = min(costs.stride, costs.capacity)
    boundaries = np.sort(np.concatenate([[0], document_ends, sentence_ends]))
    split_counts = (np.diff(boundaries) - 1) // stride
    ordinals = (
        np.arange(split_counts.sum())
        - np.repeat(np.cumsum(split_counts) - split_counts, split_counts)
        + 1
    )
    mid_sentence_splits = np.repeat(boundaries[:-1], split_counts) + ordinals * stride
    groups = (document_ends, sentence_ends, mid_sentence_splits)
    positions = np.concatenate(groups)
    penalties = np.repeat(
        [0, costs.between_sentences, costs.within_sentence], [*map(len, groups)]
    )
    order = np.argsort(positions)
    return positions[order], penalties[order]
