"""Exact top-k inner-product search with Fagin's threshold algorithm.

Shards are searched in waves that grow eightfold. Each query's current k-th result is its pruning
threshold for the next wave: a shard stops early once its upper bound falls below the threshold, and
returns only hits that beat it. Each query thus shuffles about 7 * k hits per wave, not k per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from askloom.llm.tables import deduplicate_by_id
from askloom.sizing import spread
from askloom.sources.workspace import stage
from askloom.workers import prepare_workers

# (min rows, max vector components per task) for a shard or block. The maximum takes precedence.
_SHARD_SIZES = (2**14, 2**22)
_BLOCK_SIZES = (2**11, 2**23)
_INTEGER_TYPES = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}

_WAVE_GROWTH = 8
_QUERY_BATCH_SIZE = 128
_MAX_EXACT_DOUBLE_INT = 2**53
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float,
    rows_per_shard: int | None = None,
    queries_per_block: int | None = None,
) -> DataFrame:
    """Return the top ``k`` vectors per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to
    ``floor(scale * x)``, and the score is the integer inner product; ties go to the smaller id.
    Self-matches are excluded by id. Each tile (a query block paired with a vector shard) is searched
    in a task of bounded size. By default there are about as many tiles as shuffle partitions, as
    square as memory allows to minimise row replication. Vectors are shuffled using the narrowest
    integer type that fits.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, and ids are
    deduplicated. Short vectors are zero-padded, and scores are clamped to the int64 range. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors.sparkSession)
    (query_df, vector_df), (n_queries, n_vectors), dim, scale = _pack_inputs(
        queries, vectors, scale
    )
    n_tiles = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_side = math.sqrt(n_queries * n_vectors / n_tiles)
    n_shards = (
        math.ceil(
            n_vectors
            / (rows_per_shard or _clamp_row_count(tile_side, dim, *_SHARD_SIZES))
        )
        or 1
    )
    n_blocks = (
        math.ceil(
            n_queries
            / (queries_per_block or _clamp_row_count(tile_side, dim, *_BLOCK_SIZES))
        )
        or 1
    )
    query_df = query_df.withColumn("block", _hash_bucket(n_blocks))
    vector_df = vector_df.withColumn("shard", _hash_bucket(n_shards))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard, k, scale), _HITS_SCHEMA
        )

    def search_wave(queries_with_thresholds: DataFrame, wave: range) -> DataFrame:
        wave_vectors = vector_df.filter(col("shard").between(wave[0], wave[-1]))
        left = _group_by_tile(
            queries_with_thresholds.withColumn("shard", _explode_range(wave))
        )
        right = _group_by_tile(
            wave_vectors.withColumn("block", _explode_range(range(n_blocks)))
        )
        return left.cogroup(right).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )

    first_wave, *remaining_waves = _iter_shard_waves(n_shards)
    initial_queries = query_df.selectExpr(
        "*", "bigint(NULL) AS floor_score", "bigint(NULL) AS floor_id"
    )
    top_hits = _rank_hits(search_wave(initial_queries, first_wave), k)
    for wave in remaining_waves:
        top_hits = stage(top_hits, "best_hits")
        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
        )
        new_hits = search_wave(query_df.join(thresholds, "vec_id", "left"), wave)
        top_hits = _rank_hits(top_hits.drop("rank").unionByName(new_hits), k)
    return top_hits


class ScoreThresholds(NamedTuple):
    """Per-query scores that a hit must beat. A tie qualifies only at a row index below ``rows``."""

    scores: np.ndarray
    rows: np.ndarray


class SortedLists:
    """An index of a matrix's rows, sorted by component value for each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.scores_computed = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        thresholds: ScoreThresholds | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices (-1 if none) and scores, excluding self-matches.

        The scan depth doubles each iteration, reading from the largest values where a query
        component is non-negative and from the smallest where it is negative. Each new row is fully
        scored against all active queries. A query's inner product with the values at that depth is
        an upper bound for unseen rows, so the query terminates once its k-th score exceeds it. A tie
        does not terminate it, since an unseen row might have a smaller id. Each query's results are
        initialised to its threshold until better hits are found.
        """
        n_vectors = len(self._vectors)
        thresholds = thresholds or ScoreThresholds(
            np.full(len(queries), -np.inf), np.full(len(queries), -1)
        )
        threshold = thresholds.scores.astype(queries.dtype)[:, None]
        threshold_row = thresholds.rows[:, None]
        top_scores = threshold.repeat(k, axis=1)
        top_rows = threshold_row.repeat(k, axis=1)
        unseen = np.ones(n_vectors, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            start = depth
            depth = min(max(2 * depth, 1), n_vectors)
            is_candidate = np.zeros(n_vectors, bool)
            is_candidate[
                self._rows[
                    n_vectors - depth : n_vectors - start, (weights >= 0).any(axis=0)
                ]
            ] = True
            is_candidate[self._rows[start:depth, (weights < 0).any(axis=0)]] = True
            rows = np.flatnonzero(is_candidate & unseen)
            unseen[rows] = False
            scores = _clamp_to_int64(weights @ self._vectors[rows].T)
            scores[excluded_rows[active, None] == rows] = -np.inf
            self.scores_computed += scores.size
            top_rows[active], top_scores[active] = _merge_top_k(
                top_rows[active], top_scores[active], rows, scores
            )
            bounds = np.where(
                weights >= 0, self._values[n_vectors - depth], self._values[depth - 1]
            )
            active = active[
                top_scores[active, -1]
                <= _clamp_to_int64((weights * bounds).sum(axis=1))
            ]
        return (
            np.where(
                (top_scores == threshold) & (top_rows == threshold_row), -1, top_rows
            ),
            top_scores,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return deduplicate_by_id(rows, "vec_id", "embedding").filter(is_finite)


def _pack_inputs(
    queries: DataFrame, vectors: DataFrame, scale: float
) -> tuple[list[DataFrame], tuple[int, ...], int, float]:
    """Return both inputs (as integers if they fit), row counts, max dimension and remaining scale."""
    inputs = [_filter_valid_vectors(queries), _filter_valid_vectors(vectors)]
    magnitude = greatest(array_max("embedding"), -array_min("embedding")) * abs(scale)
    agg_exprs = count("*"), *(
        zeroifnull(F.max(x)) for x in (array_size("embedding"), magnitude)
    )
    counts, dims, magnitudes = zip(*(df.agg(*agg_exprs).first() for df in inputs))
    for dtype, limit in _INTEGER_TYPES.items():
        if max(magnitudes) < limit:
            quantized = transform("embedding", lambda x: floor(x * scale).cast(dtype))
            packed = [df.withColumn("embedding", quantized) for df in inputs]
            return packed, counts, max(dims), 1.0
    return inputs, counts, max(dims), scale


def _clamp_row_count(
    n_rows: float, dim: int, min_rows: int, max_components: int
) -> float:
    return min(max(n_rows, min_rows), max_components / max(dim, 1))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start, end = 0, _WAVE_GROWTH
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * _WAVE_GROWTH


def _group_by_tile(df: DataFrame) -> GroupedData:
    return spread(df, "block", "shard").groupBy("block", "shard")


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_score_thresholds(block: pa.Table, sorted_ids: np.ndarray) -> ScoreThresholds:
    """Return a query block's thresholds, mapping tie-break ids to row indices in the shard."""
    scores = [
        -math.inf if score is None else score
        for score in block["floor_score"].to_pylist()
    ]
    threshold_ids = block["floor_id"].fill_null(-(2**63)).to_numpy()
    return ScoreThresholds(
        np.array(scores, object), np.searchsorted(sorted_ids, threshold_ids)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, scale: float
) -> Iterator[pa.RecordBatch]:
    if not len(block) or not len(shard):
        return
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vector_ids = shard["vec_id"].to_numpy()
    excluded_rows = (
        pc.index_in(block["vec_id"], shard["vec_id"]).fill_null(-1).to_numpy()
    )
    queries, vectors = _quantize(block["embedding"], shard["embedding"], scale)
    index = SortedLists(vectors)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        rows, scores = index.search(
            queries[batch],
            k,
            excluded_rows[batch],
            _get_score_thresholds(block[batch], vector_ids),
        )
        hit_indices = np.nonzero(rows >= 0)
        columns = (
            query_ids[batch][hit_indices[0]],
            vector_ids[rows[hit_indices]],
            scores[hit_indices].astype(np.int64),
        )
        yield pa.record_batch(list(columns), schema=_HITS_SCHEMA)


def _quantize(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Quantize to equal-width matrices: doubles if their products are exact, otherwise Python ints."""
    lengths = np.concatenate(
        [pc.list_value_length(array) for array in (queries, vectors)]
    )
    values = np.concatenate([pc.list_flatten(array) for array in (queries, vectors)])
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)))
    with np.errstate(over="ignore"):
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(values * scale)
        if (
            np.square(matrix).sum(axis=1).max() * matrix.shape[1]
            >= _MAX_EXACT_DOUBLE_INT
        ):
            matrix = np.frompyfunc(int, 1, 1)(np.nan_to_num(matrix))
    return matrix[: len(queries)], matrix[len(queries) :]


def _clamp_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-(2**63), 2**63 - 1) if scores.dtype == object else scores


def _merge_top_k(
    top_rows: np.ndarray, top_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's running top k."""
    n_queries, k = top_scores.shape
    kth_score = top_scores[:, -1:]
    kth_row = top_rows[:, -1:]
    query_indices, candidate_indices = np.nonzero(
        (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
    )
    all_queries = np.concatenate([np.repeat(np.arange(n_queries), k), query_indices])
    all_rows = np.concatenate([top_rows.ravel(), rows[candidate_indices]])
    all_scores = np.concatenate(
        [top_scores.ravel(), scores[query_indices, candidate_indices]]
    )
    order = np.lexsort((all_rows, -all_scores, all_queries))
    top_indices = order[
        np.searchsorted(all_queries[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_rows[top_indices], all_scores[top_indices]
