"""Train product quantization codebooks on the full dataset and encode every vector.

Each iteration is one pass without a shuffle. It reads the vectors and their bounds from shared
storage and writes them back with updated bounds, along with each task's partial sums per centroid.
Only those sums are aggregated across tasks, and only the codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    conv,
    flatten,
    floor,
    forall,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    substr,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.llm.tables import deduplicate_by_id
from askloom.llm.vector_codes.bounds import (
    Neighbours,
    follow,
    search,
    squared_distances,
)
from askloom.sources.bindings import quoted
from askloom.sources.workspace import IterationCheckpoint
from askloom.workers import prepare_workers

MAX_COMPONENT = 2**62
MAX_ERROR = 2**63 - 1

# Drop trailing bounds while they avoid a full search for less than this fraction of subvectors.
_WORTHWHILE_SHARE = 0.01
_STATE_SCHEMA = """entries binary, bounds binary, code binary, error bigint,
    totals array<decimal(38, 0)>, is_summary boolean"""


class CompressionResult(NamedTuple):
    """The ``codes`` and the ``codebooks``, which are indexed by subvector, centroid and component.

    ``failures`` has a histogram for each pass after the first, counting the subvectors with
    0, 1, ... b + 1 failed lower bounds. Those in the first bin kept their centroid without a
    search, and only those in the last needed an exhaustive search.
    """

    codes: DataFrame
    codebooks: np.ndarray
    failures: list[list[int]]

    def digest(self) -> str:
        """Return the SHA-256 of all codebook components as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    scale: float = 4096,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    keep: Sequence[str] = (),
) -> CompressionResult:
    """Encode each ``embedding`` as one byte per subvector: the index of its nearest centroid.

    Each component x is converted to ``floor(scale * x)``. Codebooks are initialized from the
    vectors with the lowest ``vec_id``s. Each iteration assigns every subvector, with ties going to
    the lower index, and updates the centroid of each non-empty cluster to the floor of its mean.
    The codes have ``vec_id``, ``code``, the squared ``error`` and the ``keep`` columns; other
    columns are ignored.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, and ids are
    deduplicated. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``parts``. Fewer vectors than ``entries`` give smaller codebooks, and empty input gives an empty
    result. Components beyond ``MAX_COMPONENT`` and errors beyond ``MAX_ERROR`` are clamped.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= 256:
        raise ValueError(
            "There must be a part, and a codebook has from 1 to 256 entries"
        )
    prepare_workers(vectors.sparkSession)
    rows = _to_integer_vectors(vectors, scale, keep)
    step = _PassConfig(_init_codebooks(rows, parts, entries))
    schema = _add_state_fields(rows.schema)
    checkpoint = IterationCheckpoint("vector_bounds", "is_summary")
    failures = []
    for iteration in range(rounds + 1):
        run_pass = partial(
            _run_pass, replace(step, is_last=iteration == rounds), schema
        )
        pass_output = checkpoint.advance(rows.mapInArrow(run_pass, schema))
        rows = pass_output.where("NOT is_summary")
        if not (totals := _sum_totals(pass_output.where("is_summary"))):
            break
        failure_hist = totals[: step.tracked + 2]
        sums = totals[step.tracked + 2 :]
        failures += [failure_hist] if iteration else []
        if iteration < rounds:
            step = step.following(sums, failure_hist)
    return CompressionResult(_select_codes(rows, keep), step.codebooks, failures)


def encode_vectors(
    vectors: DataFrame,
    codebooks: np.ndarray,
    scale: float = 4096,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode a new batch with trained codebooks, so its codes are consistent with the stored ones.

    Rows are handled as in ``compress_vectors``, in a single pass that persists nothing. Code and
    error are null for vectors longer than the codebooks cover, and for all vectors if the codebooks
    are empty.
    """
    prepare_workers(vectors.sparkSession)
    rows = _to_integer_vectors(vectors, scale, keep)
    parts, n_centroids, sub_dim = codebooks.shape
    is_encodable = (array_size("vector") <= parts * sub_dim) & lit(n_centroids > 0)
    schema = _add_state_fields(rows.schema)
    run_pass = partial(_run_pass, _PassConfig(codebooks, is_last=True), schema)
    encoded = (
        rows.where(is_encodable).mapInArrow(run_pass, schema).where("NOT is_summary")
    )
    return _select_codes(
        encoded.unionByName(rows.where(~is_encodable), allowMissingColumns=True), keep
    )


def decoded(code: Column, codebooks: np.ndarray, scale: float = 4096) -> Column:
    """Reconstruct a vector from its code, in the units of the original embeddings."""
    codebooks_col = from_json(
        lit(str(codebooks.tolist())), "array<array<array<bigint>>>"
    )

    def get_centroid(codebook: Column, part_index: Column) -> Column:
        index = conv(F.hex(substr(code, part_index + 1, lit(1))), 16, 10).cast("int")
        return codebook[index]

    return transform(
        flatten(transform(codebooks_col, get_centroid)),
        lambda component: component / scale,
    )


@dataclass(frozen=True)
class _PassConfig:
    """Parameters shared by all tasks in a pass. The first pass has no ``previous`` codebooks."""

    codebooks: np.ndarray
    previous: np.ndarray | None = None
    given_up: int = 0
    is_last: bool = False

    @property
    def tracked(self) -> int:
        """The number of tracked lower bounds (b), initially a quarter of the codebook size."""
        return self.codebooks.shape[1] // 4 - self.given_up

    def following(
        self, sums: Sequence[int], failure_hist: Sequence[int]
    ) -> _PassConfig:
        """Return the next pass's config, with centroids updated to their cluster means.

        Bounds that rarely avoid a search are dropped, keeping b at or above an eighth of the
        codebook size.
        """
        parts, n_centroids, sub_dim = self.codebooks.shape
        stats = np.array(sums, object).reshape(parts, n_centroids, sub_dim + 1)
        counts = stats[..., :1]
        means = np.where(
            counts > 0, stats[..., 1:] // np.maximum(counts, 1), self.codebooks
        )
        n_tracked = self.tracked
        while n_tracked > n_centroids // 8 and sum(
            failure_hist[n_tracked:-1]
        ) < _WORTHWHILE_SHARE * sum(failure_hist):
            n_tracked -= 1
        return _PassConfig(
            means.astype(np.int64), self.codebooks, n_centroids // 4 - n_tracked
        )


def _to_integer_vectors(
    vectors: DataFrame, scale: float, keep: Sequence[str]
) -> DataFrame:
    def to_fixed_point(x: Column) -> Column:
        limit = lit(float(MAX_COMPONENT))
        return floor(greatest(least(x * scale, limit), -limit))

    # Add a placeholder field because Parquet cannot store an empty struct.
    passthrough = struct(lit(True).alias("_"), *map(quoted, keep)).alias("kept")
    typed_cols = col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    rows = deduplicate_by_id(
        vectors.select(*typed_cols, passthrough), "vec_id", "embedding"
    )
    valid_rows = rows.where(forall("embedding", lambda x: F.abs(x) < math.inf))
    return valid_rows.select(
        "vec_id", "kept", transform("embedding", to_fixed_point).alias("vector")
    )


def _add_state_fields(schema: StructType) -> StructType:
    return StructType([*schema, *StructType.fromDDL(_STATE_SCHEMA)]).toNullable()


def _select_codes(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    return rows.select(
        "vec_id", "code", "error", *(f"kept.{quoted(name)}" for name in keep)
    )


def _init_codebooks(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    max_dim = rows.agg(F.max(array_size("vector"))).first()[0] or 0
    seeds = rows.orderBy("vec_id").limit(entries).select("vector").toArrow()
    return _split_subvectors(
        seeds["vector"].combine_chunks(), parts, -(-max_dim // parts)
    )


def _split_subvectors(vectors: pa.Array, parts: int, sub_dim: int) -> np.ndarray:
    """Zero-pad and split vectors into an array of shape ``(parts, len(vectors), sub_dim)``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), parts * sub_dim), np.int64)
    matrix[np.arange(parts * sub_dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix.reshape(len(vectors), parts, sub_dim).swapaxes(0, 1)


def _sum_totals(summaries: DataFrame) -> list[int]:
    partial_sums = summaries.select(posexplode("totals").alias("place", "term"))
    return [
        int(total)
        for _, total in sorted(partial_sums.groupBy("place").sum("term").collect())
    ]


def _run_pass(
    step: _PassConfig, schema: StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows with updated bounds (codes on the last pass), then one summary row of totals."""
    arrow_schema = to_arrow_schema(schema)
    totals = 0

    def build_batch(
        n_rows: int, columns: dict[str, pa.Array], is_summary: bool
    ) -> pa.RecordBatch:
        columns["is_summary"] = pa.repeat(is_summary, n_rows)
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    for batch in filter(len, batches):
        columns, stats = _assign_to_centroids(step, batch)
        totals = totals + stats
        yield build_batch(
            len(batch),
            {name: batch[name] for name in ("vec_id", "kept")} | columns,
            False,
        )
    if isinstance(totals, np.ndarray):
        totals_array = pa.array(
            [list(map(Decimal, totals))], arrow_schema.field("totals").type
        )
        yield build_batch(1, {"totals": totals_array}, True)


def _assign_to_centroids(
    step: _PassConfig, batch: pa.RecordBatch
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Assign a batch's subvectors to centroids and return its new columns and statistics.

    The statistics are the histogram of failed bounds, followed by each centroid's count and sums.
    """
    parts, n_centroids, sub_dim = step.codebooks.shape
    points = _split_subvectors(batch["vector"], parts, sub_dim)
    previous = step.codebooks if step.previous is None else step.previous
    max_abs = max(
        int(np.abs(array).max(initial=0))
        for array in (points, step.codebooks, previous)
    )
    dtype = np.int64 if (2 * max_abs) ** 2 * parts * sub_dim <= MAX_ERROR else object
    points, codebooks, previous = (
        a.astype(dtype) for a in (points, step.codebooks, previous)
    )

    failure_hist = np.zeros(step.tracked + 2, np.int64)
    if step.previous is None:
        neighbours = [search(*part, step.tracked) for part in zip(points, codebooks)]
    else:
        prev_neighbours = (
            part.narrowed(step.tracked) for part in _unpack_bounds(batch, parts)
        )
        neighbours, n_failed = zip(
            *map(follow, points, prev_neighbours, previous, codebooks)
        )
        failure_hist += np.bincount(
            np.concatenate(n_failed), minlength=len(failure_hist)
        )
    nearest = np.stack([part.entries[:, 0] for part in neighbours])
    assignments = np.arange(parts)[:, None], nearest
    sums = np.zeros((parts, n_centroids, sub_dim + 1), dtype)
    np.add.at(sums, assignments, np.insert(points, 0, 1, axis=2))
    stats = np.array([*failure_hist.tolist(), *sums.ravel().tolist()], object)

    if step.is_last:
        errors = (
            squared_distances(points, codebooks[assignments])
            .sum(axis=0)
            .clip(max=MAX_ERROR)
        )
        return {
            "code": _pack_rows(nearest.T),
            "error": pa.array(errors.astype(np.int64)),
        }, stats
    stacked = (np.stack(arrays, axis=1) for arrays in zip(*neighbours))
    state = dict(zip(Neighbours._fields, map(_pack_rows, stacked)))
    return {"vector": batch["vector"], **state}, stats


def _pack_rows(rows: np.ndarray) -> pa.Array:
    """Serialize each row to one Arrow binary value."""
    binary_type = pa.binary(rows[0].nbytes)
    packed = pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    return packed.cast(pa.binary())


def _unpack_bounds(batch: pa.RecordBatch, parts: int) -> Iterator[Neighbours]:
    centroid_ids, bounds = (
        np.frombuffer(b"".join(batch[name].to_pylist()), dtype).reshape(
            len(batch), parts, -1
        )
        for name, dtype in zip(Neighbours._fields, (np.uint8, np.float32))
    )
    return map(Neighbours, centroid_ids.swapaxes(0, 1), bounds.swapaxes(0, 1))
