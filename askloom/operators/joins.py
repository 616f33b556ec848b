"""Skew-resistant equi-joins using key salting.

Spark's AQE skew join optimization applies only when both sides come directly from a shuffle, which
is not the case after an aggregation or deduplication. These joins detect hot keys and salt them
into slices that join independently. The result is always identical to the unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from askloom.sizing import (
    broadcast_threshold,
    estimated_bytes,
    source_bytes,
    source_sizes,
)
from askloom.sources.workspace import stage, stage_and_measure

ROWS_PER_SLICE = 10_000
ROWS_PER_TILE_SIDE = 1_000

# Cap the hot key list because it is broadcast (16 bytes per key). Any key beyond the cap accounts
# for less than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 65_536
MAX_BROADCAST_LEADERS = 10_000
MAX_BROADCAST_ROWS = 1_000_000

_SAMPLES_PER_SLICE = 100


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    counts: str | None = None,
    most_rows: int | None = None,
    broadcast: bool = True,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join a fact table to a dimension table with one or a few rows per key.

    ``how`` is left, inner, left_semi or left_anti. With ``null_safe``, null keys match each other.
    The dimension is broadcast if it fits the session's threshold. Otherwise, hot keys are salted
    and their dimension rows are replicated for each salt value. If the dimension has one row per
    key and a column of fact row counts, pass that column as ``counts`` to scan the facts only once.
    ``most_rows`` is a known upper bound on the dimension's row count, such as the k of a top-k;
    a small bound also enables broadcasting. Set ``broadcast=False`` to always shuffle both sides.
    Use this for exploded rows, whose size Spark underestimates from the pre-explode row count.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops facts; it cannot be a {how!r} join")
    if _has_small_inputs(facts, dimension):
        return _join(
            facts, _apply_join_hint(dimension, broadcast), keys, how, null_safe
        )
    known_small = most_rows is not None and most_rows <= MAX_BROADCAST_LEADERS
    if broadcast and (
        known_small or estimated_bytes(dimension) <= broadcast_threshold(facts)
    ):
        # Force the broadcast: in a larger plan Spark's estimate may differ, causing a skewed shuffle.
        return _join(facts, F.broadcast(dimension), keys, how, null_safe)
    if counts:
        key_counts = dimension.select(
            _key_hash(facts, keys), col(counts).alias("count")
        )
        hot_keys = _select_hottest_keys(key_counts, rows_per_slice)
    else:
        facts, hot_keys = _detect_hot_keys(facts, keys, rows_per_slice)
    facts, dimension = _slice(facts, dimension, keys, hot_keys, "_slice")
    dimension = _apply_join_hint(dimension, broadcast)
    return _join(facts, dimension, [*keys, "_slice"], how, null_safe).drop("_slice")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_side: int = ROWS_PER_TILE_SIDE,
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Inner join with two-dimensional salting to handle skew on either side.

    See ``lookup`` for the ``broadcast`` option.
    """
    if _has_small_inputs(left, right):
        return left.join(_apply_join_hint(right, broadcast), list(keys))
    left, left_hot_keys = _detect_hot_keys(left, keys, rows_per_side)
    right, right_hot_keys = _detect_hot_keys(right, keys, rows_per_side)
    left, right = _slice(left, right, keys, left_hot_keys, "_row")
    right, left = _slice(right, left, keys, right_hot_keys, "_column")
    return left.join(
        _apply_join_hint(right, broadcast), [*keys, "_row", "_column"]
    ).drop("_row", "_column")


def join_narrow_table(
    rows: DataFrame, narrow_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join wide rows to a narrow numeric table, avoiding a shuffle when possible.

    The narrow table is staged and counted. It is broadcast if it has at most ``MAX_BROADCAST_ROWS``
    rows; otherwise both sides are shuffled.
    """
    narrow_df, row_count = stage_and_measure(narrow_df, "few", count("*"))
    return rows.join(
        F.broadcast(narrow_df) if row_count <= MAX_BROADCAST_ROWS else narrow_df,
        key,
        how,
    )


def deduplicate_log(log: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a wide log table by key, assuming rows with the same key are identical.

    If at most ``MAX_BROADCAST_ROWS`` keys have duplicates, only their rows are shuffled.
    """
    if _has_small_inputs(log):
        return log.dropDuplicates(list(keys))
    counts = log.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    duplicate_keys, key_count = stage_and_measure(
        counts.filter("count > 1"), "repeated", count("*")
    )
    if key_count > MAX_BROADCAST_ROWS:
        return log.dropDuplicates(list(keys))
    unique_rows, duplicate_rows = (
        log.join(F.broadcast(duplicate_keys), xxhash64(*keys) == col("_key_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(list(keys)))


def _apply_join_hint(df: DataFrame, broadcast: bool) -> DataFrame:
    """Hint a sort-merge join unless ``broadcast`` is set. One hint covers both sides."""
    return df if broadcast else df.hint("merge")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Return the DataFrame to join and its hot key hashes with their slice counts.

    An input built from joins is staged, otherwise each join in a chain would double the work.
    Its key counts are then estimated from a deterministic sample based on file position.
    """
    sample, step = df, 1
    if len(source_sizes(df)) > 1:
        df = stage(df, "join_side")
        step = max(rows_per_slice // _SAMPLES_PER_SLICE, 1)
        sample = df.filter(
            f"xxhash64(_metadata.file_name, _metadata.row_index) % {step} = 0"
        )
    counts = sample.groupBy(_key_hash(df, keys)).agg((count("*") * step).alias("count"))
    return df, _select_hottest_keys(counts, rows_per_slice)


def _select_hottest_keys(counts: DataFrame, rows_per_slice: int) -> DataFrame:
    hot_keys = counts.filter(f"count > {rows_per_slice}").orderBy(
        desc("count"), "_key_hash"
    )
    return hot_keys.limit(MAX_HOT_KEYS).selectExpr(
        "_key_hash", f"least(ceil(count / {rows_per_slice}), {MAX_SLICES}) AS _slices"
    )


def _key_hash(counted: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys using ``counted``'s types, since numeric width affects the hash."""
    types = dict(counted.dtypes)
    return xxhash64(*(col(key).try_cast(types[key]) for key in keys)).alias("_key_hash")


def _slice(
    spread: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``spread`` and replicate the other side across its key's salt values."""
    key_hash = _key_hash(spread, keys)
    num_slices = coalesce("_slices", lit(1))
    # The partition ID helps distribute identical rows and is stable across task retries.
    atomic_columns = [
        f.name for f in spread.schema if isinstance(f.dataType, AtomicType)
    ]
    row_hash = xxhash64(spark_partition_id(), *atomic_columns)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == col("_key_hash"), "left")
        return joined.withColumn(name, salt).drop("_key_hash", "_slices")

    return (
        add_salt(spread, pmod(row_hash, num_slices)),
        add_salt(replicated, explode(sequence(lit(0), num_slices - 1))),
    )


def _has_small_inputs(*dfs: DataFrame) -> bool:
    """Return whether all join sources are small enough that skew cannot overload a task."""
    return max(map(source_bytes, dfs)) <= broadcast_threshold(dfs[0])
