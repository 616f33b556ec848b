"""Running aggregates over ordered groups of any size.

A window partitioned by conversation sorts the longest conversation in a single task. ``running``
uses a hierarchical prefix scan instead: it splits each group into blocks by the high bits of the
order column, aggregates each block to one row, scans those summaries recursively, and prepends a
carry-in row to each block with the aggregate of all preceding blocks. Three levels cover all 64
bits of the order column, so a window partition holds at most 2^14 input rows or 2^26 block
summaries, however dense or sparse the order values are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    unix_micros,
    when,
)

from askloom.functions.columns import ColumnOrName, as_column
from askloom.operators.joins import lookup
from askloom.sizing import source_bytes
from askloom.sources.workspace import stage

_BLOCK_BITS = (14, 24)

# Inputs up to this size have too few blocks to need the third scan level.
_FEW_BLOCKS_BYTES = 256 * 2**20


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    lowest: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
    ties: Sequence[str] = (),
    include_current: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``.

    ``order_by`` must be a non-null integer column that is unique within a group, except for a few
    rows ordered by the tie-breaker columns in ``ties``. Each entry in ``totals`` adds a cumulative
    bigint sum that starts at 0 and counts true as 1. Entries in ``latest``, ``lowest`` and
    ``highest`` add the running last, minimum and maximum non-null value. The result also includes
    each row's ``block``; grouping by the keys and block needs no additional shuffle.
    """
    totals = {name: value.cast("bigint") for name, value in (totals or {}).items()}
    columns_by_func = {
        "sum": totals,
        "last": latest or {},
        "min": lowest or {},
        "max": highest or {},
    }
    agg_funcs = {
        name: func for func, columns in columns_by_func.items() for name in columns
    }
    position = col(order_by).cast("bigint")
    position = bitwise_not(position) if descending else position
    rows = df.withColumns(
        {"_position": position}
        | {n: columns_by_func[f][n] for n, f in agg_funcs.items()}
    )
    block_bits = (
        _BLOCK_BITS if source_bytes(df) > _FEW_BLOCKS_BYTES else _BLOCK_BITS[:1]
    )
    scanned = _prefix_scan(rows, keys, agg_funcs, block_bits, include_current, ties)
    zero_filled_totals = {name: expr(f"coalesce({name}, 0)") for name in totals}
    return scanned.withColumns(zero_filled_totals).drop("_position")


def with_sort_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort and stage the rows with a monotonically increasing bigint index for use in ``running``.

    The sort is range-partitioned, so no group has to be processed by a single task.
    """
    return stage(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id()), "sorted"
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``value`` from the latest version with matching keys at or before each fact's ``ts``.

    If several versions share a timestamp, the highest value is used. Both sides are unioned and
    forward-filled, which avoids a many-to-many join between facts and versions.
    """
    join_keys = [*keys, "ts"]
    timeline = facts.select(*join_keys).unionByName(
        versions.select(*join_keys, value), allowMissingColumns=True
    )
    deduplicated = timeline.groupBy(*join_keys).agg(
        unix_micros("ts").alias("_micros"), F.max(value).alias(value)
    )
    forward_filled = running(deduplicated, keys, "_micros", latest={value: col(value)})
    return lookup(facts, forward_filled.select(*join_keys, value), join_keys)


def get_block_id(order_col: ColumnOrName) -> Column:
    """Return the block ID for an order value. Each block spans 2^14 consecutive values."""
    return shiftright(order_col, _BLOCK_BITS[0])


def concat_in_order(
    text: ColumnOrName, order_by: Sequence[str], separator: str
) -> Column:
    """Build an aggregate that concatenates non-null strings in order, or is null if there are none.

    Apply it per block first and then across the partial results, so that no task holds more than
    one block of rows or the final string.
    """
    text = as_column(text)
    parts = collect_list(when(text.isNotNull(), struct(*order_by, text.alias("text"))))
    return when(count(text) > 0, array_join(sort_array(parts)["text"], separator))


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    block_bits: Sequence[int],
    include_current: bool,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its running aggregate."""
    partition_cols = list(keys)
    order_by = ", ".join(["_position", *ties])
    if block_bits:
        rows = rows.withColumn("block", shiftright("_position", block_bits[0]))
        summaries = _summarize_blocks(
            rows, keys, agg_funcs, f"struct({order_by})" if ties else order_by
        )
        prefixes = _prefix_scan(
            summaries, keys, agg_funcs, block_bits[1:], include_current=False
        )
        # Carry-in rows have a null position, so they sort first within their block.
        non_null_prefixes = prefixes.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in agg_funcs)
        )
        carry_in_rows = non_null_prefixes.selectExpr(
            *keys, "_position AS block", *agg_funcs
        )
        rows = rows.unionByName(carry_in_rows, allowMissingColumns=True)
        partition_cols.append("block")
    frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
    window_spec = f"""PARTITION BY {", ".join(partition_cols)} ORDER BY {order_by}
        ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"""
    window_exprs = {
        name: expr(
            f"{func}({name}) {'IGNORE NULLS' if func == 'last' else ''} OVER ({window_spec})"
        )
        for name, func in agg_funcs.items()
    }
    return rows.withColumns(window_exprs).filter("_position IS NOT NULL")


def _summarize_blocks(
    rows: DataFrame, keys: Sequence[str], agg_funcs: Mapping[str, str], order_by: str
) -> DataFrame:
    """Aggregate each block to one row, using the block ID as its position."""

    def build_aggregate(name: str, func: str) -> Column:
        last_value_sql = f"max_by({name}, IF({name} IS NULL, NULL, {order_by}))"
        return expr(last_value_sql if func == "last" else f"{func}({name})").alias(name)

    summaries = rows.groupBy(*keys, "block").agg(
        *map(build_aggregate, agg_funcs, agg_funcs.values())
    )
    return summaries.withColumnRenamed("block", "_position")
