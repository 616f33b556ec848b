"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    split,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def item_count(array_col: ColumnOrName) -> Column:
    """Return the array size as a bigint, treating a null array as empty."""
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def explode_with_position(
    df: DataFrame, array_col: ColumnOrName, position_col: str, item_col: str
) -> DataFrame:
    """Explode an array into one row per element, with its zero-based position as a bigint."""
    exploded_df = df.select("*", posexplode(array_col).alias(position_col, item_col))
    return exploded_df.withColumn(
        position_col, F.expr(f"CAST({position_col} AS bigint)")
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated once per row.

    Spark inlines a projected expression into every filter that references it. Generators act as an
    optimization barrier, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def let(expr: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``body``, which can reuse it, including in lambdas."""
    return get(transform(array(expr), lambda x: body(x)), 0)


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` from a non-empty iterable.

    Passing a list to ``lit`` would create one expression per element.
    """
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def exclude_from_codegen(expr: Column) -> Column:
    """Wrap ``expr`` in an identity lambda to exclude its projection from whole-stage codegen.

    A stage compiles to a single Java method, and the JVM does not JIT-compile methods larger than
    8,000 bytes. A projection containing a lambda is compiled separately into small methods, which
    makes very wide projections about twice as fast.
    """
    return get(transform(array(expr), lambda x: x), 0)
