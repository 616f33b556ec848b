"""Counts, rankings, drill-downs and numeric profiles for arbitrary tables.

Null keys form their own group. Rankings break ties by ascending key, with nulls last, so results
are deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from askloom.functions.columns import ColumnOrName, as_column, explode_with_position
from askloom.functions.numbers import round_measure, safe_mean, safe_number
from askloom.functions.text import get_label_part
from askloom.operators.joins import lookup
from askloom.sources.bindings import quoted, wire_type


def project_columns(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select columns or expressions with the given aliases."""
    return df.select(*(as_column(value).alias(name) for name, value in columns.items()))


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot ``columns`` into (``column``, ``value``) rows, casting the values to strings."""
    structs = (
        struct(
            lit(name).alias("column"), col(quoted(name)).cast("string").alias("value")
        )
        for name in columns
    )
    return df.select(*id_cols, inline(array(*structs)))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where ``column`` equals ``value``."""
    return df.filter(col(column) == lit(value))


def filter_in(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Return rows where ``column`` is in ``values``."""
    return df.filter(col(column).isin(list(values)))


def is_named(column: str, placeholders: Sequence[str]) -> Column:
    """Return a predicate that is true when ``column`` is neither null nor a placeholder."""
    return col(column).isNotNull() & ~col(column).isin(list(placeholders))


def exclude_placeholders(
    df: DataFrame, column: str, placeholders: Sequence[str]
) -> DataFrame:
    """Drop rows where ``column`` is null or a placeholder."""
    return df.filter(is_named(column, placeholders))


def split_label(
    df: DataFrame, column: str, into: Sequence[str], sep: str = "::"
) -> DataFrame:
    """Split a delimited label and add its leading parts as the columns named in ``into``."""
    parts = {
        name: get_label_part(column, position, sep)
        for position, name in enumerate(into, 1)
    }
    return df.withColumns(parts)


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "row_count") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(alias))


def row_count(df: DataFrame) -> DataFrame:
    """Return the total row count as a single-row DataFrame."""
    return count_by(df, [])


def conditional_count(
    df: DataFrame, keys: Sequence[str], predicate: Column, alias: str = "matching_count"
) -> DataFrame:
    """Return ``row_count`` and the number of rows matching ``predicate`` for each group."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), count_if(predicate).alias(alias)
    )


def numeric_profile_by(
    df: DataFrame, keys: Sequence[str], column: str, digits: int | None = 2
) -> DataFrame:
    """Return the ``mean`` and the row, valid and null counts of numeric strings per group."""
    parsed = df.withColumn("_number", safe_number(column))
    return parsed.groupBy(*keys).agg(
        round_measure(safe_mean("_number"), digits).alias("mean"),
        count("*").alias("row_count"),
        count("_number").alias("valid_count"),
        count_if(isnull(column)).alias("null_count"),
    )


def numeric_profile(df: DataFrame, column: str, digits: int | None = 2) -> DataFrame:
    """Return a single-row numeric profile of the whole table, even if the table is empty."""
    return numeric_profile_by(df, [], column, digits)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, and total and non-null counts."""
    column_stats = [
        struct(
            lit(position).cast("bigint").alias("col_no"),
            lit(field.name).alias("column_name"),
            lit(wire_type(field.dataType)).alias("column_type"),
            count("*").alias("row_count"),
            count(quoted(field.name)).alias("filled_count"),
        )
        for position, field in enumerate(df.schema)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def top_k(counts: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, with a 1-based rank in ``place``.

    Each task computes a local top ``k``, so only those rows are merged and ranked.
    """
    top_rows = counts.orderBy(*_ranking_order(key, measure)).limit(k)
    sort_key = struct(isnull(measure), -col(measure), isnull(key), key)
    entry = struct(sort_key, struct(*counts.columns).alias("row"))
    sorted_entries = top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
    ranked = explode_with_position(sorted_entries, "entries.row", "position", "row")
    return ranked.selectExpr("position + 1 AS place", "row.*")


def top_k_by_count(
    df: DataFrame, key: str, k: int = 10, alias: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent values of a column, with their ranks and counts."""
    return top_k(count_by(df, [key], alias), key, alias, k)


def top_per_group(
    counts: DataFrame, group_keys: Sequence[str], key: str, measure: str, k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, with a 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so groups can be arbitrarily large.
    """
    window = Window.partitionBy(*group_keys).orderBy(*_ranking_order(key, measure))
    top_rows = counts.withColumn("place", row_number().over(window)).filter(
        col("place") <= k
    )
    return top_rows.withColumn("place", col("place").cast("bigint"))


def with_group_share(
    counts: DataFrame,
    group_keys: Sequence[str],
    measure: str,
    total_col: str = "group_total",
    max_groups: int | None = None,
) -> DataFrame:
    """Add the group total of ``measure`` and each row's ``share_pct``, rounded to one decimal."""
    totals = counts.groupBy(*group_keys).agg(F.sum(measure).alias(total_col))
    share = F.round(try_divide(col(measure) * 100, total_col), 1)
    joined = lookup(
        counts, totals, group_keys, "inner", null_safe=True, most_rows=max_groups
    )
    return joined.withColumn("share_pct", share)


def drill_down(
    df: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    most_keys: int | None = None,
) -> DataFrame:
    """Narrow a table to the keys of an earlier answer. A null key in the answer matches null."""
    return lookup(
        df,
        previous.select(*keys),
        keys,
        "left_semi",
        null_safe=True,
        most_rows=most_keys,
    )


def drill_down_chain(
    df: DataFrame,
    levels: Sequence[str],
    measure: str,
    k: int = 1,
    placeholders: Sequence[str] = (),
    digits: int | None = 2,
) -> DataFrame:
    """Drill down into the ``k`` most frequent values at each level and profile the matching rows.

    Nulls are excluded at every level, and placeholders at the first. The result contains the level
    columns, a ``<level>_rows`` count for all but the last level, and the numeric profile of
    ``measure``. Each level scans only the columns it needs, filtered to the top groups so far.
    """
    projected = df.select(*dict.fromkeys([*levels, measure]))
    filtered = exclude_placeholders(projected, levels[0], placeholders)
    top_groups, count_cols = None, []
    for depth, level in enumerate(levels):
        parent_keys = list(levels[:depth])
        level_df = (
            lookup(filtered, top_groups, parent_keys, "inner", most_rows=k**depth)
            if parent_keys
            else filtered
        )
        level_df = level_df.filter(col(level).isNotNull())
        keys = [*parent_keys, *count_cols, level]
        if depth == len(levels) - 1:
            count_col = "row_count"
            groups = numeric_profile_by(level_df, keys, measure, digits)
        else:
            count_col = f"{level}_rows"
            groups = count_by(level_df, keys, count_col)
        if parent_keys:
            top_groups = top_per_group(groups, parent_keys, level, count_col, k).drop(
                "place"
            )
        else:
            top_groups = top_k(groups, level, count_col, k).drop("place")
        count_cols.append(count_col)
    return top_groups


def _ranking_order(key: str, measure: str) -> list[Column]:
    return [desc(measure), asc_nulls_last(key)]
