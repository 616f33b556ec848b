"""Discover foreign keys by detecting inclusion dependencies between tables.

Each table's first column is treated as its primary key. A column is a candidate if its name matches
the target table or key, or if a sketch of its values is contained in the key and the overlap is
unlikely to be coincidental. Sequential keys fail the latter test, since they contain any column of
small integers. Every candidate is then validated against the full tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StringType

from askloom.operators.analytics import unpivot_as_text
from askloom.sources.bindings import normalize_column_names, row_noun
from askloom.sources.tables import local_table
from askloom.sources.workspace import stage

MIN_INCLUSION = 0.9
SKETCH_SIZE = 256

_MAX_CHANCE = 1e-6
_KEY_SUFFIX_PATTERN = re.compile(r"_?(?:key|id|no|code|ref)$")
_COLUMN_KEYS = ["table", "column"]
_CANDIDATE_SCHEMA = (
    "table string, column string, target string, key string, named boolean"
)


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to ``target.key``."""

    table: str
    column: str
    target: str
    key: str


def discover_foreign_keys(
    tables: Mapping[str, DataFrame], min_inclusion: float = MIN_INCLUSION
) -> DataFrame:
    """Return one row per foreign key candidate, with exact counts and an ``accepted`` flag.

    A candidate is accepted if the target key is unique, so joins cannot fan out, and it is strictly
    the best candidate for its column. Without a name match (``named``), at least ``min_inclusion``
    of its distinct values must also exist in the key. Null and orphaned rows are counted but do not
    by themselves disqualify a candidate.
    """
    spark = next(iter(tables.values())).sparkSession
    pairs = dict(_iter_comparable_pairs(tables))
    name_mismatches = [fk for fk, name_matches in pairs.items() if not name_matches]
    # Use a lower threshold for the sketch so sampling error does not drop real foreign keys.
    sketch_matches = _filter_by_sketch(tables, name_mismatches, min_inclusion - 0.15)
    foreign_keys = [
        fk for fk, name_matches in pairs.items() if name_matches or fk in sketch_matches
    ]
    rows = [fk._asdict() | {"named": pairs[fk]} for fk in foreign_keys]
    candidates = local_table(spark, rows, _CANDIDATE_SCHEMA)

    key_counts = (
        _key_values(tables, foreign_keys).dropna().groupBy("target", "value").count()
    )
    key_counts = key_counts.withColumnRenamed("count", "holders")
    value_counts = (
        _column_values(tables, foreign_keys).groupBy(*_COLUMN_KEYS, "value").count()
    )
    joined = value_counts.join(broadcast(candidates), _COLUMN_KEYS).join(
        key_counts, ["target", "value"], "left"
    )
    inclusion_stats = joined.groupBy(*_COLUMN_KEYS, "target").agg(
        F.sum("count").alias("row_count"),
        expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
        expr(
            "sum(IF(value IS NOT NULL AND holders IS NULL, count, 0)) AS dangling_rows"
        ),
        try_divide(count("holders"), count("value")).alias("inclusion"),
    )
    duplicate_counts = key_counts.groupBy("target").agg(
        expr("count_if(holders > 1) AS repeated_keys")
    )
    stats = candidates.join(inclusion_stats, [*_COLUMN_KEYS, "target"], "left")
    stats = stats.join(duplicate_counts, "target", "left")
    stats = stats.fillna(
        0, ["row_count", "null_rows", "dangling_rows", "repeated_keys"]
    )
    is_valid = expr(
        f"repeated_keys = 0 AND (named OR inclusion >= {min_inclusion}) IS TRUE"
    )
    sort_key = struct(is_valid, "named", "inclusion")
    num_tied_or_better = count("*").over(
        Window.partitionBy(*_COLUMN_KEYS).orderBy(sort_key.desc())
    )
    return stats.withColumn("accepted", is_valid & (num_tied_or_better == 1)).select(
        *ForeignKey._fields,
        *(
            "named",
            "row_count",
            "null_rows",
            "dangling_rows",
            "inclusion",
            "repeated_keys",
        ),
        "accepted",
    )


def collect_accepted_foreign_keys(report: DataFrame) -> list[ForeignKey]:
    """Collect the accepted keys from a ``discover_foreign_keys`` report, at most one per column."""
    return sorted(
        ForeignKey(*row)
        for row in report.filter("accepted").select(*ForeignKey._fields).collect()
    )


def _iter_comparable_pairs(
    tables: Mapping[str, DataFrame],
) -> Iterator[tuple[ForeignKey, bool]]:
    """Yield each type-compatible column/key pair across tables and whether the names match."""
    for table, source_df in tables.items():
        for target, target_df in tables.items():
            key = target_df.schema[0]
            for index, column in enumerate(source_df.schema if table != target else ()):
                types = column.dataType, key.dataType
                if any(
                    all(isinstance(t, k) for t in types)
                    for k in (IntegralType, StringType)
                ):
                    normalized = normalize_column_names(source_df.columns)[column.name]
                    matches_key_name = (
                        index > 0
                        and normalized
                        == normalize_column_names(target_df.columns)[key.name]
                    )
                    name_matches = _column_name_matches(
                        normalized, row_noun(target), matches_key_name
                    )
                    yield ForeignKey(table, column.name, target, key.name), name_matches


def _column_name_matches(column: str, entity: str, matches_key_name: bool) -> bool:
    """Return whether a column name refers to the target entity or its key.

    For example, ``ward``, ``home_ward_id`` and ``wardkey`` match ward; ``custkey`` matches customer.
    """
    stem = _KEY_SUFFIX_PATTERN.sub("", column)
    is_abbreviation = stem != column and len(stem) >= 3 and entity.startswith(stem)
    ends_with_entity = any(f"_{name}".endswith(f"_{entity}") for name in (column, stem))
    return (
        is_abbreviation
        or ends_with_entity
        or matches_key_name
        and stem not in ("", "name")
    )


def _filter_by_sketch(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    min_inclusion: float,
) -> set[ForeignKey]:
    """Keep candidates whose sketch meets ``min_inclusion`` with statistically significant overlap.

    The sketch keeps the minimum hash per bucket, giving a uniform sample of distinct values.
    """
    if not foreign_keys:
        return set()
    numeric_value = col("value").try_cast("bigint")
    span = F.max(numeric_value).cast("double") - F.min(numeric_value) + 1
    density = least(zeroifnull(count(numeric_value) / span), lit(1.0))
    densities = dict(
        _key_values(tables, foreign_keys).groupBy("target").agg(density).collect()
    )
    foreign_keys = [
        fk
        for fk in foreign_keys
        if densities.get(fk.target, 1) ** SKETCH_SIZE <= _MAX_CHANCE
    ]
    if not foreign_keys:
        return set()
    hashed = (
        _column_values(tables, foreign_keys)
        .dropna()
        .withColumn("hash", xxhash64("value"))
    )
    buckets = hashed.groupBy(
        *_COLUMN_KEYS, pmod("hash", lit(SKETCH_SIZE)).alias("bucket")
    )
    samples = buckets.agg(F.min("hash").alias("hash"))
    sample_size = count("*").over(Window.partitionBy(*_COLUMN_KEYS))
    sketches = stage(samples.withColumn("sampled", sample_size), "sketches")
    keys = _key_values(tables, foreign_keys).withColumn("hash", xxhash64("value"))
    matches = keys.join(broadcast(sketches), "hash").groupBy(
        *_COLUMN_KEYS, "target", "sampled"
    )
    significant_pairs = {
        (table, column, target)
        for table, column, target, size, match_count in matches.agg(
            count_distinct("hash")
        ).collect()
        if match_count >= min_inclusion * size
        and densities[target] ** match_count <= _MAX_CHANCE
    }
    return {fk for fk in foreign_keys if fk[:3] in significant_pairs}


def _column_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    return _cells(tables, {(fk.table, fk.column) for fk in foreign_keys})


def _key_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    unpivoted = _cells(tables, {(fk.target, fk.key) for fk in foreign_keys})
    return unpivoted.selectExpr("table AS target", "value")


def _cells(tables: Mapping[str, DataFrame], columns: set[tuple[str, str]]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    unpivoted_dfs = [
        unpivot_as_text(df, names).withColumn("table", lit(table))
        for table, df in tables.items()
        if (
            names := sorted(
                column for source_table, column in columns if source_table == table
            )
        )
    ]
    empty_df = local_table(spark, [], "table string, column string, value string")
    return reduce(DataFrame.unionByName, unpivoted_dfs, empty_df)
