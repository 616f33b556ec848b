"""Compute the aggregates required by a set of plans with a shared scan of each fact table."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from askloom.asking import tree
from askloom.asking.probes import BLOCK_BITS, TOP_LEVEL, Grain
from askloom.functions.moments import pooled_deviations, sum_squared_deviations
from askloom.functions.numbers import COUNT_UPPER_BOUND
from askloom.operators.joins import lookup
from askloom.operators.sql_checks import bound_tables
from askloom.sources.bindings import Bindings
from askloom.sources.tables import local_table
from askloom.sources.workspace import stage

# Grains beyond this limit go into another scan, to keep the generated code small.
GRAINS_PER_SCAN = 256

# With at least this many grains, an extra pass to check whether rows can be pre-aggregated pays off.
MANY_GRAINS = 16

# Functions that merge partial aggregates into a coarser group. ``scaled`` is a sum scaled down to
# avoid overflow.
FOLDS = {
    **dict.fromkeys(["rows", "numbers", "sum", "scaled"], F.sum),
    "min": F.min,
    "max": F.max,
    "deviations": partial(pooled_deviations, "numbers", "sum"),
}

_KEYS = ["grain", "handle", "cells"]
_TOTALS = """grain bigint, handle array<string>, cells array<string>,
    rows bigint, numbers bigint, sum double, scaled double, min double, max double,
    deviations double"""


def roll_up(plans: DataFrame, tables: Bindings) -> DataFrame:
    """Compute the ``FOLDS`` aggregates grouped by ``grain``, ``handle`` and ``cells``.

    Only the grains are collected to the driver, one per question template. If all plans for a grain
    share the same conditions, those filter its rows. If every grain has such a filter, the filters
    are pushed down to the scan. Range grains include only the blocks that the plans request.
    """
    spark = plans.sparkSession
    shared_filter = expr(
        "IF(min(scan_filter) = max(scan_filter), min(scan_filter), 'TRUE')"
    )
    filters_df = (
        plans.select("scan_filter", inline("figures"))
        .groupBy("grain")
        .agg(shared_filter)
    )
    filters = {
        Grain.parse(serialized): condition
        for serialized, condition in sorted(filters_df.collect())
    }
    grains_by_source = defaultdict(list)
    for grain in filters:
        grains_by_source[grain.source].append(grain)
    with bound_tables(spark, tables):
        scans = [
            _scan_and_aggregate(spark, {grain: filters[grain] for grain in batch})
            for grains in grains_by_source.values()
            for batch in itertools.batched(grains, GRAINS_PER_SCAN)
        ]
    totals = stage(
        reduce(DataFrame.union, scans, local_table(spark, [], _TOTALS)), "totals"
    )
    if range_grain_ids := [_grain_id(grain) for grain in filters if grain.in_blocks]:
        is_range = col("grain").isin(range_grain_ids)
        blocks_df = _aggregate_by_block(
            totals.filter(is_range), _get_requested_lookup_keys(plans).filter(is_range)
        )
        totals = stage(totals.filter(~is_range).union(blocks_df), "block_totals")
    return totals


def _grain_id(grain: Grain) -> Column:
    return xxhash64(lit(grain.written()))


def _scan_and_aggregate(spark: SparkSession, filters: Mapping[Grain, str]) -> DataFrame:
    """Fan out each row to the grains whose filters it matches, with map-side partial aggregation.

    With many grains, rows that share all grouping keys and filter results are pre-aggregated first,
    provided that this at least halves the row count.
    """
    fields = {field for grain in filters for field in grain.fields}
    source_df = _with_fields(
        spark, next(iter(filters)).source, sorted(fields, key=lambda f: f.sql)
    )
    exprs = (
        sql
        for g, condition in filters.items()
        for sql in (*g.handle, *g.cells, g.number, condition)
    )
    aliases = {sql: f"_e{index}" for index, sql in enumerate(dict.fromkeys(exprs))}
    filtered_df = source_df.filter(
        " OR ".join(f"({condition})" for condition in dict.fromkeys(filters.values()))
    )
    projected_df = filtered_df.selectExpr(
        *(f"{sql} AS {name}" for sql, name in aliases.items())
    )

    keys = sorted(
        {aliases[sql] for g in filters for sql in (*g.handle, *g.cells, filters[g])}
    )
    measures = {
        f"{aliases[g.number]}_number": col(aliases[g.number]).cast("double")
        for g in filters
    }
    if len(filters) >= MANY_GRAINS and _is_mostly_duplicates(projected_df, keys):
        partial_aggs = (
            struct(*_build_aggregates(measure)).alias(name)
            for name, measure in measures.items()
        )
        projected_df = projected_df.groupBy(*keys).agg(*partial_aggs)
        agg_input = "number.*"
        aggregates = [merge(name) for name, merge in FOLDS.items()]
    else:
        projected_df = projected_df.withColumns(measures)
        agg_input = "number"
        aggregates = _build_aggregates(col("number"))

    def build_grain_struct(grain: Grain) -> Column:
        key_sql, group_sql = (
            ", ".join(map(aliases.get, part)) for part in (grain.handle, grain.cells)
        )
        return struct(
            col(aliases[filters[grain]]).alias("wanted"),
            _grain_id(grain).alias("grain"),
            expr(f"CAST(array({key_sql}) AS array<string>) AS handle"),
            expr(f"CAST(array({group_sql}) AS array<string>) AS cells"),
            col(f"{aliases[grain.number]}_number").alias("number"),
        )

    exploded_df = projected_df.select(
        inline(array(*map(build_grain_struct, filters)))
    ).filter("wanted")
    return exploded_df.select(*_KEYS, agg_input).groupBy(*_KEYS).agg(*aggregates)


def _build_aggregates(measure: Column) -> list[Column]:
    """Build an aggregate expression for each column named in ``FOLDS``."""
    return [
        count("*").alias("rows"),
        count(measure).alias("numbers"),
        F.sum(measure).alias("sum"),
        F.sum(measure / COUNT_UPPER_BOUND).alias("scaled"),
        F.min(measure).alias("min"),
        F.max(measure).alias("max"),
        sum_squared_deviations(measure).alias("deviations"),
    ]


def _is_mostly_duplicates(rows: DataFrame, keys: Sequence[str]) -> bool:
    # xxhash64 skips nulls, so also hash a null indicator for each key.
    key_hash = xxhash64(*keys, *map(isnull, keys))
    return rows.agg(approx_count_distinct(key_hash) * 2 < count("*")).first()[0]


def _with_fields(
    spark: SparkSession, root: tree.Source, fields: Sequence[tree.Field]
) -> DataFrame:
    """Read the fact table and join the columns needed to evaluate each field's SQL."""
    joined_sources = list(
        dict.fromkeys(source for field in fields for source in field.source.lineage[1:])
    )
    join_keys = (
        key
        for source in joined_sources
        for key in (source.via, tree.Field(source, source.key))
    )
    columns = dict.fromkeys(
        (field.source, field.column) for field in (*fields, *join_keys)
    )
    aliases = {column: f"_c{index}" for index, column in enumerate(columns)}

    def read_with_joins(source: tree.Source) -> DataFrame:
        """Join lookup tables bottom-up to minimize shuffles of the largest table."""
        projection = (
            col(tree.identifier(c)).alias(n)
            for (s, c), n in aliases.items()
            if s == source
        )
        df = spark.sql(f"SELECT * FROM {source.relation}").select(*projection)
        for child in joined_sources:
            if child.via.source == source:
                left_df = df.withColumn("_link", col(aliases[source, child.via.column]))
                right_df = read_with_joins(child).withColumn(
                    "_link", col(aliases[child, child.key])
                )
                df = lookup(left_df, right_df, ["_link"]).drop("_link")
        return df

    columns_by_alias = defaultdict(list)
    for (source, column), name in aliases.items():
        columns_by_alias[source.alias].append(col(name).alias(column))
    unqualified_columns = columns_by_alias.pop("", [])
    source_structs = (
        struct(*columns).alias(alias) for alias, columns in columns_by_alias.items()
    )
    return read_with_joins(root).select(*unqualified_columns, *source_structs)


def _get_requested_lookup_keys(plans: DataFrame) -> DataFrame:
    grains_df = plans.selectExpr(
        "handles", "explode(array_distinct(figures.grain)) AS grain"
    )
    return grains_df.selectExpr(
        "xxhash64(grain) AS grain", "explode(handles) AS handle"
    ).distinct()


def _aggregate_by_block(totals: DataFrame, asked: DataFrame) -> DataFrame:
    """Roll up per-bucket aggregates into the blocks in ``asked``. Any range needs only a few blocks.

    A bucket belongs to one block per level, but to at most one block of a given range. Blocks are
    filtered before the join fans out the aggregates, since percentiles have one aggregate row per
    distinct value.
    """
    totals = totals.withColumnRenamed("handle", "place")
    buckets_df = totals.select("grain", "place").distinct()
    levels_df = buckets_df.withColumn(
        "level", explode(sequence(lit(0), lit(TOP_LEVEL)))
    )
    block_sql = f"string(shiftright(bigint(place[0]), {BLOCK_BITS} * level))"
    candidates_df = levels_df.selectExpr(
        "grain", "place", f"array(string(level), {block_sql}) AS handle"
    )
    matched_df = lookup(
        candidates_df, asked, ["grain", "handle"], "left_semi", broadcast=False
    )
    blocks_df = lookup(
        totals, stage(matched_df, "blocks_of_places"), ["grain", "place"], "inner"
    )
    return blocks_df.groupBy(*_KEYS).agg(
        *(merge(name).alias(name) for name, merge in FOLDS.items())
    )
