"""Pair each document with the next one by id, using a single shuffle of bounded-size groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from askloom.functions.columns import bigint_array_literal
from askloom.llm.tables import deduplicate_by_id
from askloom.sizing import spread

ROWS_PER_BLOCK = 256

# Block boundary ids are embedded in the query plan, so cap them at 8 MB.
MAX_BLOCKS = 2**20


def with_next_text(docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Return ``doc_id``, ``text`` and the next id's text as ``next``, wrapping from last to first.

    Rows are range-partitioned into blocks using hash-sampled boundary ids, which works for any id
    distribution. Each boundary row is also copied to the end of the previous block, so a per-block
    window sees every successor. Null text is treated as empty. Rows with a null id are dropped, and
    ids are deduplicated.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), text))
    boundary_ids = _sample_block_boundaries(texts.select("doc_id"), rows_per_block)
    boundary_array = bigint_array_literal(boundary_ids)
    with_block = texts.withColumn(
        "block", _binary_search_floor(boundary_array, len(boundary_ids), col("doc_id"))
    )
    is_boundary = get(boundary_array, "block") == col("doc_id")
    replicated = with_block.withColumn(
        "guest", explode(sequence(lit(0), is_boundary.cast("int")))
    )
    reassigned = replicated.withColumn(
        "block", pmod(expr("block - guest"), lit(len(boundary_ids)))
    )
    next_text = lead("text").over(
        Window.partitionBy("block").orderBy("guest", "doc_id")
    )
    paired = spread(reassigned, "block").withColumn("next", next_text)
    return paired.filter("guest = 0").select("doc_id", "text", "next")


def _sample_block_boundaries(ids: DataFrame, rows_per_block: int) -> list[int]:
    """Return the minimum id plus a sample of ids, sorted. The sample does not affect the pairing."""
    count, min_id = ids.agg(F.count("*"), F.min("doc_id")).first()
    sample_modulus = max(rows_per_block, 2 * count // MAX_BLOCKS)
    sampled = (
        ids.filter(xxhash64("doc_id") % sample_modulus == 0)
        .limit(MAX_BLOCKS - 1)
        .toArrow()
    )
    return sorted({min_id or 0, *sampled["doc_id"].to_pylist()})


def _binary_search_floor(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search for the index of the last element less than or equal to ``value``."""
    strides = lit([2**bit for bit in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
