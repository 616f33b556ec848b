"""Exact similarity join on edit distance.

After d edits, at least one of any d + 1 disjoint q-grams is intact, so each text probes the pool
with only its d + 1 rarest. This fails for very short texts and for large sets of templated texts,
where even the rarest q-grams are common. Those are joined on variants with up to d deletions
instead, which only close texts share. The cheaper blocking strategy is chosen per length from
exact counts, avoiding an all-pairs comparison.

Only hot key lists are broadcast: a few megabytes of compressed text expand to millions of q-grams,
which Spark's size estimates do not reflect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    every,
    explode,
    explode_outer,
    expr,
    isnotnull,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from askloom.operators.joins import lookup, tiled_join
from askloom.sources.workspace import stage

GRAM_LENGTH = 4

# Blocking key: scope and text length. Texts probe every block within max_distance of their length.
_CELL = ["_scope", "size"]

_lookup = partial(lookup, broadcast=False)


def edit_distance_join(
    texts: DataFrame, pool: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Join each ``text`` to every pool ``candidate`` with equal keys within ``max_distance`` edits.

    ``distance`` is the Levenshtein distance in code points. Texts and candidates must be non-null
    and distinct within their keys. Other columns are passed through.
    """
    texts = stage(_with_id(texts, keys, "text", "_id"), "texts")
    pool = stage(_with_id(pool, keys, "candidate", "_other"), "pool")
    pairs = candidate_pairs(
        texts.select("_scope", "_id", "text"),
        pool.selectExpr("_scope", "_other AS _id", "candidate AS text"),
        max_distance,
    )
    joined = _lookup(
        _lookup(pairs, texts, ["_id"]), pool, [*keys, "_scope", "_other"], "inner"
    )
    with_distance = joined.withColumn(
        "distance", levenshtein("text", "candidate", max_distance)
    )
    return with_distance.filter("distance >= 0").drop("_scope", "_id", "_other")


def candidate_pairs(texts: DataFrame, pool: DataFrame, max_distance: int) -> DataFrame:
    """Pair each text (``_id``) with pool texts (``_other``) that may be within ``max_distance``."""
    pool = pool.withColumn("size", length("text"))
    sizes = sequence(length("text") - max_distance, length("text") + max_distance)
    block_counts = pool.groupBy(*_CELL).agg(F.count("*").alias("members"))
    probes = _lookup(
        texts.withColumn("size", explode(sizes)), block_counts, _CELL, "inner"
    )
    probes = stage(probes, "probes")

    def filter_to_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
        return _lookup(rows, blocks, _CELL, "left_semi")

    postings = _build_postings(filter_to_blocks(pool, probes.select(_CELL).distinct()))
    rarest_qgrams = stage(
        _select_rarest_qgrams(probes, postings, max_distance + 1), "rarest_grams"
    )
    strategies = stage(
        _choose_blocking_strategy(rarest_qgrams, max_distance), "search_choices"
    )
    qgram_blocks, deletion_blocks = (
        strategies.filter(col("by_grams") == use_qgrams) for use_qgrams in (True, False)
    )

    probe_signatures = _compute_signatures(
        filter_to_blocks(rarest_qgrams.filter("count > 0"), qgram_blocks), "gram"
    )
    probe_signatures = probe_signatures.union(
        _compute_signatures(
            _generate_deletion_variants(
                filter_to_blocks(probes, deletion_blocks), max_distance
            ),
            "text",
        )
    )
    pool_signatures = _compute_signatures(
        _build_postings(filter_to_blocks(pool, qgram_blocks)), "gram"
    )
    pool_signatures = pool_signatures.union(
        _compute_signatures(
            _generate_deletion_variants(
                filter_to_blocks(pool, deletion_blocks), max_distance
            ),
            "text",
        )
    )
    pool_signatures = pool_signatures.withColumnRenamed("_id", "_other")
    collisions = tiled_join(
        probe_signatures, pool_signatures, ["signature"], broadcast=False
    )
    return collisions.select("_id", "_other").distinct()


def _with_id(rows: DataFrame, keys: Sequence[str], text: str, name: str) -> DataFrame:
    """Add hashed scope and ID columns.

    Hash collisions only add candidates, which are later checked against the actual keys and texts.
    """
    return rows.withColumns(
        {"_scope": xxhash64(lit(0), *keys), name: xxhash64(*keys, text)}
    )


def _build_postings(pool: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct q-gram of each pool text."""
    sliding_qgrams = regexp_extract_all("text", lit(f"(?s)(?=(.{{{GRAM_LENGTH}}}))"), 1)
    return pool.select(
        *_CELL, "_id", explode(array_distinct(sliding_qgrams)).alias("gram")
    )


def _select_rarest_qgrams(
    probes: DataFrame, postings: DataFrame, count: int
) -> DataFrame:
    """Select the ``count`` rarest disjoint q-grams per text and block, or one null if too few."""
    disjoint_qgrams = regexp_extract_all("text", lit(f"(?s).{{{GRAM_LENGTH}}}"), 0)
    eligible_qgrams = when(length("text") >= count * GRAM_LENGTH, disjoint_qgrams)
    qgrams = probes.withColumn("gram", explode_outer(eligible_qgrams)).drop("text")
    with_counts = _lookup(
        qgrams, postings.groupBy(*_CELL, "gram").count(), [*_CELL, "gram"]
    )
    frequency_window = Window.partitionBy("_id", *_CELL).orderBy(
        zeroifnull("count"), "gram"
    )
    return with_counts.withColumn("place", row_number().over(frequency_window)).filter(
        col("place") <= count
    )


def _choose_blocking_strategy(rarest_qgrams: DataFrame, max_distance: int) -> DataFrame:
    """Choose between q-grams and deletion variants for each block.

    ``by_grams`` is true if every probe has enough q-grams and their pair count does not exceed the
    estimated number of deletion variants.
    """
    variants_per_text = F.pow("size", max_distance) / math.factorial(max_distance)
    text_count = count_if(col("place") == 1) + F.max("members")
    qgrams_cheaper = zeroifnull(F.sum("count")) <= text_count * variants_per_text
    return rarest_qgrams.groupBy(*_CELL).agg(
        (every(isnotnull("gram")) & qgrams_cheaper).alias("by_grams")
    )


def _generate_deletion_variants(rows: DataFrame, max_distance: int) -> DataFrame:
    """Generate every variant of each text with up to ``max_distance`` characters deleted.

    Deletions are applied left to right. A position past the end of the text is a no-op.
    """
    rows = rows.withColumn("cut", lit(1))
    for _ in range(max_distance):
        rows = rows.withColumn("cut", explode(sequence("cut", length("text") + 1)))
        rows = rows.withColumn(
            "text", expr("left(text, cut - 1) || substr(text, cut + 1)")
        )
    return rows


def _compute_signatures(rows: DataFrame, value_col: str) -> DataFrame:
    return rows.select("_id", xxhash64(*_CELL, value_col).alias("signature"))
