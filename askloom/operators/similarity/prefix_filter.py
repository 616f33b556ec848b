"""Prefix filtering to generate candidate pairs for similarity joins.

When each text's tokens are sorted by ascending frequency, similar texts have overlapping prefixes
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    desc_nulls_last,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
)

from askloom.functions.columns import with_column_evaluated_once
from askloom.functions.text import token_similarity
from askloom.operators.joins import lookup, tiled_join
from askloom.sizing import spread
from askloom.sources.workspace import stage

# Keeps floating-point error from tightening a filter; the final comparison does not use it.
EPSILON = 1e-9


def stage_with_ids(texts: DataFrame, label: str) -> DataFrame:
    """Stage texts with a numeric ``id`` to use as a surrogate key in token-level shuffles."""
    return stage(texts.withColumn("id", monotonically_increasing_id()), label)


def validate_threshold(threshold: float) -> float:
    """Return the similarity threshold, raising ``ValueError`` if it is outside (0, 1]."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    return threshold


def token_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each token's document ``frequency`` among texts with the same keys."""
    tokens = texts.select(*keys, explode("tokens").alias("token"))
    return tokens.groupBy(*keys, "token").agg(count("*").alias("frequency"))


def prefix_tokens(
    texts: DataFrame, frequencies: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return each text's rarest tokens; ``remaining`` counts a token and all those after it."""
    tokens = texts.selectExpr(
        *keys, "id", "array_size(tokens) AS size", "explode(tokens) AS token"
    )
    frequency_window = Window.partitionBy("id").orderBy(
        desc_nulls_last("frequency"), "token"
    )
    ranked = lookup(tokens, frequencies, [*keys, "token"]).withColumn(
        "remaining", row_number().over(frequency_window)
    )
    return ranked.filter(
        f"frequency > 0 AND remaining >= size * {threshold - EPSILON}D"
    )


def join_on_prefix_tokens(
    prefixes: DataFrame, others: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return one row per shared prefix token for each pair of texts that passes the length filter.

    ``required`` is the minimum prefix overlap for the pair, given how many tokens could still follow.
    """
    others = others.selectExpr(
        *keys,
        "token",
        "id AS other_id",
        "size AS other_size",
        "remaining AS other_remaining",
    )
    min_size = f"greatest(size, other_size) * {threshold - EPSILON}D"
    min_overlap = f"(size + other_size) * {threshold / (1 + threshold) - EPSILON}D"
    max_suffix_overlap = f"least(remaining, other_remaining, ceil({min_size})) - 1"
    return (
        tiled_join(prefixes, others, [*keys, "token"])
        .filter(f"least(size, other_size) >= {min_size}")
        .selectExpr(
            "id", "other_id", f"{min_overlap} - ({max_suffix_overlap}) AS required"
        )
    )


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Return the pairs that meet their required prefix overlap."""
    pairs = shared.groupBy("id", "other_id").agg(
        expr("count(*) >= max(required) AS viable")
    )
    return pairs.filter("viable").drop("viable")


def score_pairs(
    pairs: DataFrame, texts: DataFrame, others: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Add each pair's exact Jaccard ``score`` and the ``carried`` columns from ``others``."""
    others = others.selectExpr("id AS other_id", "tokens AS other_tokens", *carried)
    with_tokens = lookup(
        spread(pairs, "id", "other_id"), texts.select("id", "tokens"), ["id"], "inner"
    )
    joined = lookup(with_tokens, others, ["other_id"], "inner")
    return with_column_evaluated_once(
        joined, "score", token_similarity("tokens", "other_tokens")
    )
