"""Approximate nearest-neighbor search using MinHash locality-sensitive hashing (LSH).

Choices generated from one template collide in the same bands. These hot bands are split using
more hashes, with an exact search only for texts whose match is not provably within tolerance.
"""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
)

from askloom.functions.columns import with_column_evaluated_once
from askloom.operators.joins import lookup
from askloom.operators.similarity.nearest import find_best_matches_in_pairs, exact_pairs
from askloom.operators.similarity.prefix_filter import (
    validate_threshold,
    score_pairs,
    token_frequencies,
    stage_with_ids,
)
from askloom.sizing import spread
from askloom.sources.workspace import stage, stage_and_measure

_MIN_HASHES = 192
# Band width -> band count. Texts with similarity 0.7 collide in one of the narrowest bands with
# 99.9% probability. Wider bands isolate the closest choice when many are fairly close.
_BANDS_BY_WIDTH = {4: 32, 6: 32, 9: 24, 14: 16}
# Used to split hot bands. The last uses every hash, so non-identical texts rarely collide in it.
_SPLITTING_BANDS = {20: 16, 32: 12, 64: 4, _MIN_HASHES: 1}
# A band shared by more choices than this is hot. The limit only selects the search strategy for a
# text and never excludes a choice.
_CROWDED = 32


def find_approximate_matches(
    texts: DataFrame, choices: DataFrame, min_score: float, tolerance: float = 0.0
) -> DataFrame:
    """Match each text to its best LSH candidate that scores at least ``min_score``.

    A text that hits a hot band gets a score within ``tolerance`` of the best across all choices.
    Both inputs need a ``tokens`` column. The result has their other columns and the exact ``score``.
    """
    threshold = validate_threshold(min_score)
    texts = stage_with_ids(texts, "texts")
    choices = stage_with_ids(choices, "choices")
    in_hot_band = isnull("other_id")
    band_index, hot_choice_ids = _build_band_index(choices, _BANDS_BY_WIDTH)
    candidates = _probe_band_index(texts, band_index, _BANDS_BY_WIDTH)
    pairs, hot_text_count = stage_and_measure(
        candidates, "pairs", count_if(in_hot_band)
    )
    if hot_text_count:
        hot_text_ids = pairs.filter(in_hot_band).select("id")
        hot_texts = stage(texts.join(hot_text_ids, "id", "left_semi"), "crowded_texts")
        hot_pairs = _find_hot_band_pairs(
            hot_texts, choices, hot_choice_ids, threshold, tolerance
        )
        pairs = pairs.join(hot_text_ids, "id", "left_anti").unionByName(hot_pairs)
    return find_best_matches_in_pairs(pairs, texts, choices, [], min_score)


def find_lsh_candidates(
    texts: DataFrame, choices: DataFrame, bands: Mapping[int, int] = _BANDS_BY_WIDTH
) -> DataFrame:
    """Pair each text (``id``) with every choice (``other_id``) that shares a non-hot band with it.

    A single row with a null ``other_id`` represents the choices in all hot bands that a text hits.
    """
    return _probe_band_index(texts, _build_band_index(choices, bands)[0], bands)


def _build_band_index(
    choices: DataFrame, bands: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``band``-to-choice index (null for hot bands) and the choice IDs in hot bands."""
    choice_bands = stage(
        _explode_lsh_bands(choices, bands).withColumnRenamed("id", "other_id"), "bands"
    )
    hot_bands = stage(
        choice_bands.groupBy("band").count().filter(f"count > {_CROWDED}"),
        "crowded_bands",
    )
    regular_entries, hot_entries = (
        lookup(choice_bands, hot_bands, ["band"], how, counts="count")
        for how in ("left_anti", "left_semi")
    )
    band_index = regular_entries.unionByName(
        hot_bands.select("band"), allowMissingColumns=True
    )
    return band_index, hot_entries.selectExpr("other_id AS id").distinct()


def _probe_band_index(
    texts: DataFrame, band_index: DataFrame, bands: Mapping[int, int]
) -> DataFrame:
    collisions = lookup(_explode_lsh_bands(texts, bands), band_index, ["band"], "inner")
    return collisions.select("id", "other_id").distinct()


def _find_hot_band_pairs(
    texts: DataFrame,
    choices: DataFrame,
    hot_choice_ids: DataFrame,
    threshold: float,
    tolerance: float,
) -> DataFrame:
    """Split hot bands and return pairs scoring within ``tolerance`` of a text's upper bound.

    Texts without such a pair fall back to exact search if they can still reach ``threshold``.
    """
    pruned_texts = stage(
        _restrict_to_shared_tokens(texts, choices).filter(col("ceiling") >= threshold),
        "cores",
    )
    # Stage after the ID join, or Spark would hash all these choices in a few coalesced partitions.
    hot_choices = stage(
        choices.join(hot_choice_ids, "id", "left_semi"), "crowd_members"
    )
    candidates = find_lsh_candidates(pruned_texts, hot_choices, _SPLITTING_BANDS)
    scored = score_pairs(candidates.dropna(), texts, choices).join(
        pruned_texts.select("id", "ceiling"), "id"
    )
    required_score = greatest(col("ceiling") - tolerance, lit(threshold))
    accepted = stage(
        scored.filter(col("score") >= required_score).select("id", "other_id"),
        "settled",
    )
    unresolved = texts.join(pruned_texts, "id", "left_semi").join(
        accepted, "id", "left_anti"
    )
    unresolved, count = stage_and_measure(unresolved, "doubtful_texts", F.count("*"))
    return (
        accepted.unionByName(exact_pairs(unresolved, choices, [], threshold))
        if count
        else accepted
    )


def _restrict_to_shared_tokens(texts: DataFrame, choices: DataFrame) -> DataFrame:
    """Keep only the ``tokens`` of each text that occur in at least one choice.

    The fraction kept, ``ceiling``, is an upper bound on the text's scores. The other tokens cannot
    match and would only prevent collisions in the wide bands.
    """
    tokens = texts.selectExpr(
        "id", "array_size(tokens) AS size", "explode(tokens) AS token"
    )
    shared_tokens = lookup(
        tokens, token_frequencies(choices, []), ["token"], "left_semi"
    )
    return shared_tokens.groupBy("id").agg(
        collect_list("token").alias("tokens"), expr("count(*) / max(size) AS ceiling")
    )


def _explode_lsh_bands(
    texts: DataFrame, bands_by_width: Mapping[int, int]
) -> DataFrame:
    rng = random.Random(0)
    widths = [width for width, count in bands_by_width.items() for _ in range(count)]
    bands = ", ".join(
        f"array{tuple(rng.sample(range(_MIN_HASHES), width))}" for width in widths
    )
    minhash_sql = f"""transform(sequence(1, {_MIN_HASHES}),
        seed -> array_min(transform(tokens, token -> xxhash64(seed, token))))"""
    band_hash_sql = (
        "aggregate(places, 0L, (hash, place) -> xxhash64(hash, minima[place]))"
    )
    non_empty = spread(
        texts.filter("array_size(tokens) > 0").select("id", "tokens"), "id"
    )
    return with_column_evaluated_once(
        non_empty, "minima", expr(minhash_sql)
    ).selectExpr(
        "id", f"explode(transform(array({bands}), places -> {band_hash_sql})) AS band"
    )
