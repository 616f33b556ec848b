"""Exact nearest-neighbor search for the most similar choice to each text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array, struct

from askloom.operators.joins import lookup
from askloom.operators.similarity.prefix_filter import (
    candidate_pairs,
    validate_threshold,
    prefix_tokens,
    score_pairs,
    join_on_prefix_tokens,
    token_frequencies,
    stage_with_ids,
)
from askloom.sources.workspace import stage

# Tokens in more choices than this are common, and texts are never joined directly on them.
# The limit only affects performance, not results.
_COMMON = 256


def find_best_matches(
    texts: DataFrame, choices: DataFrame, keys: Sequence[str], min_score: float
) -> DataFrame:
    """Match each text to the most similar choice with equal keys scoring at least ``min_score``.

    Both inputs need a ``tokens`` column. The result has their other columns and the ``score``. Ties
    are broken by the choice's other columns in ascending order. The search is exact.
    """
    threshold = validate_threshold(min_score)
    texts = stage_with_ids(texts, "texts")
    choices = stage_with_ids(choices, "choices")
    pairs = exact_pairs(texts, choices, keys, threshold)
    return find_best_matches_in_pairs(pairs, texts, choices, keys, min_score)


def exact_pairs(
    texts: DataFrame, choices: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return ``(id, other_id)`` candidates that include every best match meeting ``threshold``."""
    frequencies = token_frequencies(choices, keys)
    prefixes = [
        prefix_tokens(side, frequencies, keys, threshold) for side in (texts, choices)
    ]
    common_tokens = frequencies.filter(f"frequency > {_COMMON}")
    if common_tokens.isEmpty():
        return candidate_pairs(join_on_prefix_tokens(*prefixes, keys, threshold))
    rare_prefixes = [side.filter(f"frequency <= {_COMMON}") for side in prefixes]
    rare_pairs = join_on_prefix_tokens(*rare_prefixes, keys, threshold).select(
        "id", "other_id"
    )
    return rare_pairs.union(
        _find_template_pairs(texts, choices, common_tokens, keys, threshold)
    ).distinct()


def find_best_matches_in_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    choices: DataFrame,
    keys: Sequence[str],
    min_score: float,
) -> DataFrame:
    """Like ``find_best_matches``, but limited to pairs of text ``id`` and choice ``other_id``."""
    best_matches = _select_top_match(pairs, texts, choices, keys, min_score)
    return texts.join(best_matches, "id").drop("id", "other_id", "tokens")


def _select_top_match(
    pairs: DataFrame,
    texts: DataFrame,
    choices: DataFrame,
    keys: Sequence[str],
    min_score: float,
) -> DataFrame:
    """Select the highest-scoring candidate for each text ``id``, with its payload columns."""
    payload_cols = _get_payload_columns(choices, keys)
    scored = score_pairs(pairs, texts, choices, payload_cols).filter(
        col("score") >= min_score
    )
    sort_key = struct(expr("-score AS shortfall"), *payload_cols, "other_id", "score")
    best_matches = scored.groupBy("id").agg(F.min(sort_key).alias("best"))
    return best_matches.select("id", "best.*").drop("shortfall")


def _get_payload_columns(choices: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in choices.columns if name not in (*keys, "id", "tokens")]


def _find_template_pairs(
    texts: DataFrame,
    choices: DataFrame,
    common_tokens: DataFrame,
    keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Pair each text with its best choice, counting only common tokens as overlap.

    Texts that differ only in rare tokens, such as those generated from one template, score the same
    against any choice with which they share no rare token, so each template is searched once.
    """
    templated_texts = stage(
        _build_templates(texts, common_tokens, keys, blank="?"), "templates"
    )
    text_templates = stage_with_ids(
        templated_texts.select(*keys, "tokens").distinct(), "text_templates"
    )
    min_choice = F.min(struct(*_get_payload_columns(choices, keys), "id")).alias(
        "lowest"
    )
    choice_templates = (
        _build_templates(choices, common_tokens, keys, blank="!")
        .groupBy(*keys, "tokens")
        .agg(min_choice)
    )
    choice_templates = stage(
        choice_templates.select(*keys, "tokens", "lowest.*"), "choice_templates"
    )
    prefixes = [
        prefix_tokens(side, token_frequencies(choice_templates, keys), keys, threshold)
        for side in (text_templates, choice_templates)
    ]
    pairs = candidate_pairs(join_on_prefix_tokens(*prefixes, keys, threshold))
    matches = text_templates.join(
        _select_top_match(pairs, text_templates, choice_templates, keys, threshold),
        "id",
    )
    join_keys = [*keys, "tokens"]
    return lookup(
        templated_texts, matches.select(*join_keys, "other_id"), join_keys, "inner"
    ).select("id", "other_id")


def _build_templates(
    texts: DataFrame, common_tokens: DataFrame, keys: Sequence[str], blank: str
) -> DataFrame:
    """Return texts with a common token, replacing their other tokens with numbered placeholders."""
    tokens = texts.select(*keys, "id", explode("tokens").alias("token"))
    template_tokens = lookup(tokens, common_tokens, [*keys, "token"], "left_semi")
    templates = template_tokens.groupBy("id").agg(
        sort_array(collect_list("token")).alias("frame")
    )
    placeholders_sql = f"transform(array_except(tokens, frame), (token, position) -> '{blank}' || position)"
    return (
        texts.join(templates, "id")
        .withColumn("tokens", expr(f"frame || {placeholders_sql}"))
        .drop("frame")
    )
