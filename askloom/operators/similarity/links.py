"""Build similarity graph edges for clustering texts.

Short texts are joined on deletion signatures: two are similar only if dropping up to two tokens
from each leaves the same set. Unlike the prefix filter used for long texts, this stays selective
when every token is common.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from askloom.operators.joins import lookup
from askloom.operators.similarity.prefix_filter import (
    EPSILON,
    candidate_pairs,
    validate_threshold,
    prefix_tokens,
    score_pairs,
    join_on_prefix_tokens,
    token_frequencies,
)
from askloom.sources.workspace import stage, stage_and_measure

# Texts within these limits count as short, which keeps the signature count per text small.
_MAX_DROPPED = 2
_MAX_SIGNED_SIZE = 16

# A token bucket with more long texts than this is hot; its texts are compared with a hub first.
_CROWD = 16
# Stop trying hubs after this many consecutive passes each resolve under 2% of hot bucket members.
_IDLE_PASSES = 2
_RINGS = 50
_MAX_PARTS = 16


def build_similarity_edges(
    texts: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return ``(id, other_id)`` edges with the connected components of the full similarity graph.

    ``texts`` comes from ``stage_with_ids``. A large cluster of mutually similar texts is linked as
    a star around one of them, so the edge count grows linearly rather than quadratically.
    """
    validate_threshold(threshold)
    sizes = range(1, _MAX_SIGNED_SIZE + 1)
    max_short_size = max(
        size for size in sizes if _max_missing_tokens(size, threshold) <= _MAX_DROPPED
    )
    min_match_size = math.ceil((max_short_size + 1) * threshold - EPSILON)
    size = array_size("tokens")
    short_edges = _build_signature_edges(
        texts.filter(size.between(1, max_short_size)), keys, threshold
    )
    long_edges = _build_prefix_edges(
        texts.filter(size >= min_match_size), keys, threshold, max_short_size
    )
    return short_edges.unionByName(long_edges)


def _max_missing_tokens(size: int, threshold: float) -> int:
    """Return how many of a text's ``size`` tokens can be missing from a similar text."""
    return math.floor(size * (1 - threshold) + EPSILON)


def _build_signature_edges(
    texts: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Build edges between short texts using deletion signatures.

    Texts that share a signature are linked to the one with the fewest tokens: a text that is
    similar to any of them through that token subset is also similar to the smallest.
    """
    signatures = _signatures(texts, keys, threshold)
    smallest = F.min(struct("size", "id")).alias("hub")
    hubs = signatures.groupBy("high", "low").agg(smallest, count("*").alias("members"))
    return (
        lookup(signatures, hubs.filter("members > 1"), ["high", "low"], "inner")
        .filter(f"id != hub.id AND kept / (size + hub.size - kept) >= {threshold}D")
        .selectExpr("id", "hub.id AS other_id")
    )


def _signatures(texts: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Compute a 128-bit hash (``high``, ``low``) of each token subset a similar text could share.

    A set's hash is the XOR of its token hashes, so dropping a token takes one operation.
    """
    hash_args = ", ".join([*keys, "token"])
    hashes_sql = f"""transform(tokens, token -> named_struct(
        'high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args})))"""
    full_sets = texts.selectExpr(
        "id", "array_size(tokens) AS size", f"{hashes_sql} AS hashes"
    ).selectExpr(
        "*",
        "size AS kept",
        "-1 AS last_dropped",
        *(
            f"aggregate(hashes.{half}, 0L, (a, b) -> a ^ b) AS {half}"
            for half in ("high", "low")
        ),
    )
    levels = [full_sets]
    for _ in range(_MAX_DROPPED):
        levels.append(
            levels[-1]
            .filter(f"kept - 1 >= size * {threshold - EPSILON}D")
            .selectExpr("*", "posexplode(hashes) AS (position, dropped)")
            .filter("position > last_dropped")
            .selectExpr(
                "id",
                "size",
                "hashes",
                "kept - 1 AS kept",
                "position AS last_dropped",
                "high ^ dropped.high AS high",
                "low ^ dropped.low AS low",
            )
        )
    return reduce(DataFrame.unionByName, levels).drop("hashes", "last_dropped")


def _build_prefix_edges(
    texts: DataFrame, keys: Sequence[str], threshold: float, max_short_size: int
) -> DataFrame:
    """Build edges where at least one text is too long for deletion signatures.

    Texts in a hot prefix token bucket are compared with one of them, the hub. Matches are linked
    and removed from the bucket, and the rest get a new hub. Once no more clusters are found, the
    remaining texts are paired; in buckets that are still hot, only if they share a part signature.
    """
    bucket_keys = [*keys, "token"]

    def compute_scores(pairs: DataFrame) -> DataFrame:
        return score_pairs(pairs, texts, texts).select("id", "other_id", "score")

    prefixes = prefix_tokens(texts, token_frequencies(texts, keys), keys, threshold)
    prefixes = prefixes.filter("frequency > 1").withColumn(
        "is_long", col("size") > max_short_size
    )
    remaining = stage(prefixes, "prefixes")
    hub_edges, candidates, idle_passes = [], [], 0
    while idle_passes < _IDLE_PASSES:
        hubs = (
            remaining.filter("is_long")
            .groupBy(*bucket_keys)
            .agg(
                min_by("id", xxhash64("id")).alias("other_id"),
                count("*").alias("members"),
            )
        )
        hubs, hot_count = stage_and_measure(
            hubs.filter(f"members > {_CROWD}"), "hubs", F.sum("members")
        )
        if not hot_count:
            break
        with_hub = lookup(remaining, hubs.drop("members"), bucket_keys)
        scores = stage(
            compute_scores(with_hub.select("id", "other_id").dropna().distinct()),
            "hub_scores",
        )
        matches_hub = coalesce(col("score") >= threshold, lit(False))
        scored = lookup(with_hub, scores, ["id", "other_id"]).drop("other_id")
        scored, matched_count = stage_and_measure(
            scored, "prefixes", count_if(matches_hub)
        )
        hub_edges.append(scores.filter(matches_hub))
        candidates.append(
            _pair_outliers_with_cluster(
                scored.filter(~matches_hub), scored.filter(matches_hub), keys, threshold
            )
        )
        remaining = scored.filter(~matches_hub).drop("score")
        idle_passes = idle_passes + 1 if matched_count < hot_count / 50 else 0
    if hot_count:
        hot_prefixes, remaining = (
            lookup(remaining, hubs, bucket_keys, how)
            for how in ("left_semi", "left_anti")
        )
        with_parts = stage(
            hot_prefixes.join(_compute_part_signatures(texts, threshold), "id"), "parts"
        )
        candidates.append(
            _find_candidate_pairs(
                with_parts, with_parts.filter("is_own"), [*keys, "part"], threshold
            )
        )
    candidates.append(_find_candidate_pairs(remaining, remaining, keys, threshold))
    canonical_pairs = (
        reduce(DataFrame.unionByName, candidates)
        .filter("id != other_id")
        .selectExpr(
            "greatest(id, other_id) AS id",
            "least(id, other_id) AS other_id",
            "required",
        )
    )
    edges = reduce(
        DataFrame.unionByName,
        hub_edges,
        compute_scores(candidate_pairs(canonical_pairs)),
    )
    return edges.filter(f"id != other_id AND score >= {threshold}D").drop("score")


def _find_candidate_pairs(
    texts: DataFrame, others: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Apply ``join_on_prefix_tokens``, excluding pairs in which both texts are short."""
    join_flag = expr("explode(IF(is_long, array(true, false), array(true)))")
    replicated = others.withColumn("is_long", join_flag)
    return join_on_prefix_tokens(texts, replicated, [*keys, "is_long"], threshold)


def _compute_part_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Hash each ``part`` of a text into a signature that stays selective when all tokens are common.

    Tokens are hash-partitioned into more parts than similar texts can differ in, so at least one
    part is identical in both. The part count depends on the longer text's size class, so each text
    is hashed for its own class (``is_own``) and the next.
    """
    growth_factor = max(1 / threshold, 1.1) + EPSILON
    max_diff_ratio = 2 * (1 - threshold) / (1 + threshold) + EPSILON
    size_classes = texts.selectExpr(
        "id", "tokens", f"int(log({growth_factor}D, array_size(tokens))) AS own"
    )
    size_classes = size_classes.selectExpr(
        "*", "explode(array(own, own + 1)) AS class"
    ).withColumn(
        "parts", expr(f"int(pow({growth_factor}D, class + 1) * {max_diff_ratio}D) + 1")
    )
    hashes_sql = """transform(sequence(0, parts - 1), n -> xxhash64(
        class, n, sort_array(filter(tokens, token -> pmod(hash(token), parts) = n))))"""
    # Very long texts would have too many parts, so they share one placeholder per size class.
    part_sql = f"explode(IF(parts > {_MAX_PARTS}, array(xxhash64(class)), {hashes_sql})) AS part"
    return size_classes.selectExpr("id", "class = own AS is_own", part_sql)


def _pair_outliers_with_cluster(
    outliers: DataFrame, cluster: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Join texts whose hub ``score`` is below the threshold to the hub's cluster on prefix tokens.

    Jaccard distance obeys the triangle inequality, so the hub scores of two similar texts differ by
    at most ``1 - threshold``. The cluster is binned by score into rings, and an outlier joins only
    the rings within that bound, or none if it belongs to a distant cluster.
    """
    min_ring = math.floor(threshold * _RINGS)
    max_ring = floor((col("score") + 1 - threshold + EPSILON) * _RINGS)
    probes = outliers.filter(max_ring >= min_ring)
    probes = probes.withColumn("ring", explode(sequence(lit(min_ring), max_ring)))
    binned_cluster = cluster.withColumn("ring", floor(col("score") * _RINGS))
    return join_on_prefix_tokens(probes, binned_cluster, [*keys, "ring"], threshold)
