"""Build trie nodes and their subtree aggregates from prefix rows in a fixed number of steps.

Prefixes with the same fingerprint are grouped into a node. Its members must also have the same
parent and turn reference, which proves by induction from the root that the prefixes are equal.

The *owner* of a node is its member with the lowest ``conv_id``, so a conversation owns a suffix of
its path and shares the prefix with conversations that have lower ids. Subtree metrics can thus be
attributed to the members of the subtree's root, which avoids aggregating level by level.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    sha2,
    shiftleft,
    zeroifnull,
)

from askloom.llm.trie.products import Monoid, Product
from askloom.llm.trie.turns import TurnStore, splice_prefixes
from askloom.operators.joins import lookup
from askloom.operators.ordered import get_block_id, concat_in_order
from askloom.sources.workspace import stage, stage_and_measure
from askloom.workers import map_rows

# If more conversations than this end at a node, their ids are hashed incrementally to bound memory.
MAX_ENDS_PER_BLOCK = 2**16

_MAX_ATTEMPTS = 4
_LANE_BITS = 28
_NODE_KEYS = ["depth", "high", "low"]
_PARENT_KEYS = ["parent_high", "parent_low"]


def build_conversation_trie(
    store: TurnStore,
    splices: DataFrame | None = None,
    monoids: Iterable[Monoid] | None = None,
    max_ends_at_once: int = MAX_ENDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the root at ``depth`` 0.

    ``conv_id`` is the lowest id among the node's ``n_convs`` members, ``parent_conv_id`` is the
    parent's ``conv_id``, and ``turn_ref`` identifies the last turn. Besides ``n_children``, each
    node has two subtree aggregates: ``n_leaves`` and ``saved_tokens``, the number of words a prefix
    cache would avoid reprocessing. ``ends_sha256`` is the digest of the ids of the conversations
    that end at the node, sorted ascending and comma-joined.

    ``splices`` are applied first (see ``splice_prefixes``); a conversation left without turns ends
    at the root. Empty input yields no rows. On a fingerprint collision, the build is retried with
    the next of the ``monoids``.
    """
    for monoid in monoids or map(Monoid, range(_MAX_ATTEMPTS)):
        prefixes = store.prefixes(monoid)
        if splices is not None:
            prefixes = splice_prefixes(
                stage(prefixes, "stored_prefixes"), splices, monoid
            )
        members = stage(_members(store.conversation_ids(), prefixes, monoid), "members")
        nodes, max_node_size = stage_and_measure(
            _aggregate_nodes(members), "nodes", zeroifnull(F.max("n_convs"))
        )
        if nodes.groupBy(*_NODE_KEYS).count().filter("count > 1").isEmpty():
            return _add_node_stats(members, nodes, max_ends_at_once, max_node_size)
    raise RuntimeError("Different prefixes got the same fingerprint under every seed")


def _members(
    conversations: DataFrame, prefixes: DataFrame, monoid: Monoid
) -> DataFrame:
    """Return one row per conversation and node on its path, including the root."""
    upto = monoid.stored("upto")
    before = monoid.stored("before")
    non_root = prefixes.select(
        "conv_id",
        upto.turns.alias("depth"),
        *_pack_lanes(upto, _NODE_KEYS[1:]),
        *_pack_lanes(before, _PARENT_KEYS),
        upto.words.alias("words"),
        before.words.alias("words_before"),
        "turn_ref",
    )
    zeros = (lit(0).cast("bigint").alias(name) for name in non_root.columns[1:-1])
    return non_root.unionByName(
        conversations.select("conv_id", *zeros), allowMissingColumns=True
    )


def _pack_lanes(product: Product, names: Iterable[str]) -> Iterator[Column]:
    for name, (upper, lower) in zip(
        names, itertools.batched(product.lanes, 2), strict=True
    ):
        yield (shiftleft(upper, _LANE_BITS) + lower).alias(name)


def _aggregate_nodes(members: DataFrame) -> DataFrame:
    """Group members into nodes. A fingerprint repeats only if parents or last turns differ."""
    return members.groupBy(*_NODE_KEYS, *_PARENT_KEYS, "words_before", "turn_ref").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )


def _add_node_stats(
    members: DataFrame, nodes: DataFrame, max_ends_at_once: int, max_node_size: int
) -> DataFrame:
    paths = stage(_summarize_paths(members, nodes), "paths")
    end_counts = paths.groupBy(*_NODE_KEYS).agg(count("*").alias("n_ends"))
    leaves = (
        nodes.join(end_counts, _NODE_KEYS)
        .filter("n_ends = n_convs")
        .selectExpr("conv_id", "1L AS leaf")
    )
    owners = paths.join(leaves, "conv_id", "left").selectExpr(
        "conv_id", "depth AS length", "first_owned", "shared_words", "leaf"
    )
    subtree_stats = (
        lookup(members, owners, ["conv_id"], counts="length")
        .groupBy(*_NODE_KEYS)
        .agg(
            expr("count_if(depth < length AND depth + 1 >= first_owned) AS n_children"),
            count("leaf").alias("n_leaves"),
            expr("sum(greatest(shared_words - words_before, 0L)) AS saved_tokens"),
        )
    )
    parents = nodes.selectExpr(
        "depth + 1 AS depth",
        "high AS parent_high",
        "low AS parent_low",
        "conv_id AS parent_conv_id",
        "n_convs AS most_children",
    )
    with_parents = lookup(
        nodes, parents, ["depth", *_PARENT_KEYS], counts="most_children"
    )
    digests = _compute_end_digests(paths, end_counts, max_ends_at_once, max_node_size)
    return (
        with_parents.join(subtree_stats, _NODE_KEYS)
        .join(digests, _NODE_KEYS, "left")
        .selectExpr(
            *(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
            ),
            "saved_tokens",
            "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
            "turn_ref",
        )
    )


def _summarize_paths(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each conversation's last node, ``first_owned`` depth and ``shared_words`` count."""
    last_nodes = members.groupBy("conv_id").agg(
        *(max_by(name, "depth").alias(name) for name in [*_NODE_KEYS, "words"])
    )
    first_owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first_owned"), F.min("words_before").alias("words_before")
    )
    return last_nodes.join(first_owned, "conv_id", "left").selectExpr(
        "conv_id",
        *_NODE_KEYS,
        "first_owned",
        "coalesce(words_before, words) AS shared_words",
    )


def _compute_end_digests(
    paths: DataFrame, end_counts: DataFrame, max_ends_at_once: int, max_node_size: int
) -> DataFrame:
    """Hash the ids ending at each node. SHA-256 is sequential, so build sorted id blocks first."""
    sorted_ids = concat_in_order(col("conv_id").cast("string"), ["conv_id"], ",")
    id_blocks = paths.groupBy(*_NODE_KEYS, get_block_id("conv_id").alias("block")).agg(
        sorted_ids.alias("ids")
    )
    digest = sha2(concat_in_order("ids", ["block"], ","), 256).alias("ends_sha256")
    if max_node_size <= max_ends_at_once:
        return id_blocks.groupBy(*_NODE_KEYS).agg(digest)
    with_counts = lookup(
        id_blocks, end_counts.filter(col("n_ends") > max_ends_at_once), _NODE_KEYS
    )
    large_node_blocks = with_counts.filter("n_ends IS NOT NULL").repartition(
        *_NODE_KEYS
    )
    streamed_digests = map_rows(
        large_node_blocks.sortWithinPartitions(*_NODE_KEYS, "block").select(
            *_NODE_KEYS, "ids"
        ),
        _stream_digests,
        "depth bigint, high bigint, low bigint, ends_sha256 string",
    )
    return (
        with_counts.filter("n_ends IS NULL")
        .groupBy(*_NODE_KEYS)
        .agg(digest)
        .unionByName(streamed_digests)
    )


def _stream_digests(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for node_key, rows in itertools.groupby(pieces, itemgetter(0, 1, 2)):
        digest = hashlib.sha256()
        for i, (*_, ids) in enumerate(rows):
            digest.update((f",{ids}" if i else ids).encode())
        yield *node_key, digest.hexdigest()
