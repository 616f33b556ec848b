"""Document fingerprints: Merkle trees over paragraphs and sections, using Spark built-ins.

A paragraph includes its trailing line breaks, so concatenating the paragraphs restores the text.
Section boundaries are content-defined: a section ends at a blank line or after a paragraph selected
by its hash (one in four). An insertion therefore changes one section and leaves later ones intact.
The leaves of a paragraph are its sentences, so edits can be located even without line breaks.

A fingerprint is the serialized tree, ``ROOT|SECTION:PARAGRAPH,LEAF,LEAF:PARAGRAPH,LEAF|SECTION...``.
The root is a SHA-256 over the full child hashes, so equal roots mean equal texts. Other nodes are
stored as the first 64 bits of their hash, and each leaf is followed by its length in code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from askloom.functions.columns import ColumnOrName, as_column, let

_PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
_SENTENCE_PATTERN_TEMPLATE = r"(?:[^{0}]++[{0}]*+|[{0}]++)[ \t\r\n]*+"
_STOPS, _WIDE_STOPS = ".!?", "。！？"
_SECTION_BOUNDARY_DIGITS = ("0", "1", "2", "3")
_ROOT_DIGITS = 64
_NODE_DIGITS = 16


def fingerprint(text: ColumnOrName) -> Column:
    """Return a text's serialized Merkle tree. Null or empty text gives a root with no sections.

    Time and memory are linear in the text length. Like any Spark value, the text is held in memory.
    """
    non_null_text = coalesce(as_column(text).cast("string"), lit(""))

    def serialize_tree(sections: Column) -> Column:
        root_hash = _hash_node("document", array_join(sections.hash, ""))
        return concat_ws("|", root_hash, sections.listing)

    paragraphs = transform(
        regexp_extract_all(non_null_text, lit(_PARAGRAPH_PATTERN), 0),
        _build_paragraph_node,
    )
    return let(let(paragraphs, _build_sections), serialize_tree)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``root`` and ``fingerprint``, without a shuffle.

    Duplicate rows and rows with a null id are processed normally, other columns are ignored, and
    empty input gives an empty result.
    """
    trees = docs.select("doc_id", fingerprint("text").alias("fingerprint"))
    return trees.select("doc_id", root("fingerprint").alias("root"), "fingerprint")


def compare_versions(versions: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and compare it with each of ``other_cols``.

    Each column ``x`` adds ``x_fingerprint``, the similarity ``near_x`` and the first edit offset
    ``x_differs_at``. Existing columns with these names are replaced. All rows are kept, and no
    shuffle is needed.
    """
    trees = {f"{name}_fingerprint": fingerprint(name) for name in other_cols}
    comparisons = {}
    for name, tree in zip(other_cols, trees):
        comparisons[f"near_{name}"] = fingerprint_similarity("fingerprint", tree)
        comparisons[f"{name}_differs_at"] = find_first_edit_offset("fingerprint", tree)
    return versions.withColumns(
        {"fingerprint": fingerprint("text"), **trees}
    ).withColumns(comparisons)


def root(tree: ColumnOrName) -> Column:
    """Return the root hash, which identifies the whole text."""
    return substring(tree, 1, _ROOT_DIGITS)


def fingerprint_similarity(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the fraction of two texts' code points that are in shared sentences, from 0 to 1.

    Equal roots short-circuit to 1. Sentences are compared as multisets, ignoring their order.
    """

    def weight_leaves(tree: ColumnOrName, sign: int) -> Column:
        return transform(
            _extract_leaves(tree),
            lambda leaf: struct(
                leaf.alias("leaf"), (_leaf_length(leaf) * sign).alias("weight")
            ),
        )

    def build_state(
        leaf: Column, balance: Column, unmatched: Column, total: Column
    ) -> Column:
        fields = {
            "leaf": leaf,
            "balance": balance,
            "unmatched": unmatched,
            "total": total,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, entry: Column) -> Column:
        prev_balance = when(entry.leaf == acc.leaf, acc.balance).otherwise(0)
        balance = prev_balance + entry.weight
        unmatched = acc.unmatched + F.abs(balance) - F.abs(prev_balance)
        return build_state(
            entry.leaf, balance, unmatched, acc.total + F.abs(entry.weight)
        )

    zero = lit(0).cast("bigint")
    entries = sort_array(concat(weight_leaves(old, 1), weight_leaves(new, -1)))
    similarity = aggregate(
        entries,
        build_state(lit(""), zero, zero, zero),
        update_state,
        lambda acc: try_divide(acc.total - acc.unmatched, acc.total),
    )
    return when(root(old) == root(new), 1.0).otherwise(similarity)


def find_first_edit_offset(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the code point offset of the first differing sentence, or null for equal texts.

    The search descends into the first differing section and skips the leaves of later sections.
    """

    def search_sections(pair: Column) -> Column:
        def compute_offset(index: Column) -> Column:
            old_leaves, new_leaves = (
                _extract_leaves(get(sections, index))
                for sections in (pair.old, pair.new)
            )
            prefix_leaves = flatten(
                transform(F.slice(pair.old, 1, index), _extract_leaves)
            )
            return _total_length(
                concat(
                    prefix_leaves,
                    F.slice(
                        old_leaves, 1, _common_prefix_length(old_leaves, new_leaves)
                    ),
                )
            )

        return let(_common_prefix_length(pair.old, pair.new), compute_offset)

    pair = struct(
        _extract_sections(old).alias("old"), _extract_sections(new).alias("new")
    )
    return when(root(old) != root(new), let(pair, search_sections))


def locate_edits(
    pairs: DataFrame, old_col: str, new_col: str, key: str = "doc_id"
) -> DataFrame:
    """Compute a sentence-level diff of two versions using only their fingerprints.

    Returns the ``key``, the ``change`` (``removed`` or ``added``), and the ``start`` and ``end``
    code point offsets in the old or new text. Only pairs with differing roots are expanded, and
    within them only unmatched sections and paragraphs. Duplicate nodes are matched earliest first,
    and a moved node is not a change. A null fingerprint has no sentences. ``key`` identifies a
    pair, and input rows are deduplicated.
    """
    changed_pairs = (
        pairs.filter(~root(old_col).eqNullSafe(root(new_col)))
        .select(key, old_col, new_col)
        .distinct()
    )
    versions = changed_pairs.toDF("key", "removed", "added").unpivot(
        "key", ["removed", "added"], "change", "node"
    )
    branches = versions.withColumn("start", lit(0))
    for extract_children in (_extract_sections, _extract_paragraphs):
        children = _children(branches, extract_children("node"))
        branches = _get_unmatched_nodes(
            _placed(children, _total_length(_extract_leaves("node")))
        )
    leaves = _children(branches, _extract_leaves("node"))
    changed_leaves = _get_unmatched_nodes(_placed(leaves, _leaf_length(col("node"))))
    return changed_leaves.select(col("key").alias(key), "change", "start", "end")


def _hash_node(level: str, content: Column) -> Column:
    """Hash with the level as a domain separator, so text cannot collide with a list of hashes."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_node(
    level: str, content: Column, suffix: Column, *extra_fields: Column
) -> Column:
    """Build a node struct with its full ``hash`` and ``listing`` (truncated hash plus suffix)."""

    def build_struct(digest: Column) -> Column:
        listing = concat(substring(digest, 1, _NODE_DIGITS), suffix)
        return struct(digest.alias("hash"), listing.alias("listing"), *extra_fields)

    return let(_hash_node(level, content), build_struct)


def _build_parent_node(
    level: str, separator: str, children: Column, *extra_fields: Column
) -> Column:
    child_listings = concat_ws(separator, lit(""), children.listing)
    return _build_node(
        level, array_join(children.hash, ""), child_listings, *extra_fields
    )


def _split_sentences(text: Column) -> Column:
    """Split into sentences, using the 5x slower full-width punctuation pattern only if needed."""

    def split_on(terminators: str) -> Column:
        return regexp_extract_all(
            text, lit(_SENTENCE_PATTERN_TEMPLATE.format(terminators)), 0
        )

    has_full_width = reduce(or_, map(text.contains, _WIDE_STOPS))
    return when(has_full_width, split_on(_STOPS + _WIDE_STOPS)).otherwise(
        split_on(_STOPS)
    )


def _build_paragraph_node(text: Column) -> Column:
    leaves = transform(
        _split_sentences(text),
        lambda leaf: _build_node("sentence", leaf, F.length(leaf)),
    )
    ends_with_blank_line = (text.endswith("\n\n") | (text == "\r\n")).alias(
        "before_gap"
    )
    return let(
        leaves,
        lambda children: _build_parent_node(
            "paragraph", ",", children, ends_with_blank_line
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_hash_boundary = substring(paragraph.hash, 1, 1).isin(
            *_SECTION_BOUNDARY_DIGITS
        )
        is_last = index + 1 == array_size(paragraphs)
        return when(paragraph.before_gap | is_hash_boundary | is_last, index + 1)

    def build_section_node(children: Column) -> Column:
        return _build_parent_node("section", ":", children)

    def split_sections(ends: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return let(F.slice(paragraphs, start + 1, end - start), build_section_node)

        return transform(ends, slice_section)

    return let(array_compact(transform(paragraphs, get_section_end)), split_sections)


def _extract_sections(tree: ColumnOrName) -> Column:
    return regexp_extract_all(tree, lit(r"\|([^|]+)"), 1)


def _extract_paragraphs(section: ColumnOrName) -> Column:
    return regexp_extract_all(section, lit(":([^:]+)"), 1)


def _extract_leaves(listing: ColumnOrName) -> Column:
    """Return the leaves of a serialized tree or subtree, or an empty array for null."""
    return regexp_extract_all(coalesce(listing, lit("")), lit(",([0-9a-f]+)"), 1)


def _leaf_length(leaf: Column) -> Column:
    return substr(leaf, lit(_NODE_DIGITS + 1)).cast("bigint")


def _total_length(leaves: Column) -> Column:
    return aggregate(
        leaves, lit(0).cast("bigint"), lambda total, leaf: total + _leaf_length(leaf)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two node arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _children(parents: DataFrame, nodes: Column) -> DataFrame:
    return parents.select(
        "key", "change", "start", posexplode(nodes).alias("place", "node")
    )


def _placed(children: DataFrame, length: Column) -> DataFrame:
    """Replace the parent's ``start`` offset with each child's own, and add its ``end`` offset."""
    sibling_window = Window.partitionBy("key", "change", "start").orderBy("place")
    with_end = children.withColumn(
        "end", col("start") + F.sum(length).over(sibling_window)
    )
    return with_end.withColumn("start", col("end") - length)


def _get_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the occurrences of each node that exceed its count in the other version."""
    node_window = Window.partitionBy("key", "node")
    version_window = Window.partitionBy("key", "node", "change")
    other_version_count = count("*").over(node_window) - count("*").over(version_window)
    is_unmatched = (
        row_number().over(version_window.orderBy("start")) > other_version_count
    )
    return nodes.withColumn("lone", is_unmatched).filter("lone")
