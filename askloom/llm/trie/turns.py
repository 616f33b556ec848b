"""Store conversations as prefix products, so they can be spliced without reading their text.

A *prefix* row represents a conversation's leading turns. It holds ``conv_id``, the products
including (``upto``) and excluding (``before``) the last of those turns, and that turn's
``turn_ref``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    max_by,
    octet_length,
    regexp_count,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from askloom.llm.trie.products import Monoid
from askloom.operators.joins import join_narrow_table, lookup
from askloom.operators.ordered import with_sort_index, running
from askloom.sources.workspace import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Every row carries a reference, so the hash is truncated. Collisions are checked explicitly.
_REFERENCE_BYTES = 16


class TurnStore:
    """A content-addressed store of the turns in ``conversations`` and their prefixes.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and then text. A null role
    or text is treated as empty, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` and extra columns are ignored. Text of any length is hashed map-side; only tied or
    duplicate turns have their text shuffled. Numbering and running totals are computed in blocks,
    so a conversation may have any number of turns.
    """

    def __init__(self, conversations: DataFrame) -> None:
        self._turns = conversations.selectExpr(
            "bigint(conv_id) AS conv_id",
            "turn",
            "coalesce(string(role), '') AS role",
            "coalesce(string(text), '') AS text",
        ).filter("conv_id IS NOT NULL")
        self._numbered = self._number_turns()
        self._check_references()

    def conversation_ids(self) -> DataFrame:
        """Return the distinct ``conv_id`` values."""
        return self._numbered.filter("position = 0").select("conv_id")

    def contents(self) -> DataFrame:
        """Return the ``role`` and ``text`` for each ``turn_ref``."""
        return self._turns.select(_turn_content_hash(), "role", "text").distinct()

    def prefixes(self, monoid: Monoid) -> DataFrame:
        """Return one prefix row per turn."""
        term = monoid.term(col("turn_ref"), col("words"), col("position"))
        terms = self._numbered.withColumns(term.as_columns("own"))
        current = monoid.stored("own")
        totals = running(
            terms, ["conv_id"], "position", totals=current.as_columns("sum")
        )
        upto = monoid.stored("sum")
        lanes = [total - last for total, last in zip(upto.lanes, current.lanes)]
        before = upto._replace(
            turns=upto.turns - 1, words=upto.words - current.words, lanes=lanes
        )
        product_cols = monoid.reduced(upto).as_columns("upto")
        product_cols |= monoid.reduced(before).as_columns("before")
        return totals.withColumns(product_cols).select(
            "conv_id", "turn_ref", *product_cols
        )

    def _number_turns(self) -> DataFrame:
        """Compute each turn's zero-based ``position``, ``turn_ref`` and ``words`` count."""
        keyed_turns = self._turns.withColumn("slot", xxhash64("conv_id", "turn"))
        ties = keyed_turns.groupBy("slot").count().filter("count > 1")
        turn_metadata = join_narrow_table(keyed_turns, ties, "slot", "left").select(
            "conv_id",
            "turn",
            when(isnotnull("count"), struct("role", "text")).alias("tie"),
            _turn_content_hash(),
            regexp_count("text", lit(_WORD_PATTERN)).alias("words"),
        )
        # The last key is a salt that spreads duplicate rows across the sort's range partitions.
        sort_keys = ["conv_id", "turn", "tie", "copy"]
        turns = stage(turn_metadata.withColumn("copy", spark_partition_id()), "turns")
        turns = with_sort_index(turns, sort_keys, "rank").select(
            "conv_id", "rank", "turn_ref", "words"
        )
        numbered_turns = running(
            turns,
            ["conv_id"],
            "rank",
            totals={"position": lit(1)},
            include_current=False,
        )
        return stage(numbered_turns.drop("rank", "block"), "numbered_turns")

    def _check_references(self) -> None:
        """Detect hash collisions by comparing turns with the same reference byte for byte."""
        ref_hash = xxhash64("turn_ref").alias("short")
        duplicate_hashes = (
            self._numbered.groupBy(ref_hash).count().filter("count > 1").select("short")
        )
        turns = self._turns.select(_turn_content_hash(), "role", "text").withColumn(
            "short", ref_hash
        )
        variants = (
            join_narrow_table(turns, duplicate_hashes, "short", "left_semi")
            .distinct()
            .groupBy("turn_ref")
        )
        if not variants.count().filter("count > 1").isEmpty():
            raise RuntimeError("Two different turns have the same reference")


def splice_prefixes(
    prefixes: DataFrame, splices: DataFrame, monoid: Monoid
) -> DataFrame:
    """Return prefix rows with each spliced conversation's leading turns replaced by its base's.

    ``splices`` has at most one row per ``conv_id``, with a ``base_id`` and a turn count ``head``.
    The result is up to ``head`` leading turns of the base, followed by the conversation's own turns
    after its first ``head``. Conversations without a splice are unchanged.
    """
    active_splices = splices.filter("head > 0").select("conv_id", "base_id", "head")
    base_keys = active_splices.selectExpr(
        "conv_id AS taker",
        "base_id AS conv_id",
        "explode(sequence(1L, head)) AS upto_turns",
    )
    (max_head,) = active_splices.agg(zeroifnull(F.max("head"))).first()
    head_prefixes = prefixes.filter(col("upto_turns") <= max_head)
    base_prefixes = lookup(base_keys, head_prefixes, ["conv_id", "upto_turns"], "inner")
    heads = base_prefixes.withColumn("conv_id", col("taker")).select(prefixes.columns)

    upto = monoid.stored("upto")
    new_heads = heads.groupBy("conv_id").agg(
        *(
            max_by(column, "upto_turns").alias(name)
            for name, column in upto.as_columns("new").items()
        )
    )
    splice_points = (
        active_splices.selectExpr("conv_id", "head", "head AS upto_turns")
        .join(head_prefixes, ["conv_id", "upto_turns"], "left")
        .withColumns(upto.as_columns("old"))
        .select("conv_id", "head", *monoid.column_names("old"))
        .join(new_heads, "conv_id", "left")
    )
    tails = lookup(prefixes, splice_points, ["conv_id"]).filter(
        "upto_turns > zeroifnull(head)"
    )
    for name in ("upto", "before"):
        suffix = monoid.after(monoid.stored("old"), monoid.stored(name))
        tails = tails.withColumns(
            monoid.joined(monoid.stored("new"), suffix).as_columns(name)
        )
    return heads.unionByName(tails.select(prefixes.columns))


def _turn_content_hash() -> Column:
    """Return a turn's content hash. A length prefix makes the role/text boundary unambiguous."""
    content = concat_ws(":", octet_length("role"), "role", "text")
    return substring(unhex(sha2(content, 256)), 1, _REFERENCE_BYTES).alias("turn_ref")
