"""Substring join between search texts and cell values that avoids comparing every pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    contains,
    explode,
    format_string,
    least,
    length,
    lit,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from askloom.operators.joins import lookup, tiled_join
from askloom.sources.workspace import stage

# Up to this many texts are tested against each cell map-side, so only matches are shuffled.
MAX_TESTED_TEXTS = 64

_GRAM_LENGTH = 6


def join_on_substring(
    cells: DataFrame, search_texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join distinct ``cells`` rows to ``search_texts`` on ``keys`` where ``value`` contains ``text``.

    Above ``MAX_TESTED_TEXTS`` texts, each is looked up by its q-gram that occurs in the fewest
    cells. Texts are compared exactly and must not be empty.
    """
    search_texts = search_texts.select(*keys, "text").distinct()
    collected_texts = [
        text
        for (text,) in search_texts.select("text").distinct().take(MAX_TESTED_TEXTS + 1)
    ]
    if len(collected_texts) <= MAX_TESTED_TEXTS:
        matched_texts = F.filter(
            lit(collected_texts).cast("array<string>"),
            lambda text: contains("value", text),
        )
        matches = cells.withColumn("text", explode(matched_texts)).distinct()
        return lookup(matches, search_texts, [*keys, "text"], "left_semi")

    gram_key = [*keys, "gram"]
    search_texts = search_texts.withColumn(
        "width", least(length("text"), lit(_GRAM_LENGTH))
    )
    search_grams = stage(
        search_texts.select(*keys, "text", _explode_qgrams("text")), "wanted_grams"
    )
    widths = [width for (width,) in search_texts.select("width").distinct().collect()]
    cell_grams = cells.distinct().withColumn("width", explode(lit(widths)))
    cell_grams = cell_grams.select(*cells.columns, _explode_qgrams("value"))
    postings = stage(
        lookup(
            cell_grams, search_grams.select(gram_key).distinct(), gram_key, "left_semi"
        ),
        "postings",
    )
    gram_counts = lookup(search_grams, postings.groupBy(gram_key).count(), gram_key)
    frequency_order = struct(zeroifnull("count"), "gram")
    rarest_grams = gram_counts.groupBy(*keys, "text").agg(
        F.min(frequency_order)["gram"].alias("gram")
    )
    return (
        tiled_join(postings, rarest_grams, gram_key)
        .filter("contains(value, text)")
        .drop("gram")
    )


def _explode_qgrams(column: str) -> Column:
    pattern = format_string("(?s)(?=(.{%d}))", "width")
    return explode(array_distinct(regexp_extract_all(column, pattern, 1))).alias("gram")
