"""Table metadata and vocabulary for interpreting questions, hand-written or inferred from data."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import AtomicType, BinaryType, NumericType, StringType

from askloom.functions.numbers import safe_number
from askloom.operators.links import ForeignKey
from askloom.sources.bindings import (
    Bindings,
    normalize_column_names,
    quoted,
    row_noun,
    scan_table,
)
from askloom.sources.workspace import run_concurrently

# Matches words, excluding placeholders for missing numbers such as "n/a" or "null".
_WORD_PATTERN = (
    r"(?i)\A(?! *(?:n/?a|nan|null|none|unknown|inf|infinity) *\z)(?:\p{L}|.*\p{L}{2})"
)
_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

# The chain of foreign keys that joins one table to another.
JoinPath = tuple[ForeignKey, ...]


@dataclass(frozen=True)
class TableGuide:
    """A table's queryable columns and the vocabulary used to refer to them.

    ``dimensions`` are the string columns searched for values that a question mentions. ``measures``
    hold numbers, which are parsed from strings unless the column is listed in ``typed``.
    ``others``, such as flags, only support grouping; those in ``dates`` can also be grouped by
    calendar period. ``nouns`` are the terms for a row, ``glossary`` maps columns to synonyms, and
    ``paraphrases`` maps domain-specific phrases to standard wording. Values in ``placeholders``
    are ignored when resolving logged follow-ups.
    """

    name: str
    dimensions: Sequence[str]
    measures: Sequence[str]
    typed: Sequence[str] = ()
    others: Sequence[str] = ()
    nouns: Sequence[str] = ()
    glossary: Mapping[str, Sequence[str]] = field(default_factory=dict)
    paraphrases: Mapping[str, str] = field(default_factory=dict)
    placeholders: Sequence[str] = ()
    dates: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """All queryable column names, deduplicated."""
        return list(dict.fromkeys([*self.dimensions, *self.measures, *self.others]))

    def phrases(self, column: str) -> list[str]:
        """Return the column name and its synonyms."""
        return [column, *self.glossary.get(column, ())]


@dataclass(frozen=True)
class Context:
    """Guides for the queryable tables, keyed by name, and the foreign keys between the tables."""

    guides: Mapping[str, TableGuide]
    links: Sequence[ForeignKey] = ()

    def routes(self, start: str, visited: Collection[str] = ()) -> dict[JoinPath, str]:
        """Map each acyclic join path from ``start``, including the empty one, to its end table."""
        paths: dict[JoinPath, str] = {(): start}
        for fk in self.links:
            if fk.table == start and fk.target not in visited:
                subpaths = self.routes(fk.target, {*visited, start})
                paths |= {(fk, *path): end for path, end in subpaths.items()}
        return paths

    def key_of(self, table: str) -> str | None:
        """Return the key column that other tables reference, if any."""
        return next((fk.key for fk in self.links if fk.target == table), None)

    def label_of(self, table: str) -> str | None:
        """Return the column that labels a row in an answer: the name column, or else the key."""
        guide = self.guides[table]
        name_cols = (
            column for column in guide.dimensions if "name" in guide.phrases(column)
        )
        return next(name_cols, self.key_of(table))


def discover_context(
    spark: SparkSession,
    tables: Bindings,
    foreign_keys: Sequence[ForeignKey] = (),
    guides: Sequence[TableGuide] = (),
) -> Context:
    """Build a context for the bound tables, inferring a guide for any not covered by ``guides``."""
    guides_by_name = {guide.name: guide for guide in guides}

    def get_guide(name: str) -> TableGuide:
        return guides_by_name.get(name) or discover_guide(
            name, scan_table(spark, name, tables)
        )

    resolved_guides = run_concurrently(
        spark, *(partial(get_guide, name) for name in tables)
    )
    return Context(dict(zip(tables, resolved_guides)), foreign_keys)


def discover_guide(name: str, df: DataFrame) -> TableGuide:
    """Infer a guide from a table's name, its schema and a single scan of its string columns.

    A string column is also a measure unless it has no numeric values and mostly contains words.
    Columns can be referenced without their common prefix and without the table's row noun.
    """

    def is_non_numeric_text(column: str) -> Column:
        mostly_words = count_if(col(column).rlike(_WORD_PATTERN)) * 2 > count(column)
        return mostly_words & (count(safe_number(column)) == 0)

    types = {field.name: field.dataType for field in df.schema}
    string_cols = [
        column for column, dtype in types.items() if isinstance(dtype, StringType)
    ]
    numeric_cols = [
        column for column, dtype in types.items() if isinstance(dtype, NumericType)
    ]
    atomic_cols = (
        column for column, dtype in types.items() if isinstance(dtype, AtomicType)
    )
    groupable_cols = (column for column in atomic_cols if types[column] != BinaryType())
    text_flags = (
        df.agg(*(is_non_numeric_text(quoted(column)) for column in string_cols)).first()
        if string_cols
        else ()
    )
    noun = row_noun(name)
    return TableGuide(
        name,
        dimensions=string_cols,
        measures=[
            *numeric_cols,
            *(
                column
                for column, is_text in zip(string_cols, text_flags)
                if not is_text
            ),
        ],
        typed=numeric_cols,
        others=[
            column
            for column in groupable_cols
            if column not in string_cols + numeric_cols
        ],
        dates=[column for column, dtype in df.dtypes if dtype in _DATE_TYPES],
        nouns=[noun],
        glossary={
            column: [normalized, normalized.removeprefix(noun).strip("_")]
            for column, normalized in normalize_column_names(df.columns).items()
        },
    )
