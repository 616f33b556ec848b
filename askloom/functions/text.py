"""String expressions for whitespace handling, previews, question matching and SQL extraction."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split_part,
    substring,
    trim,
    try_divide,
    try_validate_utf8,
    when,
)

from askloom.functions.columns import ColumnOrName

# Unicode whitespace plus the separators U+001C to U+001F, as a string and as a regex.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_PATTERN = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"

# Matches any run of whitespace except a single ASCII space, which needs no replacement.
_COLLAPSIBLE_WHITESPACE_PATTERN = (
    f"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<! ))"
)

# Maximum preview length in decoded replies and summaries, in code points.
PREVIEW_LENGTH = 140


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _COLLAPSIBLE_WHITESPACE_PATTERN, " "))


def preview_text(text: ColumnOrName, limit: int = PREVIEW_LENGTH) -> Column:
    """Collapse whitespace and truncate to ``limit`` code points, ending in an ellipsis if truncated."""
    return regexp_replace(
        collapse_whitespace(text), rf"\A(.{{{limit - 1}}}).{{2,}}", "$1…"
    )


def format_template(template: str, **values: Column) -> Column:
    """Replace each ``{field}`` in the template with the given value, or the column of that name.

    The result is null if any field is null.
    """
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(values.get(field, field))
    return concat(*parts)


def normalize_question(text: ColumnOrName) -> Column:
    """Lowercase a question and collapse its whitespace for matching; null if blank."""
    return null_if_empty(lower(collapse_whitespace(text)))


def word_tokens(text: ColumnOrName) -> Column:
    """Split the text into distinct lowercase alphanumeric tokens."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def token_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays of distinct tokens; 0 if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    union_size = array_size(left) + array_size(right) - intersection_size
    return coalesce(try_divide(intersection_size, union_size), lit(0.0))


def get_label_part(label: ColumnOrName, position: int, separator: str = "::") -> Column:
    """Return the trimmed part of a delimited label at the 1-based ``position``; null if empty."""
    return null_if_empty(trim(split_part(label, lit(separator), lit(position))))


def extract_sql(text: ColumnOrName) -> Column:
    """Extract SQL from plain text, an "Executing: " line or a code fence; null if empty."""
    trim_chars = lit(string.whitespace)
    without_prefix = regexp_replace(btrim(text, trim_chars), r"\AExecuting: ", "")
    without_fence = regexp_replace(without_prefix, r"(?s)\A```(?:sql)?(.*)```\z", "$1")
    return null_if_empty(btrim(without_fence, trim_chars))


def substring_by_bytes(text: Column, start: Column, end: Column) -> Column:
    """Return the substring in the 0-based UTF-8 byte range ``[start, end)``.

    The result is null if the range is out of bounds or splits a multibyte character.
    """
    in_bounds = start.between(0, end) & (end <= octet_length(text))
    byte_slice = substring(text.cast("binary"), start + 1, end - start)
    return when(in_bounds, try_validate_utf8(byte_slice.cast("string")))
