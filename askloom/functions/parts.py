"""Expressions over an envelope's parts: structs of ``subtype``, ``text`` and a ``data`` map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from askloom.functions.columns import ColumnOrName, as_column
from askloom.functions.text import null_if_empty, preview_text

# Keys that identify a part's data as a table reference.
_TABLE_KEYS = ("projectId", "datasetId", "tableId")
_MISSING = "None"


def table_name(part: Column) -> Column:
    """Build a fully qualified table name from a part's data; null if any id is missing."""
    project, dataset, table = (part["data"][key] for key in _TABLE_KEYS)
    return concat(project, lit("."), dataset, lit("."), table)


def first_part(parts_column: str, subtype: str) -> Column:
    """Return the first part with the given subtype in the array ``parts_column``, or null."""
    return expr(f"get(filter({parts_column}, part -> part.subtype = '{subtype}'), 0)")


def describe_part(part: ColumnOrName) -> Column:
    """Return a display string for a part: its text, table name, job details, or ``(empty)``.

    Unrecognised data yields null. Data is classified by which keys are present, not by their values.
    """
    part = as_column(part)
    data = part["data"]
    keys = map_keys(part["data"])

    def get_display_value(key: str) -> Column:
        return coalesce(data[key], lit(_MISSING))

    is_table = array_size(array_intersect(keys, lit(list(_TABLE_KEYS)))) == len(
        _TABLE_KEYS
    )
    job_description = format_string(
        "job_id=%s location=%s",
        get_display_value("jobId"),
        get_display_value("location"),
    )
    data_description = (
        when(is_table, concat_ws(".", *map(get_display_value, _TABLE_KEYS)))
        .when(array_contains(keys, "jobId"), job_description)
        .when(array_size(keys) > 0, None)
        .otherwise("(empty)")
    )
    return coalesce(preview_text(null_if_empty(part["text"])), data_description)


def preview_data(part: str) -> Column:
    """Return a preview of the data map in column ``part`` as ``key=value`` pairs."""
    pairs_sql = f"transform(map_entries({part}.data), m -> m.key || '=' || nvl(m.value, '{_MISSING}'))"
    return preview_text(expr(f"array_join({pairs_sql}, ' ')"))


def extract_markdown_table_lines(text: ColumnOrName) -> Column:
    """Extract Markdown table lines from the text: header, separator, then data rows."""
    return regexp_extract_all(text, lit(r"(?md)^\|.*"), 0)


def parse_markdown_row(line: ColumnOrName) -> Column:
    """Split a row on unescaped pipes into trimmed cells, unescaping ``\\_`` and ``\\|``."""
    tokens = split(line, r"(?<!\\)\|")
    cells = F.slice(tokens, 2, array_size(tokens) - 2)
    return transform(cells, lambda cell: regexp_replace(trim(cell), r"\\([_|])", "$1"))
