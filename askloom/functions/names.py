"""Expressions for fully qualified table names and slash-separated resource names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    when,
)

from askloom.functions.columns import ColumnOrName, as_column
from askloom.functions.text import null_if_empty

DEFAULT_LOCATION = "global"
TABLE_ID_COLUMNS = ("project_id", "dataset_id", "table_id")
TABLE_NAME_PATTERN = r"\A[^.]+\.[^.]+\.[^.]+\z"
_CONVERSATION_PATTERN = r"\Aprojects/([^/]+)/locations/([^/]+)/conversations/([^/]+)\z"


def dotted_name(table: ColumnOrName) -> Column:
    """Build ``project.dataset.table`` from a struct of the three ids; null if any id is null."""
    project_id, dataset_id, table_id = (
        as_column(table)[column] for column in TABLE_ID_COLUMNS
    )
    return concat(project_id, lit("."), dataset_id, lit("."), table_id)


def valid_table_name(name: ColumnOrName) -> Column:
    """Return the name if it has exactly three non-empty parts, otherwise null."""
    name = as_column(name)
    return when(name.rlike(TABLE_NAME_PATTERN), name)


def table_ids(name: ColumnOrName) -> list[Column]:
    """Split a table name into project_id, dataset_id and table_id columns; null if invalid."""
    parts = split(valid_table_name(name), r"\.")
    return [
        get(parts, index).alias(column) for index, column in enumerate(TABLE_ID_COLUMNS)
    ]


def quoted_table_names(sql: ColumnOrName) -> Column:
    """Extract backtick-quoted three-part table names from a SQL string."""
    identifiers = regexp_extract_all(sql, lit("`([^`]*)`"), 1)
    return F.filter(identifiers, lambda name: name.rlike(TABLE_NAME_PATTERN))


def resource_name(**ids: ColumnOrName) -> Column:
    """Build a resource path such as ``projects/P/locations/L``; null if any id is null."""
    parts = []
    for collection, identifier in ids.items():
        parts += [lit(f"/{collection}/" if parts else f"{collection}/"), identifier]
    return concat(*parts)


def agent_name(
    project: ColumnOrName, location: ColumnOrName, agent: ColumnOrName
) -> Column:
    """Build an agent's resource name, using the default location if ``location`` is null."""
    location = coalesce(location, lit(DEFAULT_LOCATION))
    return resource_name(projects=project, locations=location, dataAgents=agent)


def conversation_name(project: ColumnOrName, conv_id: ColumnOrName) -> Column:
    """Build the resource name of a server-side conversation in the default location."""
    return resource_name(
        projects=project, locations=lit(DEFAULT_LOCATION), conversations=conv_id
    )


def conversation_ids(name: ColumnOrName) -> list[Column]:
    """Parse a conversation name into project_id, location_id and conv_id; null if malformed."""
    return [
        null_if_empty(regexp_extract(name, _CONVERSATION_PATTERN, group)).alias(column)
        for group, column in enumerate(
            ("project_id", "location_id", "conv_id"), start=1
        )
    ]


def table_resource(name: ColumnOrName) -> Column:
    """Convert a table name to the resource path used in grants; null unless it has three parts."""
    parts = split(name, r"\.")
    project, dataset, table = (get(parts, index) for index in range(3))
    path = resource_name(projects=project, datasets=dataset, tables=table)
    return when(array_size(parts) == 3, path)


def enclosing_scopes(resource: ColumnOrName) -> Column:
    """Return the resource path and all ancestor paths from which it can inherit a grant."""
    parts = split(resource, "/")
    return transform(
        parts, lambda _, depth: array_join(F.slice(parts, 1, depth + 1), "/")
    )
