"""Expressions over native messages: rows with ``user_message`` and ``system_message`` columns.

A row with a user message is a question; any other row is a reply. A reply is a tagged union stored
as a struct: its kind is its first non-null member, and the data and chart kinds nest another such
union, whose tag is the sub-kind. Expressions are built as SQL strings, which Spark parses in one call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    transform,
    when,
)

from askloom.functions.columns import item_count
from askloom.functions.names import dotted_name
from askloom.functions.text import preview_text

TEXT = "system_message.text"
DATA = "system_message.data"
CHART = "system_message.chart"
CITATION = "system_message.citation"
JOB = f"{DATA}.big_query_job"
RESULT = f"{DATA}.result"
MATCH = f"{DATA}.matched_query.example_query"
ERROR_TEXT = "system_message.error.text"

# Union members in precedence order, mapped to a small leaf field for nested column pruning. Parquet can
# tell from any leaf whether a struct is null, but Spark reads them all unless the query references one.
_UNIONS = {
    "system_message": {
        "text": "text_type",
        "data": "result.name",
        "schema": None,
        "chart": "query.data_result_name",
        "analysis": None,
        "error": None,
        "example_queries": None,
    },
    DATA: {
        "query": None,
        "generated_sql": None,
        "matched_query": "example_query.natural_language_question",
        "big_query_job": "location",
        "result": "name",
    },
    CHART: {"query": None, "result": "image.data"},
}


def _is_set_sql(union: str, member: str) -> str:
    """Build a SQL non-null check for a member. The leaf comparison only enables column pruning."""
    path = f"{union}.{member}"
    leaf = _UNIONS[union][member]
    return (
        f"({path} IS NOT NULL OR {path}.{leaf} <=> '')"
        if leaf
        else f"({path} IS NOT NULL)"
    )


def _is_first_set_sql(union: str, member: str) -> str:
    members = list(_UNIONS[union])
    preceding_null_checks = [
        f"NOT {_is_set_sql(union, other)}" for other in members[: members.index(member)]
    ]
    return " AND ".join([*preceding_null_checks, _is_set_sql(union, member)])


def _union_tag_sql(union: str) -> str:
    """Build a CASE expression that returns the name of the union's first non-null member."""
    branches = (
        f"WHEN {_is_set_sql(union, member)} THEN '{member}'"
        for member in _UNIONS[union]
    )
    return f"CASE {' '.join(branches)} END"


def _union_case_sql(union: str, values: Mapping[str, str | Mapping[str, str]]) -> str:
    """Build a CASE expression that selects from ``values`` by the union's first non-null member."""
    members = list(_UNIONS[union])
    branches = []
    for member in members[: max(map(members.index, values)) + 1]:
        path = f"{union}.{member}"
        value = values.get(member, "NULL")
        value_sql = value if isinstance(value, str) else _union_case_sql(path, value)
        branches.append(f"WHEN {path} IS NOT NULL THEN {value_sql}")
    return f"CASE {' '.join(branches)} END"


def case_by_kind(user: str = "NULL", **values: str | Mapping[str, str]) -> Column:
    """Select a value by message kind, given one SQL expression per kind.

    ``data`` and ``chart`` may be mappings keyed by sub-kind. Unspecified kinds evaluate to null.
    """
    return expr(
        f"IF(user_message IS NULL, {_union_case_sql('system_message', values)}, {user})"
    )


def is_question() -> Column:
    """Return whether the row is a user message."""
    return expr("user_message IS NOT NULL")


def is_reply(kind: str | None = None, sub_kind: str | None = None) -> Column:
    """Return whether the row is a reply, optionally of the given kind and sub-kind. Never null."""
    conditions = ["user_message IS NULL"]
    if kind:
        conditions.append(_is_first_set_sql("system_message", kind))
    if kind == "text" and sub_kind:
        conditions.append(f"{TEXT}.text_type <=> '{sub_kind}'")
    elif sub_kind:
        conditions.append(_is_first_set_sql(f"system_message.{kind}", sub_kind))
    return expr(" AND ".join(conditions))


def is_answer() -> Column:
    """Return whether the row is a final response."""
    return is_reply("text", "FINAL_RESPONSE")


def is_match() -> Column:
    """Return whether the row reports that a verified query was used."""
    return is_reply("data", "matched_query")


def is_generated_sql() -> Column:
    """Return whether the row contains SQL generated by the service."""
    return is_reply("data", "generated_sql")


def is_job() -> Column:
    """Return whether the row reports a BigQuery job."""
    return is_reply("data", "big_query_job")


def is_result() -> Column:
    """Return whether the row contains a result set."""
    return is_reply("data", "result")


def kind() -> Column:
    """Return the message kind: ``user``, the reply's kind, or ``unknown``."""
    return expr(
        f"IF(user_message IS NULL, nvl({_union_tag_sql('system_message')}, 'unknown'), 'user')"
    )


def sub_kind() -> Column:
    """Return the text type, the data or chart tag, or the first JSON key of a schema or analysis."""
    return case_by_kind(
        text=f"{TEXT}.text_type",
        data=_union_tag_sql(DATA),
        chart=_union_tag_sql(CHART),
        schema="get(json_object_keys(system_message.schema), 0)",
        analysis="get(json_object_keys(system_message.analysis), 0)",
    )


def event_type() -> Column:
    """Return the reply's kind, or ``kind/sub_kind`` for text and data; null if unknown."""
    suffix = case_by_kind(
        text=f"coalesce({TEXT}.text_type, 'None')",
        data=f"coalesce({_union_tag_sql(DATA)}, 'None')",
    )
    return concat(
        expr(_union_tag_sql("system_message")), concat_ws("/", lit(""), suffix)
    )


def concat_text_parts(separator: str) -> Column:
    """Concatenate the non-null parts of a text reply; empty string if there are none."""
    return concat_ws(separator, f"{TEXT}.parts")


def preview() -> Column:
    """Return a preview of the reply's text, SQL, chart title or error; null for other replies."""
    content = case_by_kind(
        text=f"concat_ws(' | ', {TEXT}.parts)",
        data={
            "generated_sql": f"{DATA}.generated_sql",
            "matched_query": f"coalesce({MATCH}.sql_query, '')",
        },
        chart={
            "result": f"coalesce(get_json_object({CHART}.result.vega_config, '$.title'), '')"
        },
        error=f"coalesce({ERROR_TEXT}, '')",
    )
    return preview_text(content)


def name() -> Column:
    """Return the reply's identifier: its matched question, job id, result name or chart source."""
    return case_by_kind(
        data={
            "matched_query": f"{MATCH}.natural_language_question",
            "big_query_job": f"{JOB}.job_id",
            "result": f"{RESULT}.name",
        },
        chart={"query": f"{CHART}.query.data_result_name"},
    )


def sql_text() -> Column:
    """Return the reply's generated or matched SQL verbatim; null for other messages."""
    return case_by_kind(
        data={
            "generated_sql": f"{DATA}.generated_sql",
            "matched_query": f"{MATCH}.sql_query",
        }
    )


def result_rows() -> Column:
    """Return the row count of a result message."""
    return item_count(f"{RESULT}.data")


def datasource_names() -> Column:
    """Return a query message's fully qualified table names, with null for non-table sources."""
    return transform(f"{DATA}.query.datasources.bigquery_table_reference", dotted_name)


def event_fields() -> list[Column]:
    """Return the fields of a reply's compact event. ``preview`` still holds the untruncated text."""
    content = case_by_kind(
        text=f"concat_ws(' | ', {TEXT}.parts)", error=f"coalesce({ERROR_TEXT}, '')"
    )
    has_job, has_result = is_job(), is_result()
    return [
        event_type().alias("type"),
        content.alias("preview"),
        when(has_job, col(f"{JOB}.job_id")).alias("job_id"),
        when(has_job, col(f"{JOB}.location")).alias("location"),
        when(has_result, col(f"{RESULT}.name")).alias("name"),
        when(has_result, result_rows()).alias("rows"),
    ]


def source_type(source: Column) -> Column:
    """Return a citation source's type: the name of its first non-null member."""
    members = ("uri", "example_query", "glossary_term")
    return coalesce(*(when(source[member].isNotNull(), member) for member in members))
