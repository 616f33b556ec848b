"""Expressions that format native messages as short, human-readable summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    expr,
    get_json_object,
    lit,
    transform,
    when,
    zeroifnull,
)

from askloom.functions import messages as msg
from askloom.functions.columns import ColumnOrName, item_count
from askloom.functions.text import format_template, preview_text

# Templates for the text after the summary header, keyed by reply kind and sub-kind.
_SUMMARY_TEMPLATES = {
    ("text", "FOLLOWUP_QUESTIONS"): ": {parts} suggested{suggestions}",
    ("text", None): ": {text}",
    ("data", "query"): ": reads {tables}",
    ("data", "generated_sql"): ": {generated_sql}",
    ("data", "matched_query"): ": {matched_question} is answered by {matched_sql}",
    ("data", "big_query_job"): ": {job_id} runs in {location}",
    ("data", "result"): ": {result_name} with row count {rows} and fields {columns}",
    ("chart", "query"): ": draws {charted_name}",
    (
        "chart",
        "result",
    ): ": {mark} chart titled {title}, with a {image_bytes}-byte image",
    ("error", None): ": {error}",
}
_QUESTION_TEMPLATE = ": {text}"
_SUGGESTION_TEMPLATE = "\n  next: {text}"
_SOURCE_TEMPLATE = "\n  source {id} is {title}, of kind {source_type}"
_ANCHOR_TEMPLATE = "\n  bytes {start} to {end} rest on {ids}"


def head() -> Column:
    """Format the summary header from the message's group id and label, e.g. ``[grp 0] DATA/result``."""
    prefixes = {
        kind: f"'{kind.upper()}/'"
        for kind in ("text", "data", "schema", "chart", "analysis")
    }
    label = coalesce(
        concat(msg.case_by_kind(**prefixes), coalesce(msg.sub_kind(), lit("None"))),
        msg.case_by_kind(
            user="'QUESTION'", error="'ERROR'", example_queries="'EXAMPLE_QUERIES'"
        ),
        lit("<unknown kind: None>"),
    )
    return format_template(
        "[grp {id}] {label}", id=zeroifnull("system_message.group_id"), label=label
    )


def details() -> Column:
    """Format the summary body, with an extra line per suggestion, citation source and anchor."""
    values = _fill_nulls(_values())
    first_line = when(
        msg.is_question(),
        _format_line(_QUESTION_TEMPLATE, text=preview_text("user_message.text")),
    )
    for kinds, template in _SUMMARY_TEMPLATES.items():
        first_line = first_line.when(
            msg.is_reply(*kinds), format_template(template, **values)
        )
    return concat_ws("", first_line, _format_citations())


def _values() -> dict[str, Column]:
    suggestions = transform(
        f"{msg.TEXT}.parts",
        lambda part: _format_line(_SUGGESTION_TEMPLATE, text=preview_text(part)),
    )
    columns_sql = (
        f"transform({msg.RESULT}.schema.fields, f -> concat_ws(':', f.name, f.type_))"
    )
    vega_config = f"{msg.CHART}.result.vega_config"
    return {
        "parts": item_count(f"{msg.TEXT}.parts").cast("string"),
        "suggestions": concat_ws("", suggestions),
        "text": preview_text(msg.concat_text_parts(" | ")),
        "tables": _format_preview_list(msg.datasource_names()),
        "generated_sql": preview_text(f"{msg.DATA}.generated_sql"),
        "matched_question": _quote_preview(f"{msg.MATCH}.natural_language_question"),
        "matched_sql": _quote_preview(f"{msg.MATCH}.sql_query"),
        "job_id": preview_text(f"{msg.JOB}.job_id"),
        "location": preview_text(f"{msg.JOB}.location"),
        "result_name": _quote_preview(f"{msg.RESULT}.name"),
        "rows": msg.result_rows().cast("string"),
        "columns": _format_preview_list(expr(columns_sql)),
        "charted_name": _quote_preview(f"{msg.CHART}.query.data_result_name"),
        "mark": _quote_preview(get_json_object(vega_config, "$.mark")),
        "title": _quote_preview(get_json_object(vega_config, "$.title")),
        "image_bytes": expr(
            f"string(zeroifnull(length({msg.CHART}.result.image.data)))"
        ),
        "error": preview_text(msg.ERROR_TEXT),
    }


def _format_citations() -> Column:
    def format_source(source: Column) -> Column:
        return _format_line(
            _SOURCE_TEMPLATE,
            id=_quote_preview(source["id"]),
            source_type=_quote_preview(msg.source_type(source)),
            title=_quote_preview(source["title"]),
        )

    def format_anchor(anchor: Column) -> Column:
        start, end = (
            zeroifnull(anchor[f"{bound}_offset_bytes"]).cast("string")
            for bound in ("start", "end")
        )
        return _format_line(
            _ANCHOR_TEMPLATE,
            start=start,
            end=end,
            ids=_format_preview_list(anchor["source_ids"]),
        )

    source_lines = transform(f"{msg.CITATION}.sources", format_source)
    anchor_lines = transform(
        f"{msg.CITATION}.anchors.text_message_anchor", format_anchor
    )
    return when(
        item_count(f"{msg.CITATION}.sources") > 0,
        concat_ws("", source_lines, anchor_lines),
    )


def _fill_nulls(values: Mapping[str, Column]) -> dict[str, Column]:
    return {name: coalesce(value, lit("None")) for name, value in values.items()}


def _format_line(template: str, **values: Column) -> Column:
    return format_template(template, **_fill_nulls(values))


def _quote_preview(text: ColumnOrName) -> Column:
    """Wrap a preview in single quotes, or double quotes if the text contains an apostrophe."""
    quote = when(contains(text, lit("'")), '"').otherwise("'")
    return concat(quote, preview_text(text), quote)


def _format_preview_list(texts: Column) -> Column:
    return coalesce(array_join(transform(texts, _quote_preview), ", ", "None"), lit(""))
