"""Explode the citations, result sets and charts nested in messages into long-format tables.

Messages are deduplicated before exploding, while each is still a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    replace,
    try_variant_get,
)

from askloom.functions import messages as msg
from askloom.functions.columns import explode_with_position
from askloom.functions.json_text import variant_number, variant_text, with_json
from askloom.functions.parts import extract_markdown_table_lines, parse_markdown_row
from askloom.functions.text import substring_by_bytes
from askloom.operators.transports import ENVELOPE_PLACE, NATIVE_PLACE, PLACE
from askloom.schemas import CHART, MESSAGE_KEY
from askloom.sources.responses import read_parts

RESULT_KEY = (*PLACE, "part_no")


def resolve_citations(messages: DataFrame) -> DataFrame:
    """Return one row per source id of each anchor, resolved against the same reply's sources."""
    anchors = _explode_anchors(messages, col(f"{msg.CITATION}.sources"))
    references = explode_with_position(
        anchors, "anchor.source_ids", "ref_no", "source_id"
    )
    source = expr(
        "get(sources, CAST(array_position(sources.id, source_id) AS int) - 1)"
    )
    return references.withColumn("source", source).select(
        *MESSAGE_KEY,
        "anchor_no",
        "ref_no",
        "source_id",
        isnotnull("source").alias("found"),
        msg.source_type(col("source")).alias("source_type"),
        "source.title",
    )


def citation_spans(messages: DataFrame) -> DataFrame:
    """Extract the text that each anchor cites, a byte range of the reply's first text part."""
    spans = _explode_anchors(
        messages, expr(f"get({msg.TEXT}.parts, 0) AS answer")
    ).selectExpr(
        *MESSAGE_KEY,
        "anchor_no",
        "coalesce(anchor.start_offset_bytes, 0) AS start_byte",
        "coalesce(anchor.end_offset_bytes, 0) AS end_byte",
        "answer",
    )
    cited_text = substring_by_bytes(col("answer"), col("start_byte"), col("end_byte"))
    return spans.withColumn("cited_text", cited_text).drop("answer")


def explode_result_cells(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each logged result into one row per cell.

    Column positions follow the result schema's field list, not the key order of each row.
    """
    results = messages.filter(msg.is_result()).select(
        *MESSAGE_KEY, *extra_columns, msg.RESULT
    )
    tables = results.dropDuplicates(MESSAGE_KEY).selectExpr(
        *MESSAGE_KEY,
        *extra_columns,
        "result.name",
        "result.data",
        "result.schema.fields",
    )
    cells = explode_with_position(
        explode_with_position(tables, "data", "row_no", "row"),
        "fields",
        "col_no",
        "field",
    )
    return cells.selectExpr(
        *MESSAGE_KEY,
        *extra_columns,
        "row_no",
        "col_no",
        "name AS result_name",
        "field.name AS column_name",
        "field.type_ AS column_type",
        "row[field.name] AS value",
    )


def explode_markdown_cells(parts: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each part's Markdown table into one row per cell. The header defines the columns."""
    key = ("response_id", "envelope_no", "part_no", *extra_columns)
    texts = parts.select(*key, "part.text").distinct()
    tables = texts.select(
        *key, extract_markdown_table_lines("text").alias("lines")
    ).select(
        *key,
        parse_markdown_row(get("lines", 0)).alias("header"),
        expr("slice(lines, 3, array_size(lines)) AS data_lines"),
    )
    rows = explode_with_position(tables, "data_lines", "row_no", "line").withColumn(
        "cells", parse_markdown_row("line")
    )
    return explode_with_position(rows, "header", "col_no", "column_name").selectExpr(
        *key,
        "row_no",
        "col_no",
        "column_name",
        "get(cells, CAST(col_no AS int)) AS value",
    )


def extract_logged_cells(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Union both transports' cells, each with its result's position, request and ingest time."""
    cell_columns = ("request_id", "row_no", "col_no", "column_name", "value")
    native_cells = explode_result_cells(messages, "request_id").selectExpr(
        *NATIVE_PLACE, "0L AS part_no", *cell_columns
    )
    a2a_cells = explode_markdown_cells(
        read_parts(responses, "result_data"), "request_id", "ingest_ts"
    )
    a2a_cells = a2a_cells.selectExpr(
        *ENVELOPE_PLACE, "part_no", *cell_columns, "ingest_ts"
    )
    return native_cells.unionByName(a2a_cells, allowMissingColumns=True)


def explode_chart_points(messages: DataFrame) -> DataFrame:
    """Explode each chart into one row per data point, with its mark, title and axis fields."""
    charts = messages.filter(msg.is_reply("chart", "result"))
    specs = charts.select(*MESSAGE_KEY, f"{msg.CHART}.result.vega_config").distinct()
    mark_type = try_variant_get("chart.mark", "$.type", "variant")
    parsed_specs = with_json(specs, "chart", "vega_config", CHART).select(
        *MESSAGE_KEY,
        coalesce(variant_text("chart.mark"), variant_text(mark_type)).alias("mark"),
        variant_text("chart.title").alias("title"),
        variant_text("chart.encoding.x.field").alias("x_field"),
        variant_text("chart.encoding.y.field").alias("y_field"),
        "chart.data.values",
    )
    points = explode_with_position(parsed_specs, "values", "point_no", "point")
    return points.withColumn(
        "members", expr("try_cast(point AS map<string, variant>)")
    ).select(
        *MESSAGE_KEY,
        "point_no",
        "mark",
        "title",
        "x_field",
        "y_field",
        *_axis_columns("x"),
        *_axis_columns("y"),
    )


def _axis_columns(axis: str) -> list[Column]:
    """Return a point's label and number columns for one axis, decoding HTML-escaped apostrophes."""
    axis_value = expr(f"members[{axis}_field]")
    label = replace(variant_text(axis_value), lit("&#39;"), lit("'"))
    return [
        label.alias(f"{axis}_label"),
        variant_number(axis_value).alias(f"{axis}_number"),
    ]


def _explode_anchors(messages: DataFrame, extra_column: Column) -> DataFrame:
    """Return one row per ``anchor`` of the distinct replies that cite at least one source."""
    citing_replies = messages.filter(msg.is_reply()).filter(
        f"array_size({msg.CITATION}.sources.id) > 0"
    )
    anchors = col(f"{msg.CITATION}.anchors.text_message_anchor").alias("anchors")
    replies = citing_replies.select(*MESSAGE_KEY, extra_column, anchors).distinct()
    return explode_with_position(replies, "anchors", "anchor_no", "anchor")
