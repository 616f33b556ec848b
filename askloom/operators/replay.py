"""Trace logged results to their SQL and compare them with the results of replaying it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    equal_null,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    trim,
    try_divide,
    unix_micros,
    when,
)

from askloom.functions.numbers import safe_number
from askloom.functions.parts import extract_markdown_table_lines, table_name
from askloom.functions.text import extract_sql, null_if_empty
from askloom.operators.joins import lookup, tiled_join
from askloom.operators.ordered import running
from askloom.operators.transports import ENVELOPE_PLACE, NATIVE_PLACE, PART_SQL_ORIGIN
from askloom.operators.turns import query_lineage
from askloom.operators.unfolding import RESULT_KEY, extract_logged_cells
from askloom.sources.responses import read_parts
from askloom.sources.workspace import stage

RELATIVE_TOLERANCE = 1e-9

_PART_KEYS = ("response_id", "envelope_no", "part_no")
_CELL_KEYS = ("row_no", "column_name")


def build_envelope_lineage(responses: DataFrame) -> DataFrame:
    """Return each result part with the latest preceding name, tables, SQL and job in its request.

    A request may span responses. If its generated SQL is empty and its preceding thoughts contain
    exactly one distinct statement, that statement is used and flagged as ``sql_recovered``.
    """
    part = col("part")
    origin = expr(PART_SQL_ORIGIN)
    sources = expr("filter(parts, part -> part.subtype = 'query_datasource')")
    row_count = greatest(
        array_size(extract_markdown_table_lines(part.text)) - 2, lit(0)
    ).cast("bigint")

    def when_subtype(subtype: str, value: Column) -> Column:
        return when(part.subtype == subtype, value)

    # A struct of nulls is not null, so an empty part overrides earlier values in the forward fill.
    statement = struct(origin.alias("origin"), extract_sql(part.text).alias("text"))
    lineage_cols = {
        "name": when_subtype("result_name", struct(part.text.alias("text"))),
        "source_tables": when_subtype(
            "query_datasource", array_join(transform(sources, table_name), ",", "?")
        ),
        "job": when_subtype("big_query_job", struct(part["data"]["jobId"].alias("id"))),
        "statement": when(origin != "thought", statement),
    }
    part_cols = lineage_cols | {
        "announced": when(origin == "thought", extract_sql(part.text)),
        "row_count": when_subtype("result_data", row_count),
    }
    parts = read_parts(responses).select(
        *_PART_KEYS,
        "request_id",
        unix_micros("ingest_ts").alias("micros"),
        *(value.alias(name) for name, value in part_cols.items()),
    )
    lineage = running(
        stage(
            parts.filter(
                " OR ".join(f"{name} IS NOT NULL" for name in part_cols)
            ).distinct(),
            "parts",
        ),
        ["request_id"],
        "micros",
        ties=_PART_KEYS,
        latest={name: col(name) for name in lineage_cols},
        lowest={"lowest": col("announced")},
        highest={"highest": col("announced")},
        include_current=False,
    )
    is_recovered = "(statement.origin = 'generated' AND statement.text IS NULL AND lowest = highest)"
    return lineage.filter("row_count IS NOT NULL").selectExpr(
        *_PART_KEYS,
        "request_id",
        "name.text AS result_name",
        "row_count",
        "source_tables",
        "statement.origin AS sql_origin",
        f"IF({is_recovered}, lowest, statement.text) AS sql_text",
        f"{is_recovered} IS TRUE AS sql_recovered",
        "job.id AS job_id",
    )


def verified_results(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the key and ``sql_query`` of every matched query's result, across both transports."""
    columns = ("sql_origin", "sql_text AS sql_query")
    native_lineage = query_lineage(messages).selectExpr(
        *NATIVE_PLACE, "0L AS part_no", *columns
    )
    envelope_lineage = build_envelope_lineage(responses).selectExpr(
        *ENVELOPE_PLACE, "part_no", *columns
    )
    return (
        native_lineage.unionByName(envelope_lineage)
        .filter("sql_origin = 'matched'")
        .drop("sql_origin")
    )


def differences(
    results: DataFrame,
    messages: DataFrame,
    responses: DataFrame,
    runs: DataFrame,
    cells: DataFrame,
) -> DataFrame:
    """Return the cells that differ between ``verified_results`` and their replayed SQL.

    ``runs`` and ``cells`` hold the replay output. Cells are joined on row number and column name.
    ``finding`` is ``changed``, ``only_logged`` or ``only_replayed``. A result whose SQL did not run
    gets a single ``not_replayed`` row.
    """
    result_keys = list(RESULT_KEY)
    replays = lookup(results, runs.select("sql_query", "result_id"), ["sql_query"])
    replays = stage(replays.drop("sql_query"), "replays")
    executed = replays.filter("result_id IS NOT NULL")
    logged = extract_logged_cells(messages, responses).join(
        executed, result_keys, "left_semi"
    )
    logged = _deduplicate_cells(logged, result_keys, struct("value"), "logged")
    replayed = _deduplicate_cells(
        cells, ["result_id"], struct("text_value", "number_value"), "replayed"
    )
    joined = logged.join(
        tiled_join(executed, replayed, ["result_id"]),
        [*result_keys, *_CELL_KEYS],
        "full",
    )
    finding = (
        when(isnull("logged"), "only_replayed")
        .when(isnull("replayed"), "only_logged")
        .when(~_values_match(), "changed")
    )
    compared = joined.select(
        *result_keys,
        *_CELL_KEYS,
        finding.alias("finding"),
        col("logged.value").alias("logged_value"),
        col("replayed.text_value").alias("replayed_text"),
        col("replayed.number_value").alias("replayed_number"),
    )
    skipped = replays.filter("result_id IS NULL").selectExpr(
        *result_keys, "-1L AS row_no", "'' AS column_name", "'not_replayed' AS finding"
    )
    return compared.filter("finding IS NOT NULL").unionByName(
        skipped, allowMissingColumns=True
    )


def _deduplicate_cells(
    cells: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    return cells.groupBy(*keys, *_CELL_KEYS).agg(
        min_by(value, "col_no").alias(output_col)
    )


def _values_match() -> Column:
    """Check whether logged and replayed values match, with a relative tolerance for numbers.

    Markdown pads its cells and cannot distinguish empty from null, so the ``a2a`` text comparison
    ignores both differences.
    """
    logged_text = col("logged.value")
    replayed_text = col("replayed.text_value")
    logged_num = safe_number(logged_text)
    replayed_num = col("replayed.number_value")
    relative_diff = try_divide(
        F.abs(logged_num - replayed_num),
        greatest(F.abs(logged_num), F.abs(replayed_num)),
    )
    is_close = coalesce(
        (logged_num == replayed_num) | (relative_diff <= RELATIVE_TOLERANCE), lit(False)
    )
    trimmed_equal = equal_null(
        null_if_empty(trim(logged_text)), null_if_empty(trim(replayed_text))
    )
    is_match = when(replayed_num.isNotNull(), is_close).when(
        col("transport") == "a2a", trimmed_equal
    )
    return is_match.otherwise(equal_null(logged_text, replayed_text))
