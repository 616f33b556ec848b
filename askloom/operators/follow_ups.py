"""Resolve follow-up questions that refer to a logged result, such as "that top species"."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from askloom.functions import messages as msg
from askloom.operators.analytics import numeric_profile_by
from askloom.operators.joins import lookup
from askloom.operators.ordered import running
from askloom.operators.unfolding import RESULT_KEY, extract_logged_cells
from askloom.schemas import MESSAGE_KEY
from askloom.sources.responses import parse_responses
from askloom.sources.workspace import stage

_REQUEST_KEYS = ["request_id", "transport"]
_RESULT_KEYS = ["request_id", "ingest_ts", *RESULT_KEY]


def drill_down_results(
    messages: DataFrame,
    requests: DataFrame,
    table: DataFrame,
    parent_col: str,
    child_col: str,
    measure_col: str,
) -> DataFrame:
    """For each result of the requests, drill down into the ``parent_col`` value of its first row.

    Looks up that value in ``table`` and adds its ``parent_rows``, its most frequent non-null child,
    and the ``row_count`` and ``mean`` measure for that parent-child pair. The table is aggregated
    to one row per parent first, so it is scanned once regardless of the number of results.
    """
    first_row_values = messages.select(
        *MESSAGE_KEY, "request_id", _first_row_value(parent_col)
    )
    request_ids = requests.select("request_id").distinct()
    results = lookup(
        first_row_values.dropna().distinct(), request_ids, ["request_id"], "left_semi"
    )
    pair_stats = numeric_profile_by(
        table, [parent_col, child_col], measure_col, digits=None
    )
    enriched = lookup(
        results, _profile_top_children(pair_stats, parent_col, child_col), [parent_col]
    ).select(*MESSAGE_KEY, parent_col, "parent_rows", "leader.*")
    return enriched.drop("shortfall").fillna(0, ["parent_rows", "row_count"])


def assign_conversations(
    requests: DataFrame, messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add a ``conversation`` ID, scoped to the transport, to deduplicated requests.

    Uses the minimum ID in the request's messages or responses, falling back to the request's own
    ``conv_id``.
    """
    native_ids = messages.selectExpr(
        "request_id", "'native' AS transport", "conv_id AS named"
    )
    envelope_ids = parse_responses(responses).selectExpr(
        "request_id", "'a2a'", "context_id"
    )
    logged_ids = (
        native_ids.union(envelope_ids)
        .groupBy(*_REQUEST_KEYS)
        .agg(F.min("named").alias("named"))
    )
    logged_id_sql = "IF(transport = 'a2a', substring_index(named, '/', -1), named)"
    joined = requests.join(logged_ids, _REQUEST_KEYS, "left")
    return joined.selectExpr(
        *requests.columns, f"coalesce({logged_id_sql}, conv_id) AS conversation"
    )


def forward_fill_from_earlier_requests(
    requests: DataFrame, fill_columns: Mapping[str, Column]
) -> DataFrame:
    """Forward-fill values within each conversation, dropping requests without a conversation.

    Adds ``predecessors``, the number of earlier requests. Each entry of ``fill_columns`` becomes a
    column holding its last non-null value among those requests.
    """
    timestamped = requests.filter("conversation IS NOT NULL").withColumn(
        "micros", unix_micros("ts")
    )
    return running(
        stage(timestamped, "threads"),
        ["transport", "conversation"],
        "micros",
        ties=["request_id"],
        totals={"predecessors": lit(1)},
        latest=fill_columns,
        include_current=False,
    )


def with_top_row_values(
    requests: DataFrame,
    cells: DataFrame,
    columns: Sequence[str],
    placeholders: Sequence[str],
) -> DataFrame:
    """Add a ``leading`` array with each column's value in the top row of the request's last result.

    The top row is the first row in which none of the columns is blank or a placeholder.
    """
    rows = (
        cells.filter(col("column_name").isin(*columns))
        .groupBy(*_RESULT_KEYS, "row_no")
        .agg(
            bool_and(_is_valid_value(placeholders)).alias("usable"),
            array(*(F.min(_cell_for_column(name))["value"] for name in columns)).alias(
                "row"
            ),
        )
    )
    top_rows = (
        rows.filter("usable")
        .groupBy(*_RESULT_KEYS)
        .agg(min_by("row", "row_no").alias("row"))
    )
    last_values = (_last_result_value(col("row")[i]) for i in range(len(columns)))
    top_values = top_rows.groupBy(*_REQUEST_KEYS).agg(
        array(*last_values).alias("leading")
    )
    return requests.join(top_values, _REQUEST_KEYS, "left")


def answer_follow_ups(
    requests: DataFrame,
    messages: DataFrame,
    responses: DataFrame,
    table: DataFrame,
    hierarchy_cols: tuple[str, str],
    measure_col: str,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Resolve the referenced values and their statistics for requests after a conversation's first.

    ``hierarchy_cols`` names the parent and child columns. The parent is the first valid value in
    the latest earlier result that has one. The child is resolved the same way, from that row on.
    ``table`` supplies the parent's most frequent child as ``top_<child column>``, and the
    ``row_count`` and ``mean`` of the referenced rows.
    """
    parent_col, child_col = hierarchy_cols
    cells = extract_logged_cells(messages, responses).filter(
        col("column_name").isin(*hierarchy_cols)
    )
    results = (
        cells.filter(_is_valid_value(placeholders))
        .groupBy(*_RESULT_KEYS)
        .agg(
            F.min(_cell_for_column(parent_col)).alias("parent"),
            collect_list(_cell_for_column(child_col)).alias("children"),
        )
    )
    child_candidates_sql = (
        "filter(children, cell -> cell.row_no >= zeroifnull(parent.row_no))"
    )
    results = results.selectExpr(
        "*", f"array_min({child_candidates_sql}).value AS child"
    )
    # A struct with a null field is non-null, so a result with a new parent resets the child.
    request_values = results.groupBy(*_REQUEST_KEYS).agg(
        _last_result_value(col("parent.value")).alias("parent"),
        _last_result_value(struct("child")).alias("last"),
    )
    distinct_requests = requests.select(*_REQUEST_KEYS, "ts", "conv_id").distinct()
    turns = assign_conversations(distinct_requests, messages, responses).join(
        request_values, _REQUEST_KEYS, "left"
    )
    filled_turns = forward_fill_from_earlier_requests(
        turns, {name: col(name) for name in ("parent", "last")}
    )
    follow_ups = filled_turns.filter("predecessors > 0").selectExpr(
        *_REQUEST_KEYS,
        "conversation",
        "parent",
        "IF(parent IS NULL, NULL, last.child) AS child",
    )

    rows = table.select(parent_col, child_col, measure_col).toDF(
        "parent", "child", "measure"
    )
    rows = rows.filter("parent IS NOT NULL")
    pair_stats = numeric_profile_by(rows, ["parent", "child"], "measure", digits=None)
    parent_stats = numeric_profile_by(rows, ["parent"], "measure", digits=None)
    all_stats = pair_stats.filter("child IS NOT NULL").unionByName(
        parent_stats, allowMissingColumns=True
    )
    enriched = lookup(follow_ups, all_stats, ["parent", "child"], null_safe=True)
    return lookup(
        enriched, _profile_top_children(pair_stats, "parent", "child"), ["parent"]
    ).select(
        *_REQUEST_KEYS,
        "conversation",
        col("parent").alias(parent_col),
        col("child").alias(child_col),
        col("leader.child").alias(f"top_{child_col}"),
        when(isnotnull("parent"), zeroifnull("row_count")).alias("row_count"),
        "mean",
    )


def _profile_top_children(
    pair_stats: DataFrame, parent_col: str, child_col: str
) -> DataFrame:
    """Return each parent's ``parent_rows`` and its most frequent child's profile as ``leader``."""
    child_profile = struct(
        expr("-row_count AS shortfall"), child_col, "row_count", "mean"
    )
    return pair_stats.groupBy(parent_col).agg(
        F.sum("row_count").alias("parent_rows"),
        F.min(when(isnotnull(child_col), child_profile)).alias("leader"),
    )


def _is_valid_value(placeholders: Sequence[str]) -> Column:
    return isnotnull("value") & ~col("value").isin("", *placeholders)


def _cell_for_column(column: str) -> Column:
    return when(col("column_name") == column, struct("row_no", "col_no", "value"))


def _last_result_value(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), struct(*_RESULT_KEYS)))


def _first_row_value(column: str) -> Column:
    return when(msg.is_result(), get(f"{msg.RESULT}.data", 0)[column]).alias(column)
