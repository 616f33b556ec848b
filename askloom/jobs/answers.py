"""Jobs that answer logged questions using verified queries or earlier results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askloom.operators import follow_ups, replay
from askloom.operators.joins import lookup
from askloom.operators.statements import run_statements, run_to_cells
from askloom.operators.verified import explode_catalog_entries, match_in_context
from askloom.sources.bindings import Bindings
from askloom.sources.results import to_parquet_compatible
from askloom.sources.snapshots import write_outputs, write_snapshot
from askloom.sources.workspace import stage

_REQUEST_COLUMNS = ("request_id", "question", "inline_context", "agent", "conv_id")


def answer_verified_questions(
    requests: DataFrame,
    agents: DataFrame,
    conversation_bindings: DataFrame,
    tables: Bindings,
    output_dir: str,
) -> DataFrame:
    """Match each request to a verified query, run it, and write and return the ``answers``.

    Each request is marked ``answered``, ``unmatched``, or ``rejected`` with a reason. Queries are
    deduplicated so each runs once, and their rows are written to ``results/<result_id>``.
    """

    def write_result(result_id: str, result: DataFrame) -> None:
        write_snapshot(
            to_parquet_compatible(result), f"{output_dir}/results/{result_id}"
        )

    matches = match_in_context(
        requests.select(*_REQUEST_COLUMNS).distinct(), agents, conversation_bindings
    )
    matches = stage(matches.select("request_id", "matched", "sql_query"), "matches")
    answers = lookup(
        matches, run_statements(matches, tables, write_result), ["sql_query"]
    ).selectExpr(
        "request_id",
        """CASE WHEN NOT matched THEN 'unmatched' WHEN result_id IS NULL THEN 'rejected'
            ELSE 'answered' END AS status""",
        "sql_query",
        "row_count",
        "result_id",
        "IF(matched AND sql_query IS NULL, 'The entry has no SQL', reason) AS reason",
    )
    return write_snapshot(answers, f"{output_dir}/answers")


def run_catalog(agents: DataFrame, tables: Bindings, output_dir: str) -> DataFrame:
    """Run each distinct verified query, write ``cells`` and ``refused``, and return ``cells``."""
    runs, cells = run_to_cells(explode_catalog_entries(agents), tables)
    successful_runs = runs.filter("result_id IS NOT NULL").select(
        "result_id", "sql_query"
    )
    cells_with_sql = lookup(cells, successful_runs, ["result_id"], "inner").select(
        "sql_query", *cells.columns[1:]
    )
    return write_outputs(
        output_dir, cells=cells_with_sql, refused=_get_rejected_queries(runs)
    )["cells"]


def replay_logged_results(
    messages: DataFrame, responses: DataFrame, tables: Bindings, output_dir: str
) -> DataFrame:
    """Rerun the SQL for every verified result, and write and return the ``differences``.

    Disallowed or failed queries are written to ``refused``.
    """
    results = stage(replay.verified_results(messages, responses), "verified_results")
    runs, cells = run_to_cells(results, tables)
    differences = replay.differences(results, messages, responses, runs, cells)
    return write_outputs(
        output_dir, differences=differences, refused=_get_rejected_queries(runs)
    )["differences"]


def answer_follow_ups(
    requests: DataFrame,
    messages: DataFrame,
    responses: DataFrame,
    table: DataFrame,
    levels: tuple[str, str],
    measure: str,
    placeholders: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Resolve references in follow-up questions about a table, and write and return the ``answers``."""
    logs = requests, messages, responses
    answers = follow_ups.answer_follow_ups(*logs, table, levels, measure, placeholders)
    return write_snapshot(answers, f"{output_dir}/answers")


def _get_rejected_queries(runs: DataFrame) -> DataFrame:
    return runs.filter("reason IS NOT NULL").select("sql_query", "reason")
