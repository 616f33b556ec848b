"""Catalog SQL runs unchanged if it queries only bound tables, and has no effect otherwise.

The unsafe and invalid statements here are synthetic test data.
"""

from __future__ import annotations

import json
from functools import partial

import pytest

from askloom.jobs import answers
from askloom.operators.verified import run_verified_query, validate_catalog
from askloom.plans.catalog.queries import run_verified_queries
from askloom.plans.questions.queries import answer_verified_questions
from askloom.plans.trees.table import TREES
from askloom.sources.results import to_parquet_compatible
from askloom.sources.snapshots import read_snapshot, write_snapshot
from tests import builders as b
from tests import odd_rows
from tests.brute_force import normal_form
from tests.comparing import connect, collect_sorted

TABLE = f"`{TREES}`"

ACCEPTED_STATEMENTS = [
    f"select count(*) from {TABLE};  -- all of them",
    f"SELECT count(*) FROM {TABLE}; -- it's fine",
    f"WITH Named AS (SELECT * FROM {TABLE}) SELECT species FROM named",
    f"WITH a AS (TABLE {TABLE}), b AS (TABLE a) SELECT (SELECT count(*) FROM a) AS n FROM b",
    f"/* was: FROM `old.town.trees` */ SELECT 'FROM `a.b.c`; DROP' AS note FROM {TABLE} LIMIT 1",
    f"SELECT dbh, dbh, NULL FROM {TABLE} WHERE tree_id IN (SELECT max(tree_id) FROM {TABLE})",
    f"SELECT * FROM {TABLE} WHERE false",
    f"SELECT species FROM {TABLE} WHERE species = 'none such' GROUP BY species ORDER BY species",
]
REJECTED_STATEMENTS = [
    "",
    f"DROP VIEW {TABLE}",
    f"DELETE FROM {TABLE}",
    f"SELECT 1 FROM {TABLE}; DROP VIEW bystander",
    "CREATE TEMP VIEW made AS SELECT 1",
    f"WITH t AS (SELECT * FROM {TABLE}) INSERT INTO {TABLE} SELECT * FROM t",
    f"SELECT colour FROM {TABLE}",
    "SELECT * FROM `other.town.trees`",
    "SELECT * FROM bystander",
    "WITH bystander AS (SELECT * FROM bystander) SELECT * FROM bystander",
    "SELECT * FROM (WITH bystander AS (SELECT 1) SELECT * FROM bystander), bystander",
    f"SELECT (SELECT max(id) FROM bystander) FROM {TABLE}",
    "SELECT * FROM IDENTIFIER('by' || 'stander')",
    "SELECT * FROM parquet.`/`",
    "SELECT reflect('java.lang.System', 'nanoTime')",
    f"SELECT TRANSFORM(species) USING 'cat' FROM {TABLE}",
    f"SELECT sum(CAST(dbh AS INT)) FROM {TABLE}",
]


def test_handles_deeply_nested_comments(spark):
    nested_comment = "/* it's " * 300 + "; */" * 300
    cases = {
        f"{nested_comment} SELECT '/*', 2 * /* x */ 3 {nested_comment}; {nested_comment} -- /*": "ok",
        "SELECT 2 */* ; */ 3": "ok",
        f"/* {nested_comment} SELECT 1 */": "no_sql",
        f"/* {nested_comment} SELECT 1": "not_a_query",
        f"SELECT 1 {nested_comment}; DROP TABLE t": "not_a_query",
        f"SELECT * FROM /*/ {nested_comment} */ `x.y.z`": "foreign_table",
    }
    entries = (b.entry(f"q{n}", sql) for n, sql in enumerate(cases))
    agents = b.table(spark, "agents", [b.agent("a", b.context(*entries))])
    assert [status for *_, status in collect_sorted(validate_catalog(agents))] == list(
        cases.values()
    )
    assert collect_sorted(run_verified_query(agents, b.agent_name("a"), "q0", {})) == [
        ("/*", 6)
    ]


def test_parquet_incompatible_types_are_stored_as_strings(spark, out):
    result = spark.sql(
        "SELECT make_interval(1) AS a, array(make_interval(0, 2)) AS a, 3 AS n"
    )
    stored = write_snapshot(to_parquet_compatible(result), out)
    assert stored.first().asDict() == {"a": "1 years", "a_1": "[2 months]", "n": 3}


def test_questions_are_matched_within_request_context(unaided_spark, odd_dir):
    rows = {
        row.request_id: row
        for row in answer_verified_questions(unaided_spark, odd_dir).collect()
    }
    assert len(rows) == 22
    matched = {n: row for n, row in rows.items() if row.status != "unmatched"}
    assert {n: (row.status, row.row_count) for n, row in matched.items()} == {
        1: ("answered", 3),
        6: ("rejected", None),
        11: ("answered", 1),
        15: ("rejected", None),
        21: ("rejected", None),
        22: ("rejected", None),
    }
    assert (rows[1].sql_query, rows[11].sql_query) == (
        odd_rows.TOP_SQL,
        odd_rows.COUNT_SQL,
    )


def to_duckdb_sql(sql):
    """Translate a catalog query to DuckDB SQL, or return None for known invalid queries."""
    if (
        sql is None
        or TABLE not in sql
        or any(word in sql for word in ("DROP", "DELETE", "colour"))
    ):
        return None
    return sql.replace(TABLE, "trees").replace("RLIKE", "SIMILAR TO")


def get_effective_example_queries(request, published_contexts, agent_bindings):
    if request["inline_context"] is None:
        agent = request["agent"]
        if agent is None:
            agent = next(iter(agent_bindings.get(request["conv_id"]) or []), None)
        context = published_contexts.get(agent)
    else:
        try:
            context = json.loads(request["inline_context"])
        except json.JSONDecodeError:
            context = None
    return (context.get("example_queries") if isinstance(context, dict) else None) or []


def test_answers_match_per_request_reference_implementation(spark, data_dir):
    conn = connect(data_dir)
    published_contexts = dict(
        conn.sql("SELECT name, published_context FROM agents").fetchall()
    )
    agent_bindings = dict(
        conn.sql("SELECT conv_id, b.agents FROM conversation_bindings b").fetchall()
    )
    expected = {}
    for request in conn.sql("FROM chat_requests").to_arrow_table().to_pylist():
        normalized = normal_form(request["question"])
        matches = [
            entry["sql_query"]
            for entry in get_effective_example_queries(
                request, published_contexts, agent_bindings
            )
            if normalized
            and normalized == normal_form(entry["natural_language_question"])
        ]
        if not matches:
            outcome = ("unmatched", None, None)
        elif duckdb_sql := to_duckdb_sql(matches[0]):
            outcome = ("answered", matches[0], len(conn.sql(duckdb_sql).fetchall()))
        else:
            outcome = ("rejected", matches[0], None)
        expected[request["request_id"]] = outcome

    answers_df = answer_verified_questions(spark, data_dir)
    assert collect_sorted(answers_df.drop("result_id")) == [
        (n, *expected[n]) for n in sorted(expected)
    ]
    stored = set(
        collect_sorted(
            answers_df.filter("status = 'answered'"), "sql_query", "result_id"
        )
    )
    assert (
        len(stored)
        == len(dict(stored))
        == len({result_id for _, result_id in stored})
        > 1
    )


def test_catalog_query_results_match_duckdb(spark, data_dir, out):
    cells = run_verified_queries(spark, data_dir, out)
    conn = connect(data_dir)
    catalog = conn.sql(
        "SELECT unnest(published_context.example_queries).sql_query FROM agents"
    )
    statements = {sql for (sql,) in catalog.fetchall() if sql is not None}
    invalid_statements = {sql for sql in statements if to_duckdb_sql(sql) is None}
    expected = []
    for sql in statements - invalid_statements:
        result = conn.sql(to_duckdb_sql(sql))
        for row_no, row in enumerate(result.fetchall()):
            for col_no, (name, cell) in enumerate(zip(result.columns, row)):
                values = (cell, None) if isinstance(cell, str) else (None, cell)
                expected.append((sql, row_no, col_no, name, *values))
    assert expected and collect_sorted(cells) == sorted(expected)
    assert collect_sorted(read_snapshot(spark, f"{out}/refused"), "sql_query") == [
        (sql,) for sql in sorted(invalid_statements)
    ]


def test_row_numbers_follow_sort_order_of_large_result(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    agents = [
        b.agent("a", b.context(b.entry("q", "SELECT id FROM `a.b.c` ORDER BY id DESC")))
    ]
    cells = answers.run_catalog(
        b.table(session, "agents", agents), {"a.b.c": session.range(200_000)}, out
    )
    assert collect_sorted(
        cells.selectExpr("count(*)", "count_if(row_no + number_value = 199999)")
    ) == [(200_000, 200_000)]
