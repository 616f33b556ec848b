"""Tests for stored tables, table bindings and staging files.

The message lines in these tests, including the truncated one, are synthetic.
"""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from askloom.plans.messages.queries import ingest_message_lines
from askloom.plans.trees import queries as trees
from askloom.sources import results, workspace
from askloom.sources.bindings import scan_table
from askloom.sources.message_lines import read_messages
from askloom.sources.snapshots import read_snapshot, write_snapshot
from askloom.streaming.sinks import append_rows
from tests import builders as b
from tests.comparing import connect, collect_sorted


def test_snapshot_can_overwrite_its_own_source(spark, out):
    write_snapshot(spark.range(3), out)
    write_snapshot(read_snapshot(spark, out).filter("id > 0"), out)
    assert collect_sorted(read_snapshot(spark, out)) == [(1,), (2,)]


def test_failed_write_preserves_previous_snapshot(spark, out):
    write_snapshot(spark.range(2), out)
    with pytest.raises(PySparkException):
        write_snapshot(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id"),
            out,
        )
    assert collect_sorted(read_snapshot(spark, out)) == [(0,), (1,)]
    write_snapshot(spark.range(1), out)
    assert collect_sorted(read_snapshot(spark, out)) == [(0,)]


def test_write_preserves_unrelated_files_at_destination(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))
    write_snapshot(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_snapshot_is_idempotent(spark, data_dir, out):
    initial_rows = collect_sorted(trees.snapshot_private_table(spark, data_dir, out))
    trees.snapshot_private_table(spark, data_dir, out)
    assert (
        len(initial_rows) == 100
        and collect_sorted(read_snapshot(spark, out)) == initial_rows
    )


def test_result_metadata_matches_materialized_table(spark, data_dir, out):
    metadata = trees.materialize_result(spark, data_dir, out).first()
    counts = (
        connect(data_dir)
        .sql("SELECT species, care_taker, count(*) FROM trees GROUP BY ALL")
        .fetchall()
    )
    assert set(collect_sorted(spark.read.parquet(metadata.destination))) == set(counts)
    assert metadata.fields == "species:STRING,care_taker:STRING,tree_count:INTEGER"
    assert (metadata.row_count, metadata.tree_total) == (
        len(counts),
        sum(n for *_, n in counts),
    )

    new_metadata = results.materialize_result(
        spark.range(2), metadata.name, out
    ).first()
    assert (
        new_metadata.row_count
        == read_snapshot(spark, f"{out}/{metadata.name}").count()
        == 2
    )
    with pytest.raises(ValueError):
        results.materialize_result(spark.range(2), "../elsewhere", out)


@pytest.mark.parametrize(
    "name, refusal",
    [
        ("a.b", ValueError),
        ("a..c", ValueError),
        ("a.b.c.d", ValueError),
        ("x.y.z", LookupError),
    ],
)
def test_scan_table_rejects_malformed_or_unbound_names(spark, name, refusal):
    with pytest.raises(refusal):
        scan_table(spark, name, {"a.b.c": spark.range(1), "a.b": spark.range(1)})


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(5), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_ingest_preserves_line_order_across_file_splits(spark, tmp_path, out):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        json.dumps({"conv_id": "c", **b.user_message(f"Question {n}")})
        for n in range(300)
    ]
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "day2.jsonl").write_text("\n".join(lines[100:]))
    (folder / "day1.jsonl").write_text("\n".join([*lines[:100], '{"conv_id": "cu']))

    report_df = ingest_message_lines(session, "unused", out, lines_dir=str(folder))
    assert collect_sorted(report_df.filter("status != 'ok'"), "line_id", "status") == [
        (100, "malformed")
    ]
    stored_df = read_snapshot(session, f"{out}/messages")
    assert collect_sorted(stored_df, "seq", "user_message.text") == [
        (n, f"Question {n}") for n in range(300)
    ]

    columns = ("status", "user_message.text")
    streamed_df = append_rows(
        read_messages(spark, str(folder), streaming=True), out
    ).drain()
    assert collect_sorted(streamed_df, *columns) == collect_sorted(
        read_messages(spark, str(folder)), *columns
    )
