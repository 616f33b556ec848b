"""Appends write only new rows, and an interrupted append leaves the table unchanged.

The messages and agents in these tests are synthetic.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from askloom.jobs.catalog import compact_catalog, publish_agents
from askloom.jobs.transcripts import append_lines
from askloom.operators.catalog import upsert_agents
from askloom.sources import segments
from askloom.sources.folders import Folder
from askloom.sources.segments import SegmentContents, SegmentStore
from askloom.sources.tables import read_tables
from tests import builders as b
from tests.comparing import collect_sorted


def get_parquet_file_sizes(folder):
    return {path: path.stat().st_size for path in Path(folder).rglob("*.parquet")}


def stop(*_):
    raise RuntimeError("stopped before the commit")


def test_merge_compacts_segments_and_skips_initial_load(spark, out, monkeypatch):
    monkeypatch.setattr(segments, "SEGMENTS_PER_MERGE", 3)
    store = SegmentStore(spark, out, {"rows": "id bigint"})
    assert store.read("rows").isEmpty()
    for n in range(12):
        store = SegmentStore(spark, out)
        store.append(
            SegmentContents({"rows": spark.range(n, n + 1, 1, 1)}), mergeable=n > 0
        )
        store.merge()
    assert [segment.level for segment in store.segments] == [None, 2, 0, 0]
    assert collect_sorted(SegmentStore(spark, out).read("rows"), "id") == [
        (n,) for n in range(12)
    ]


def test_second_concurrent_writer_is_rejected(spark, out):
    first_writer = SegmentStore(spark, out)
    second_writer = SegmentStore(spark, out)
    first_writer.append(SegmentContents({"rows": spark.range(1)}))
    with pytest.raises(FileExistsError):
        second_writer.append(SegmentContents({"rows": spark.range(5)}))
    assert SegmentStore(spark, out).read("rows").count() == 1


def test_append_retry_writes_only_new_lines_after_failed_commit(
    spark, data_dir, out, monkeypatch
):
    messages_df, lines_df = read_tables(
        spark, data_dir, "chat_messages", "message_lines"
    )
    initial_df = append_lines(messages_df, lines_df, out)
    initial_count = initial_df.count()
    sizes_before = get_parquet_file_sizes(f"{out}/transcripts")
    (last_seq,) = (
        initial_df.filter("conv_id = 'front-desk-shared'")
        .selectExpr("max(seq)")
        .first()
    )
    line = b.line(-1, {"conv_id": "front-desk-shared", **b.user_message("One more?")})
    all_lines_df = lines_df.union(b.table(spark, "message_lines", [line]))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, "publish_file", stop)
        append_lines(messages_df, all_lines_df, out)
    assert (
        SegmentStore(spark, f"{out}/transcripts").read("messages").count()
        == initial_count
    )

    for _ in range(2):
        updated_df = append_lines(messages_df, all_lines_df, out)
    assert updated_df.count() == initial_count + 1
    assert collect_sorted(updated_df.filter("line_id = -1"), "seq") == [(last_seq + 1,)]
    sizes_after = get_parquet_file_sizes(f"{out}/transcripts")
    assert sizes_before.items() <= sizes_after.items() and sum(
        sizes_after.values()
    ) < 1.1 * sum(sizes_before.values())


def test_incremental_publish_matches_single_upsert(spark, data_dir, out, monkeypatch):
    monkeypatch.setattr(segments, "SEGMENTS_PER_MERGE", 2)
    agents_df, changes_df = read_tables(spark, data_dir, "agents", "agent_changes")
    ids = [
        change_id
        for (change_id,) in collect_sorted(changes_df.select("change_id").distinct())
    ]
    for max_id in (ids[30], ids[60], ids[-4], ids[-1], ids[-1]):
        published_df = publish_agents(
            agents_df, changes_df.filter(f"change_id <= {max_id}"), out
        )
    expected = collect_sorted(upsert_agents(agents_df, changes_df))
    assert collect_sorted(published_df) == expected
    store = SegmentStore(spark, f"{out}/catalog")
    assert (
        len(store.segments) == 3
        and store.read("agents", store.segments[-1:]).count() <= 3
    )
    assert collect_sorted(compact_catalog(spark, out)) == expected
