"""A stream's final table does not depend on arrival order, batch boundaries, restarts or replays.

The messages and errors here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from askloom.plans import discover_queries
from askloom.plans.expected import load_expected_sql
from askloom.plans.streams import queries
from askloom.sources.tables import stream_table
from askloom.streaming import batches, messages, tasks
from askloom.streaming.first_seen import DeduplicatedTable
from tests import builders as b
from tests import odd_rows
from tests.comparing import assert_same_rows, connect, collect_sorted

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


def assert_matches_sql(result, name, data_dir):
    expected = connect(data_dir).sql(load_expected_sql()[name]).to_arrow_table()
    assert_same_rows(result.toArrow(), expected)


def run_with_restart(spark, name, input_dir, out):
    """Run a query on a random half of the edge-case logs, then append the rest and restart it."""
    rng = random.Random(5)
    logs = {key: rng.sample(rows, len(rows)) for key, rows in odd_rows.TABLES.items()}
    b.write_tables(input_dir, agents=logs.pop("agents"))
    for half in range(2):
        data_dir = b.write_tables(
            input_dir, **{key: rows[half::2] for key, rows in logs.items()}
        )
        result = STREAMING_QUERIES[name](spark, data_dir, out)
    return result


@pytest.mark.parametrize(
    "name", sorted(STREAMING_QUERIES.keys() & load_expected_sql().keys())
)
def test_out_of_order_input_matches_sql_after_restart(spark, tmp_path, out, name):
    assert_matches_sql(
        run_with_restart(spark, name, tmp_path, out), name, str(tmp_path)
    )


def test_each_job_is_emitted_once_across_restart(spark, tmp_path, out):
    jobs = collect_sorted(
        run_with_restart(spark, "stream_distinct_jobs", tmp_path, out)
    )
    assert jobs in (
        [
            ("held", "job-3", "p", "EU", -(2**62) + 7 * 2**58),
            ("three-turns", "job-1", "p", "EU", candidate_seq),
            ("three-turns", "job-2", "p", "EU", 102),
        ]
        for candidate_seq in (6, 9)
    )


@pytest.mark.parametrize(
    "name",
    ["stream_conversation_state", "stream_request_outcomes", "stream_verified_matches"],
)
def test_batch_retry_is_idempotent_after_failure_before_commit(
    spark, odd_dir, out, monkeypatch, name
):
    write_batch = batches.write_batch

    def write_then_fail(rows, path, *args):
        write_batch(rows, path, *args)
        if Path(path).name == "rows":
            raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(batches, "write_batch", write_then_fail)
        STREAMING_QUERIES[name](spark, odd_dir, out)
    result = STREAMING_QUERIES[name](spark, odd_dir, out)
    assert_matches_sql(result, name, odd_dir)
    stored = spark.read.parquet(f"{out}/rows").drop("batch")
    assert stored.count() == stored.distinct().count() >= result.count()


def test_every_logged_job_is_emitted_once_and_matches_a_source_message(spark, data_dir):
    source_rows = connect(data_dir).sql(
        """SELECT conv_id, job.job_id, job.project_id, job.location, seq
        FROM (SELECT *, system_message.data.big_query_job AS job FROM chat_messages)
        WHERE job.job_id != ''"""
    )
    source_rows = set(source_rows.fetchall())
    jobs = collect_sorted(queries.stream_distinct_jobs(spark, data_dir))
    assert set(jobs) <= source_rows
    assert [job[:2] for job in jobs] == sorted({row[:2] for row in source_rows})


def test_next_day_error_arriving_before_its_request_is_counted(spark, tmp_path, out):
    just_before_midnight = odd_rows.DAY - 10
    data_dir = b.write_tables(
        tmp_path, request_errors=[b.error(just_before_midnight, "stream", "403", 60)]
    )
    assert queries.stream_request_outcomes(spark, data_dir, out).isEmpty()
    b.write_tables(tmp_path, chat_requests=[b.request(just_before_midnight)])
    outcomes = queries.stream_request_outcomes(spark, data_dir, out)
    assert collect_sorted(outcomes, "errors", "outcome") == [(1, "denied")]

    # An error from hours before the request triggers a recompute but must not change the outcome.
    b.write_tables(
        tmp_path, request_errors=[b.error(just_before_midnight, "exception", "", -9000)]
    )
    outcomes = queries.stream_request_outcomes(spark, data_dir, out)
    assert collect_sorted(outcomes, "errors", "outcome") == [(1, "denied")]


def test_timed_out_task_is_incomplete_until_final_status_arrives(spark, tmp_path, out):
    def ingest_and_get_incomplete(*responses):
        stream_df = stream_table(
            spark, b.write_tables(tmp_path, a2a_responses=responses), "a2a_responses"
        )
        status = tasks.stream_task_status(
            stream_df, out, timeout=timedelta(seconds=100)
        ).drain()
        return collect_sorted(status.filter("incomplete"), "task_id", "envelopes")

    first_response = b.response("r1", 1, [b.task("slow")])
    assert (
        ingest_and_get_incomplete(
            first_response, b.response("r2", 50, [b.task("quick")])
        )
        == []
    )
    assert ingest_and_get_incomplete(
        b.response("r3", 200, [b.status("quick", final=True)])
    ) == [("slow", 1)]
    assert ingest_and_get_incomplete(first_response) == [("slow", 1)]
    assert (
        ingest_and_get_incomplete(b.response("r4", 300, [b.status("slow", final=True)]))
        == []
    )


def test_each_task_emits_one_event_across_restarts_and_late_data(spark, tmp_path, out):
    def ingest_and_get_events(*responses):
        data_dir = b.write_tables(tmp_path, a2a_responses=responses)
        stream_df = stream_table(spark, data_dir, "a2a_responses")
        live_table = tasks.stream_task_events(
            stream_df, out, timeout=timedelta(seconds=100)
        )
        return collect_sorted(live_table.drain(), "task_id", "event", "state")

    final_statuses = (
        b.status("done", state=state, final=True) for state in ("COMPLETED", "FAILED")
    )
    log = [
        b.response("r1", 1, [b.task("slow")]),
        b.response("r2", 50, [b.task("done"), *final_statuses]),
    ]
    expected_first = [("done", "final", "COMPLETED")]
    assert ingest_and_get_events(*log, *log) == expected_first
    expected_second = [*expected_first, ("slow", "timeout", "WORKING")]
    assert (
        ingest_and_get_events(b.response("r3", 500, [b.artifact("mute", "a")]))
        == expected_second
    )

    late_response = b.response(
        "r0", -9000, [b.status("late", state="COMPLETED", final=True)]
    )
    final_response = b.response(
        "r4", 2000, [b.status("slow", state="COMPLETED", final=True)]
    )
    expected_third = [
        *expected_second,
        ("late", "final", "COMPLETED"),
        ("mute", "timeout", None),
    ]
    assert ingest_and_get_events(*log, late_response, final_response) == sorted(
        expected_third
    )


def test_state_store_stays_bounded_and_old_duplicates_are_dropped(spark, tmp_path, out):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    for batch in range(10):
        jobs = [b.job(f"{n}-{k}") for n in {0, batch} for k in range(20)]
        batch_messages = b.conversation("c", *jobs, start=batch * 99)
        data_dir = b.write_tables(tmp_path, chat_messages=batch_messages)
    stream_df = stream_table(session, data_dir, "chat_messages", max_bytes_per_batch=1)
    live_table = messages.stream_distinct_jobs(stream_df, out, recent="1 millisecond")
    job_ids = collect_sorted(live_table.drain(), "job_id")
    assert job_ids == sorted((f"{n}-{k}",) for n in range(10) for k in range(20))
    state_row_counts = [
        batch.stateOperators[0].numRowsTotal
        for batch in live_table.queries[0].recentProgress
    ]
    assert len(state_row_counts) >= 10 and max(state_row_counts) <= 80


def test_key_filters_prune_buckets_and_batch_replay_is_idempotent(spark, out):
    def make_keys(start, end):
        return spark.range(start, end, 1, 2)

    table = DeduplicatedTable(spark, out, make_keys(0, 0).schema, ["id"])
    table.add(make_keys(0, 60_000), 0)
    assert len(table.suspected_buckets(make_keys(60_000, 80_000), 20_000)) < 10
    for _ in range(2):
        table = DeduplicatedTable(spark, out, make_keys(0, 0).schema, ["id"])
        table.add(make_keys(59_990, 60_100), 1)
    assert collect_sorted(
        table.read().selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(60_100, 60_100)]


def test_running_query_keeps_late_and_null_timestamp_jobs(spark, tmp_path, out):
    data_dir = b.write_tables(
        tmp_path, chat_messages=b.conversation("c", b.job("now"), ts=b.at(10**7))
    )
    stream_df = stream_table(spark, data_dir, "chat_messages")
    live_table = messages.stream_distinct_jobs(stream_df, out, interval="1 second")
    try:
        wait_for_rows(live_table, 1)
        late_messages = b.conversation(
            "c", b.job("now"), b.job("old"), {**b.job("untimed"), "ts": None}, start=1
        )
        b.write_tables(tmp_path, chat_messages=late_messages)
        wait_for_rows(live_table, 3)
    finally:
        live_table.stop()
    assert collect_sorted(live_table.read(), "job_id", "seq") == [
        ("now", 0),
        ("old", 2),
        ("untimed", 3),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "name",
    ["stream_conversation_state", "stream_request_outcomes", "stream_denials_per_hour"],
)
def test_full_log_replay_is_idempotent(spark, tmp_path, out, name):
    for _ in range(2):
        result = STREAMING_QUERIES[name](
            spark, b.write_tables(tmp_path, **odd_rows.TABLES), out
        )
    assert_matches_sql(result, name, str(tmp_path))


def test_compaction_and_reads_open_a_bounded_number_of_directories(
    spark, out, monkeypatch
):
    monkeypatch.setattr(batches, "RUNS_PER_MERGE", 3)
    batch_counts = []
    read_batches = batches.read_batches

    def read_batches_spy(spark, path, schema, batch_ids):
        batch_counts.append(len(batch_ids))
        return read_batches(spark, path, schema, batch_ids)

    monkeypatch.setattr(batches, "read_batches", read_batches_spy)
    updates = [
        spark.range(n, n + 2, 1, 1).selectExpr("id", f"{n} AS version")
        for n in range(13)
    ]
    table = batches.BatchedTable(spark, out, updates[0].schema, batches.latest_by("id"))
    assert table.read().isEmpty()
    with monkeypatch.context() as patch:
        patch.delattr(batches.Folder, "names")
        for batch_id, batch_df in enumerate(updates):
            table.update(batch_df, batch_id)
    assert (
        collect_sorted(table.read()) == [*((n, n) for n in range(13)), (13, 12)]
        and max(batch_counts) == 3
    )
    input_dirs = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert input_dirs == {
        ("merged-9", "batch=8"),
        ("merged-3", "batch=11"),
        ("rows", "batch=12"),
    }


def test_missing_log_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_decode(spark, str(tmp_path))


def wait_for_rows(live_table, min_rows):
    for _ in range(120):
        live_table.queries[0].awaitTermination(1)
        if live_table.queries[0].lastProgress and live_table.read().count() >= min_rows:
            return
    pytest.fail(f"The table never reached {min_rows} rows")
