"""Streaming jobs that track envelope tasks from the working state to a final state."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from askloom.sources.responses import read_envelopes
from askloom.streaming import sinks
from askloom.streaming.batches import latest_by
from askloom.streaming.first_seen import append_deduplicated
from askloom.workers import map_rows

TASK_TIMEOUT = timedelta(hours=1)

_TASK_RESPONSE_KEY = ("task_id", "response_id")
_COMBINE_BATCH_SIZE = 2**16
_PROGRESS_SCHEMA = """last_micros bigint, is_final boolean,
    micros bigint, response_id string, envelope_no bigint, state string"""
_EVENT_SCHEMA = "task_id string, event string, state string, last_micros bigint"


class _TaskProgress(NamedTuple):
    """A fixed-size record of a task's last-seen time and the envelope that determines its state."""

    last_micros: int
    is_final: bool
    micros: int
    response_id: str
    envelope_no: int
    state: str | None

    def merged(self, other: _TaskProgress) -> _TaskProgress:
        """Merge idempotently, keeping the first final envelope or else the latest with a state."""
        ordered = sorted((self, other), key=lambda progress: progress[2:5])
        finals = [progress for progress in ordered if progress.is_final]
        candidates = [
            progress for progress in ordered if progress.state is not None
        ] or ordered
        selected = finals[0] if finals else candidates[-1]
        return selected._replace(last_micros=max(self.last_micros, other.last_micros))


def stream_task_events(
    responses: DataFrame,
    output_dir: str,
    interval: str | None = None,
    timeout: timedelta = TASK_TIMEOUT,
) -> sinks.LiveTable:
    """Append one ``event`` per task, with its ``state`` and ``last_seen`` timestamp.

    The event is ``final`` as soon as a final status arrives, or ``timeout`` once the task has been
    inactive for ``timeout`` in event time. Only open tasks hold state and a timer. Records that
    arrive after a task's event, however late, never produce a second event.
    """
    watermarked_df = responses.withWatermark("ingest_ts", "0 seconds")
    envelopes = _task_envelopes(watermarked_df).selectExpr(
        "task_id",
        "unix_micros(ingest_ts) AS last_micros",
        "is_final",
        "unix_micros(ingest_ts) AS micros",
        *("response_id", "envelope_no", "state"),
    )
    # The watermark only drives timeouts. Spark filters late rows on this event-time column, and
    # null is never considered late.
    watermark_metadata = watermarked_df.schema["ingest_ts"].metadata
    null_event_time = (
        lit(None).cast("timestamp").alias("clock", metadata=watermark_metadata)
    )
    progress_df = map_rows(
        envelopes, _preaggregate_envelopes, f"task_id string, {_PROGRESS_SCHEMA}"
    ).select("*", null_event_time)
    events = progress_df.groupBy("task_id").applyInPandasWithState(
        partial(_update_task_state, timeout // timedelta(milliseconds=1)),
        _EVENT_SCHEMA,
        _PROGRESS_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    events = events.withColumn("last_seen", timestamp_micros("last_micros")).drop(
        "last_micros"
    )
    return append_deduplicated(events, ["task_id"], output_dir, interval)


def stream_task_status(
    responses: DataFrame,
    output_dir: str,
    interval: str | None = None,
    timeout: timedelta = TASK_TIMEOUT,
) -> sinks.LiveTable:
    """Maintain each task's exact status, and append one event per task to ``events``.

    The first final status marks a task as ``finished`` and fixes its state. Until then it has the
    latest reported state, and it is ``incomplete`` once it has timed out. The table upserts one
    summary per task and response, so duplicates have no effect and responses that arrive after
    the event are still included.
    """
    events = stream_task_events(responses, f"{output_dir}/events", interval, timeout)
    envelopes = _task_envelopes(responses)
    summaries = sinks.maintain_batched_table(
        envelopes, latest_by(*_TASK_RESPONSE_KEY), output_dir, interval, finish=_pieces
    )

    def read_status() -> DataFrame:
        timed_out_df = (
            events.read().where("event = 'timeout'").select("task_id", "event")
        )
        tasks = _aggregate_tasks(summaries.read()).join(timed_out_df, "task_id", "left")
        return tasks.withColumn(
            "incomplete", expr("NOT finished AND event IS NOT NULL")
        )

    return sinks.LiveTable(
        [*events.queries, *summaries.queries], lambda: read_status().drop("event")
    )


def _task_envelopes(responses: DataFrame) -> DataFrame:
    envelopes = read_envelopes(responses).where("task_id != ''")
    return envelopes.select(
        *_TASK_RESPONSE_KEY, "ingest_ts", "envelope_no", "kind", "state", "is_final"
    )


def _preaggregate_envelopes(envelopes: Iterator[tuple]) -> Iterator[tuple]:
    """Combine each task's envelopes map-side to reduce shuffle volume for hot keys."""
    for chunk in itertools.batched(envelopes, _COMBINE_BATCH_SIZE):
        progress_by_task: dict[str, _TaskProgress] = {}
        for task_id, *fields in chunk:
            progress = _TaskProgress(*fields)
            progress_by_task[task_id] = progress_by_task.get(task_id, progress).merged(
                progress
            )
        yield from (
            (task_id, *progress) for task_id, progress in progress_by_task.items()
        )


def _update_task_state(
    timeout_ms: int, key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    progress_pdfs = (pdf[list(_TaskProgress._fields)].astype(object) for pdf in frames)
    new_rows = (
        row
        for pdf in progress_pdfs
        for row in pdf.where(pdf.notna(), None).values.tolist()
    )
    state_rows = [state.get] if state.exists else []
    all_rows = (
        state_rows if state.hasTimedOut else itertools.chain(state_rows, new_rows)
    )
    progress = reduce(_TaskProgress.merged, map(_TaskProgress._make, all_rows))
    if progress.is_final or state.hasTimedOut:
        state.remove()
        event = "final" if progress.is_final else "timeout"
        payload = {"state": progress.state, "last_micros": progress.last_micros}
        yield pd.DataFrame([{"task_id": key[0], "event": event, **payload}])
    else:
        state.update(tuple(progress))
        # A late-arriving task gets the full timeout, measured from the current watermark.
        start_ms = max(progress.last_micros // 1000, state.getCurrentWatermarkMs())
        state.setTimeoutTimestamp(start_ms + timeout_ms)


def _pieces(envelopes: DataFrame) -> DataFrame:
    """Aggregate distinct envelopes into one summary per task and response."""
    status_expr = "struct(ingest_ts, response_id, envelope_no, state)"
    return (
        envelopes.distinct()
        .groupBy(*_TASK_RESPONSE_KEY, "ingest_ts")
        .agg(
            expr(f"min(IF(is_final, {status_expr}, NULL)) AS first_final"),
            expr(f"max(IF(state IS NULL, NULL, {status_expr})) AS last_stated"),
            count("*").alias("envelopes"),
            expr("count_if(kind = 'artifactUpdate') AS artifacts"),
        )
    )


def _aggregate_tasks(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("task_id").agg(
        expr("count(first_final) > 0 AS finished"),
        expr("coalesce(min(first_final), max(last_stated)).state AS state"),
        F.sum("envelopes").alias("envelopes"),
        F.sum("artifacts").alias("artifacts"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
