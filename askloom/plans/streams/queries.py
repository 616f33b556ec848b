"""Streaming jobs that run until all available log data has been processed.

Rerunning with the same ``output_dir`` resumes the job and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.functions.columns import item_count
from askloom.sources.snapshots import write_snapshot
from askloom.sources.tables import read_table, stream_table
from askloom.sources.workspace import new_staging_path
from askloom.streaming import catalog, errors, messages, tasks


def stream_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode native replies as they arrive."""
    stream = stream_table(spark, data_dir, "chat_messages")
    decoded = messages.stream_decode(
        stream, output_dir or new_staging_path(spark, "decoded")
    ).drain()
    return decoded.select("conv_id", "seq", "ts", "kind", "sub_kind", "preview")


def stream_conversation_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each conversation's state from new messages."""
    stream = stream_table(spark, data_dir, "chat_messages")
    output_dir = output_dir or new_staging_path(spark, "conversation_state")
    return (
        messages.stream_conversation_state(stream, output_dir).drain().drop("matches")
    )


def stream_distinct_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit deduplicated warehouse jobs from the message stream."""
    stream = stream_table(spark, data_dir, "chat_messages")
    return messages.stream_distinct_jobs(
        stream, output_dir or new_staging_path(spark, "jobs")
    ).drain()


def stream_task_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track envelope tasks to their terminal state and write unfinished ones to ``incomplete``."""
    output_dir = output_dir or new_staging_path(spark, "task_status")
    stream = stream_table(spark, data_dir, "a2a_responses")
    status = tasks.stream_task_status(stream, output_dir).drain().drop("incomplete")
    # The log is fully consumed, so treat all unfinished tasks as incomplete without waiting.
    write_snapshot(status.filter("NOT finished"), f"{output_dir}/incomplete")
    return status


def stream_task_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one event per envelope task when it reaches a terminal state or is idle for an hour.

    An unfinished task that has not timed out by the end of the log is emitted in a later run.
    """
    stream = stream_table(spark, data_dir, "a2a_responses")
    return tasks.stream_task_events(
        stream, output_dir or new_staging_path(spark, "task_events")
    ).drain()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each request's outcome from the request and error streams."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("chat_requests", "request_errors")
    ]
    output_dir = output_dir or new_staging_path(spark, "request_outcomes")
    return errors.stream_request_outcomes(*streams, output_dir).drain()


def stream_denials_per_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate access denials in the error stream by hour."""
    stream = stream_table(spark, data_dir, "request_errors")
    return errors.stream_denials_per_hour(
        stream, output_dir or new_staging_path(spark, "denials")
    ).drain()


def stream_publish_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert agent changes into the catalog as they arrive."""
    live_catalog = catalog.stream_publish_agents(
        read_table(spark, data_dir, "agents"),
        stream_table(spark, data_dir, "agent_changes"),
        output_dir or new_staging_path(spark, "live_catalog"),
    )
    return live_catalog.drain().select(
        "name",
        "display_name",
        "description",
        "last_change_id",
        "published_context.system_instruction",
        item_count("published_context.example_queries").alias("query_count"),
    )


def stream_verified_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag incoming questions with exact matches from their agent's verified queries."""
    return catalog.stream_verified_matches(
        stream_table(spark, data_dir, "chat_requests"),
        read_table(spark, data_dir, "agents"),
        output_dir or new_staging_path(spark, "live_matches"),
    ).drain()
