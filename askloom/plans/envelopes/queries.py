"""Queries over envelope responses, alone or together with native messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.operators import activity, decoding, events, replay, unfolding
from askloom.sources.responses import read_parts
from askloom.sources.snapshots import write_snapshot
from askloom.sources.tables import read_table, read_tables
from askloom.sources.workspace import new_staging_path


def split_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each response into ordered envelopes tagged with the response's context ID."""
    return decoding.split_envelopes(read_table(spark, data_dir, "a2a_responses"))


def a2a_result_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tables, SQL and job that produced each envelope transport result."""
    return replay.build_envelope_lineage(read_table(spark, data_dir, "a2a_responses"))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode envelopes into one typed row per task, standalone status or part."""
    return decoding.decode_envelopes(read_table(spark, data_dir, "a2a_responses"))


def markdown_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all Markdown result tables into one row per cell."""
    responses = read_table(spark, data_dir, "a2a_responses")
    return unfolding.explode_markdown_cells(read_parts(responses, "result_data"))


def a2a_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group responses into conversations and report follow-ups routed to the wrong one."""
    return activity.summarize_response_threads(
        *read_tables(spark, data_dir, "a2a_responses", "chat_requests")
    )


def _read_transport_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "chat_messages", "a2a_responses")
