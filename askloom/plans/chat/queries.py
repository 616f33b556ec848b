"""End-to-end jobs for each connection mode. ``output_format`` is ``parsed`` or ``verbatim``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.jobs import chat, endpoint
from askloom.sources.tables import read_table, read_tables
from askloom.sources.workspace import new_staging_path

_CATALOG_TABLES = ("agents", "agent_changes")
_NATIVE_LOG_TABLES = ("chat_requests", "chat_messages")


def inline_chat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    output_format: str = "parsed",
) -> DataFrame:
    """Validate inline-context chats, compute their metrics and save them."""
    tables = read_tables(spark, data_dir, *_NATIVE_LOG_TABLES)
    return chat.process_inline_chats(
        *tables, output_dir or new_staging_path(spark, "inline"), output_format
    )


def agent_chat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    output_format: str = "parsed",
) -> DataFrame:
    """Publish the agents, then compute metrics for their stateless chats and save the chats."""
    tables = read_tables(spark, data_dir, *_CATALOG_TABLES, *_NATIVE_LOG_TABLES)
    return chat.process_agent_chats(
        *tables, output_dir or new_staging_path(spark, "stateless"), output_format
    )


def stateful_chat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    output_format: str = "parsed",
) -> DataFrame:
    """Ensure agents and server-side conversations exist, then save each conversation's history."""
    tables = read_tables(
        spark, data_dir, *_CATALOG_TABLES, "conversation_bindings", *_NATIVE_LOG_TABLES
    )
    return chat.process_stateful_chats(
        *tables, output_dir or new_staging_path(spark, "stateful"), output_format
    )


def a2a_chat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    output_format: str = "parsed",
) -> DataFrame:
    """Decode and save envelope responses, with the context to resume and any verified match."""
    responses = read_table(spark, data_dir, "a2a_responses")
    return chat.process_envelope_chats(
        responses, output_dir or new_staging_path(spark, "a2a"), output_format
    )


def ask_endpoint_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the hosted endpoint's response (events or an error) for every request."""
    tables = read_tables(
        spark, data_dir, "chat_requests", "request_errors", "chat_messages"
    )
    return endpoint.rebuild_responses(
        *tables, output_dir or new_staging_path(spark, "endpoint")
    )
