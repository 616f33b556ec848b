"""Queries for service usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.operators import estimates, usage
from askloom.sources.tables import read_table, read_tables


def verified_answer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of turns answered from a verified query, per transport and agent."""
    tables = read_tables(
        spark, data_dir, "chat_messages", "a2a_responses", "chat_requests"
    )
    return usage.verified_answer_rate(*tables)


def compare_connection_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic, answers, verified answers and failures per connection mode."""
    table_names = ("chat_requests", "chat_messages", "a2a_responses", "request_errors")
    return usage.compare_connection_modes(*read_tables(spark, data_dir, *table_names))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source table is asked about and queried."""
    return usage.table_usage(
        *read_tables(spark, data_dir, "chat_requests", "chat_messages")
    )


def jobs_by_billing_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute warehouse jobs to their billing project and the identity that ran them."""
    tables = read_tables(
        spark, data_dir, "chat_requests", "chat_messages", "a2a_responses"
    )
    return usage.jobs_by_billing_identity(*tables)


def result_cache_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination tables shared by multiple jobs."""
    return usage.result_cache_reuse(read_table(spark, data_dir, "chat_messages"))


def approx_callers_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct callers per agent, weekly and overall."""
    return estimates.estimate_callers_per_agent(
        read_table(spark, data_dir, "chat_requests")
    )


def approx_turn_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail turn latency per day."""
    return estimates.estimate_turn_latency(read_table(spark, data_dir, "chat_messages"))
