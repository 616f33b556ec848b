"""Queries that maintain the agent catalog, and validate and run its verified queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from askloom.functions.columns import item_count
from askloom.jobs import answers
from askloom.jobs import catalog as catalog_jobs
from askloom.operators import catalog, verified
from askloom.plans.trees.table import tree_bindings
from askloom.sources.bindings import Bindings
from askloom.sources.tables import read_table, read_tables
from askloom.sources.workspace import new_staging_path


def publish_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert agent changes into the catalog and return the resulting agents.

    Rerunning with the same ``output_dir`` writes only the agents that changed.
    """
    agents, changes = read_tables(spark, data_dir, "agents", "agent_changes")
    output_dir = output_dir or new_staging_path(spark, "published")
    return catalog_jobs.publish_agents(agents, changes, output_dir).select(
        "name",
        "action",
        "display_name",
        "description",
        "published_context.system_instruction",
        item_count("published_context.tables").alias("table_count"),
        item_count("published_context.example_queries").alias("query_count"),
    )


def preview_publish_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List verified queries that pending changes would add, remove or modify, with their usage."""
    table_names = ("agents", "agent_changes", "chat_requests", "conversation_bindings")
    return verified.compute_publish_impact(*read_tables(spark, data_dir, *table_names))


def create_or_reuse_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create missing agents and flag reused agents whose verified queries are outdated."""
    agents, changes = read_tables(spark, data_dir, "agents", "agent_changes")
    output_dir = output_dir or new_staging_path(spark, "ensured_agents")
    return catalog_jobs.ensure_agents(agents, changes, output_dir).select(
        "name",
        "created",
        "display_name",
        "description",
        "published_context.system_instruction",
        item_count("published_context.example_queries").alias("query_count"),
        "reuses",
        "outdated",
    )


def create_or_reuse_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register every conversation referenced by a request, leaving existing ones unchanged."""
    bindings, requests = read_tables(
        spark, data_dir, "conversation_bindings", "chat_requests"
    )
    output_dir = output_dir or new_staging_path(spark, "ensured_conversations")
    return catalog_jobs.ensure_conversations(bindings, requests, output_dir).selectExpr(
        "conv_id",
        "created",
        "concat_ws(',', agents) AS agents",
        "created_at",
        "resource_name",
    )


def resolve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's effective context: inline, from its agent or from its conversation."""
    tables = read_tables(
        spark, data_dir, "chat_requests", "conversation_bindings", "agents"
    )
    is_resolved = isnotnull("context")
    return catalog.resolve_context(*tables).select(
        "request_id",
        "context_source",
        "agent_name",
        is_resolved.alias("resolved"),
        "context.system_instruction",
        when(is_resolved, item_count("context.tables")).alias("table_count"),
        when(is_resolved, item_count("context.example_queries")).alias("query_count"),
    )


def context_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's published context as of each request's timestamp."""
    requests, *tables = read_tables(
        spark, data_dir, "chat_requests", "agents", "agent_changes"
    )
    return catalog.context_at_request_time(
        verified.filter_stored_agent_requests(requests), *tables
    ).select(
        "request_id",
        "agent",
        "agent_existed",
        "change_id",
        "context.system_instruction",
        item_count("context.example_queries").alias("query_count"),
    )


def validate_verified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error, if any, that prevents each verified query from matching or running."""
    return verified.validate_catalog(read_table(spark, data_dir, "agents"))


def run_verified_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Run every verified query whose tables are bound, and return one row per result cell.

    ``bindings`` defines the tables the SQL may read and defaults to the tree table only.
    """
    agents = read_table(spark, data_dir, "agents")
    output_dir = output_dir or new_staging_path(spark, "catalog_run")
    bindings = tree_bindings(data_dir) if bindings is None else bindings
    return answers.run_catalog(agents, bindings, output_dir)


def verified_query_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each verified query was used and where different SQL ran instead."""
    tables = read_tables(spark, data_dir, "agents", "chat_requests", "chat_messages")
    return verified.verified_query_usage(*tables)
