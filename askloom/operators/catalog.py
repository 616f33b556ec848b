"""Merge changes into the agent and conversation catalog, and resolve request context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
)

from askloom.functions.json_text import with_json
from askloom.functions.names import agent_name, conversation_name
from askloom.operators.joins import lookup
from askloom.operators.ordered import as_of_join
from askloom.schemas import CONTEXT

AGENT_COLUMNS = ("name", "display_name", "description", "published_context")
BINDING_COLUMNS = ("conv_id", "agents", "created_at")

_CHANGE_ERROR_SQL = """CASE
    WHEN coalesce(project_id, '') = '' THEN 'no project id'
    WHEN coalesce(agent_id, '') = '' THEN 'no agent id' END"""

_CONTEXT_SOURCE_SQL = """CASE
    WHEN inline_context IS NOT NULL THEN 'inline'
    WHEN agent IS NOT NULL THEN 'agent'
    WHEN conv_id IS NOT NULL THEN 'conversation'
    ELSE 'none' END"""


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return distinct changes missing a project or agent id, with the rejection ``reason``."""
    validated = changes.selectExpr("*", f"{_CHANGE_ERROR_SQL} AS reason")
    return validated.filter("reason IS NOT NULL").dropDuplicates(["change_id"])


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that have both a project id and an agent id, and add the agent's ``name``."""
    name = agent_name("project_id", "location_id", "agent_id")
    return changes.filter(f"{_CHANGE_ERROR_SQL} IS NULL").withColumn("name", name)


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact changes to one row per agent: its initial fields, latest context and last change id.

    Duplicates and arrival order do not affect the result, so it can run as a streaming aggregation.
    """
    compacted = (
        filter_valid_changes(changes)
        .groupBy("name")
        .agg(
            min_by(struct(*AGENT_COLUMNS[1:]), "change_id").alias("first"),
            max_by("published_context", "change_id").alias("last_context"),
            F.max("change_id").alias("last_change_id"),
        )
    )
    return compacted.select("name", "first.*", "last_context", "last_change_id")


def apply_changes(
    agents: DataFrame, compacted: DataFrame, keep_unchanged: bool = True
) -> DataFrame:
    """Merge compacted changes into ``agents``, adding ``action`` and ``last_change_id``."""
    existing = agents.select("name", struct(*AGENT_COLUMNS[1:]).alias("stored"))
    return compacted.join(
        existing, "name", "full" if keep_unchanged else "left"
    ).selectExpr(
        "name",
        "IF(stored IS NULL, display_name, stored.display_name) AS display_name",
        "IF(stored IS NULL, description, stored.description) AS description",
        "IF(last_change_id IS NULL, stored.published_context, last_context) AS published_context",
        """CASE WHEN stored IS NULL THEN 'created' WHEN last_change_id IS NULL THEN 'kept'
            ELSE 'updated' END AS action""",
        "last_change_id",
    )


def upsert_agents(agents: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert agents by name, inserting new ones and updating only the context of existing ones."""
    return apply_changes(agents, compact_changes(changes))


def insert_missing(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert incoming rows with new keys, flagged ``created``, leaving existing rows unchanged.

    Keys must be unique on both sides. Columns missing from either side are filled with nulls.
    """
    new_rows = incoming.join(current.select(key), key, "left_anti")
    existing = current.withColumn("created", lit(False))
    return existing.unionByName(
        new_rows.withColumn("created", lit(True)), allowMissingColumns=True
    )


def create_or_reuse_agents(agents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the catalog with missing agents created from their first change.

    ``reuses`` counts the changes that did not create an agent. An agent is ``outdated`` if its
    verified queries differ from those in its latest change.
    """
    compacted = compact_changes(changes)
    catalog = insert_missing(
        agents.select(*AGENT_COLUMNS), compacted.select(*AGENT_COLUMNS), "name"
    )
    change_counts = (
        filter_valid_changes(changes)
        .groupBy("name")
        .agg(count_distinct("change_id").alias("calls"))
    )
    change_summary = compacted.select("name", "last_context").join(
        change_counts, "name"
    )
    return catalog.join(change_summary, "name", "left").selectExpr(
        *AGENT_COLUMNS,
        "created",
        "coalesce(calls, 0) - CAST(created AS int) AS reuses",
        """calls IS NOT NULL AND coalesce(last_context.example_queries, array())
            != coalesce(published_context.example_queries, array()) AS outdated""",
    )


def derive_conversation_bindings(requests: DataFrame) -> DataFrame:
    """Derive each conversation's agent binding from its earliest complete request."""
    complete_requests = requests.filter(
        "conv_id != '' AND agent != '' AND billing_project != ''"
    )
    first_request = F.min(struct("ts", "request_id", "agent", "billing_project")).alias(
        "first"
    )
    return (
        complete_requests.groupBy("conv_id")
        .agg(first_request)
        .select(
            "conv_id",
            array("first.agent").alias("agents"),
            col("first.ts").alias("created_at"),
            conversation_name("first.billing_project", "conv_id").alias(
                "resource_name"
            ),
        )
    )


def locate_context(requests: DataFrame, bindings: DataFrame) -> DataFrame:
    """Add each request's ``context_source``, with its ``agent_name`` or parsed ``inline`` context.

    Inline context takes precedence, followed by the request's agent, then the conversation's first
    agent. There is no fallback if the selected source fails to resolve.
    """
    bound_agents = bindings.selectExpr("conv_id", "get(agents, 0) AS bound_agent")
    with_source = lookup(requests, bound_agents, ["conv_id"]).selectExpr(
        *requests.columns,
        f"{_CONTEXT_SOURCE_SQL} AS context_source",
        "IF(inline_context IS NULL, coalesce(agent, bound_agent), NULL) AS agent_name",
    )
    return with_json(with_source, "inline", "inline_context", CONTEXT)


def resolve_context(
    requests: DataFrame, bindings: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return each distinct request's effective ``context``, or null if its source has none."""
    deduped = requests.select(
        "request_id", "inline_context", "agent", "conv_id"
    ).distinct()
    with_source = locate_context(deduped, bindings).drop(
        "inline_context", "agent", "conv_id"
    )
    published = agents.selectExpr("name AS agent_name", "published_context")
    return lookup(with_source, published, ["agent_name"]).selectExpr(
        "request_id",
        "context_source",
        "agent_name",
        "coalesce(inline, published_context) AS context",
    )


def context_at_request_time(
    requests: DataFrame, agents: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the agent's published ``context`` as of each distinct request's timestamp.

    Uses the latest change submitted by that time, identified by ``change_id``, and falls back to
    the stored context. ``agent_existed`` is false if neither exists.
    """
    published = filter_valid_changes(changes).selectExpr(
        "name AS agent",
        "submitted_at AS ts",
        "change_id",
        "published_context AS context",
    )
    deduped = requests.select("request_id", "agent", "ts").distinct()
    with_change_id = as_of_join(deduped, published, ["agent"], "change_id")
    # Stored contexts get a null change id, so one null-safe join covers both sources.
    contexts = (
        published.drop("ts")
        .dropDuplicates(["change_id"])
        .unionByName(
            agents.selectExpr("name AS agent", "published_context AS context"),
            allowMissingColumns=True,
        )
    )
    versions = contexts.withColumn("agent_existed", lit(True))
    joined = lookup(
        with_change_id.drop("ts"), versions, ["agent", "change_id"], null_safe=True
    )
    return joined.fillna({"agent_existed": False})
