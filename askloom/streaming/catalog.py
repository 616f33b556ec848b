"""Streaming jobs that update or query the agent catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askloom.operators import catalog
from askloom.operators.verified import (
    deduplicate_entries,
    match_by_wording,
    filter_stored_agent_requests,
)
from askloom.sources.workspace import stage
from askloom.streaming import sinks
from askloom.streaming.batches import latest_by


def stream_publish_agents(
    agents: DataFrame, changes: DataFrame, output_dir: str, interval: str | None = None
) -> sinks.LiveTable:
    """Upsert a stream of changes into the catalog, routing invalid ones to ``invalid_changes``.

    The state is one row per changed agent, holding its earliest and latest change, so a late or
    replayed change never overwrites a newer context.
    """
    initial_df = agents.selectExpr(
        *catalog.AGENT_COLUMNS,
        "'kept' AS action",
        "CAST(NULL AS bigint) AS last_change_id",
    )
    agents_table = sinks.maintain_batched_table(
        catalog.compact_changes(changes),
        latest_by("name"),
        f"{output_dir}/agents",
        interval,
        finish=lambda batch_df: catalog.apply_changes(
            agents, batch_df, keep_unchanged=False
        ),
        initial=initial_df,
    )
    invalid_table = sinks.append_rows(
        catalog.invalid_changes(changes), f"{output_dir}/invalid_changes", interval
    )
    return sinks.LiveTable(
        [*agents_table.queries, *invalid_table.queries], agents_table.read
    )


def stream_verified_matches(
    requests: DataFrame, agents: DataFrame, output_dir: str, interval: str | None = None
) -> sinks.LiveTable:
    """Append each new stored-agent request with the verified entry it matches exactly, if any."""
    entries = stage(deduplicate_entries(agents), "entries")

    def match_requests(batch_df: DataFrame) -> DataFrame:
        return match_by_wording(batch_df, entries).selectExpr(
            "request_id",
            "agent",
            "entry_no IS NOT NULL AS matched",
            "entry_no",
            "sql_query",
        )

    questions = filter_stored_agent_requests(requests).select(
        "request_id", "agent", "question"
    )
    deduped_df = questions.dropDuplicates(["request_id"])
    return sinks.maintain_batched_table(
        deduped_df, None, output_dir, interval, finish=match_requests, cache=True
    )
