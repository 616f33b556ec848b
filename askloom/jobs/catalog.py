"""Jobs that maintain the catalog of agents and conversations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, max_by, struct

from askloom.operators import catalog
from askloom.operators.joins import lookup
from askloom.sources.segments import SegmentContents, Segment, SegmentStore
from askloom.sources.snapshots import write_outputs, write_snapshot
from askloom.sources.workspace import run_concurrently, stage, stage_and_measure


def publish_agents(agents: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally upsert into the ``catalog`` and return it; quarantine ``invalid_changes``.

    The first run is seeded from ``agents``. Later runs treat the stored catalog as the source of
    truth and write only changed agents. Changes no newer than an agent's last applied change are
    ignored. The ``action`` column reports each agent's net change since the catalog was seeded.
    """
    spark = changes.sparkSession
    store = SegmentStore(spark, f"{output_dir}/catalog")

    def publish() -> None:
        if not store.segments:
            initial_agents = catalog.upsert_agents(agents, changes)
            store.append(SegmentContents({"agents": initial_agents}), mergeable=False)
            return
        changed_agents, changed_count = stage_and_measure(
            _get_changed_agents(store, changes), "agents", count("*")
        )
        if changed_count:
            store.append(SegmentContents({"agents": changed_agents}))
            store.merge(
                lambda segments: SegmentContents(
                    {"agents": _read_latest_agents(store, segments)}
                )
            )

    invalid_changes = catalog.invalid_changes(changes)
    run_concurrently(
        spark,
        publish,
        lambda: write_snapshot(invalid_changes, f"{output_dir}/invalid_changes"),
    )
    return _read_latest_agents(store, store.segments)


def compact_catalog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact a published catalog into one segment to speed up reads, and return it."""
    store = SegmentStore(spark, f"{output_dir}/catalog")
    store.merge(
        lambda segments: SegmentContents(
            {"agents": _read_latest_agents(store, segments)}
        ),
        whole=True,
    )
    return _read_latest_agents(store, store.segments)


def replace_agents(agents: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the changes, then write and return all ``agents``; quarantine ``invalid_changes``."""
    return _write_catalog(catalog.upsert_agents(agents, changes), changes, output_dir)


def ensure_agents(agents: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    """Insert missing agents, then write and return ``agents``; quarantine ``invalid_changes``."""
    return _write_catalog(
        catalog.create_or_reuse_agents(agents, changes), changes, output_dir
    )


def ensure_conversations(
    bindings: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Insert missing conversations from ``requests``; write and return ``conversation_bindings``."""
    existing = bindings.select(*catalog.BINDING_COLUMNS)
    merged = catalog.insert_missing(
        existing, catalog.derive_conversation_bindings(requests), "conv_id"
    )
    return write_snapshot(merged, f"{output_dir}/conversation_bindings")


def _write_catalog(agents: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    invalid_changes = catalog.invalid_changes(changes)
    return write_outputs(output_dir, agents=agents, invalid_changes=invalid_changes)[
        "agents"
    ]


def _get_changed_agents(store: SegmentStore, changes: DataFrame) -> DataFrame:
    compacted_changes = stage(catalog.compact_changes(changes), "changes")
    affected_agents = lookup(
        store.read("agents"), compacted_changes.select("name"), ["name"], "left_semi"
    )
    current_agents = stage(_get_latest_versions(affected_agents), "current_agents")
    previous_state = current_agents.selectExpr(
        "name", "last_change_id AS applied", "action AS earlier_action"
    )
    upserted_agents = catalog.apply_changes(
        current_agents, compacted_changes, keep_unchanged=False
    )
    changed_agents = upserted_agents.join(previous_state, "name", "left").filter(
        "(last_change_id <= applied) IS NOT TRUE"
    )
    action = expr("IF(earlier_action = 'created', earlier_action, action)")
    return changed_agents.withColumn("action", action).select(upserted_agents.columns)


def _read_latest_agents(store: SegmentStore, segments: Sequence[Segment]) -> DataFrame:
    """Read the latest version of each agent across the given segments.

    The oldest segment may hold the whole catalog, so it is only anti-joined, never aggregated.
    """
    base_agents = store.read("agents", segments[:1]).drop("segment")
    if len(segments) == 1:
        return base_agents
    updates = store.read("agents", segments[1:])
    unchanged_agents = lookup(
        base_agents, updates.select("name"), ["name"], "left_anti"
    )
    return unchanged_agents.unionByName(_get_latest_versions(updates))


def _get_latest_versions(agents: DataFrame) -> DataFrame:
    row = struct(*agents.drop("segment").columns)
    return (
        agents.groupBy("name").agg(max_by(row, "segment").alias("row")).select("row.*")
    )
