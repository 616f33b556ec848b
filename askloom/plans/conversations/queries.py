"""Queries over message sequences within conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.operators import history, insights, recaps, turns
from askloom.operators.analytics import filter_equals
from askloom.operators.follow_ups import drill_down_results
from askloom.plans.trees.table import PLACEHOLDER_SPECIES, TREES
from askloom.sources.tables import read_table, read_tables


def assign_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a turn and a step within that turn."""
    return turns.assign_turns(_read_messages(spark, data_dir))


def summarize_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turn's question with a trace of its event types, job IDs and result names."""
    return turns.summarize_turns(_read_messages(spark, data_dir))


def query_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tables, SQL and job that produced each logged result."""
    return turns.query_lineage(_read_messages(spark, data_dir))


def link_charts_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each chart to the result set it references."""
    return turns.link_charts_to_results(_read_messages(spark, data_dir))


def history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the history preceding each question, in messages and bytes."""
    return history.compute_history_lengths(_read_messages(spark, data_dir))


def replay_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages sent with each question, for client-side and server-side histories."""
    return history.replay_history(
        *read_tables(spark, data_dir, "chat_messages", "chat_requests")
    )


def replay_cost_by_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much history clients resend per turn and how much compaction would save."""
    return history.compute_replay_cost(
        *read_tables(spark, data_dir, "chat_messages", "chat_requests")
    )


def compact_history(
    spark: SparkSession, data_dir: str, last_turns: int | None = 2
) -> DataFrame:
    """Compact each question's history to the questions and answers of the most recent turns."""
    return history.compact_history(_read_messages(spark, data_dir), last_turns)


def history_carry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each follow-up's SQL uses a value available only in the previous result."""
    return history.history_carry_check(_read_messages(spark, data_dir))


def summarize_older_turns(
    spark: SparkSession, data_dir: str, keep_turns: int = 2
) -> DataFrame:
    """Replace all but the last ``keep_turns`` turns of each conversation with short summaries."""
    return recaps.summarize_older_turns(_read_messages(spark, data_dir), keep_turns)


def suggest_followup_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate key insights and follow-up questions for each answered turn."""
    messages = _read_messages(spark, data_dir)
    return insights.generate_insights_and_suggestions(
        messages, placeholders=PLACEHOLDER_SPECIES
    )


def drill_down_logged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main caretaker and mean diameter of the top species in each logged tree result."""
    messages, requests, trees = read_tables(
        spark, data_dir, "chat_messages", "chat_requests", "trees"
    )
    tree_requests = filter_equals(requests, "table_name", TREES)
    results = drill_down_results(
        messages, tree_requests, trees, "species", "care_taker", "dbh"
    )
    return results.withColumnsRenamed(
        {"parent_rows": "species_trees", "row_count": "tree_count", "mean": "avg_dbh"}
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")
