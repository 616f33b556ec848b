"""Queries that answer, match and cluster user questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.jobs import answers, training
from askloom.operators import estimates, questions, verified
from askloom.operators.analytics import filter_equals
from askloom.plans.trees.table import PLACEHOLDER_SPECIES, TREES, tree_bindings
from askloom.sources.bindings import Bindings
from askloom.sources.tables import read_table, read_tables
from askloom.sources.workspace import new_staging_path


def answer_verified_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Answer every request whose question has a verified query, and store the results.

    ``bindings`` defines the tables the SQL may read and defaults to the tree table only.
    """
    tables = read_tables(
        spark, data_dir, "chat_requests", "agents", "conversation_bindings"
    )
    output_dir = output_dir or new_staging_path(spark, "verified_answers")
    bindings = tree_bindings(data_dir) if bindings is None else bindings
    return answers.answer_verified_questions(*tables, bindings, output_dir).drop(
        "reason"
    )


def answer_followups_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The species and caretaker that each follow-up means, on either transport, with figures."""
    table_names = ("chat_requests", "chat_messages", "a2a_responses", "trees")
    requests, *tables = read_tables(spark, data_dir, *table_names)
    return answers.answer_follow_ups(
        filter_equals(requests, "table_name", TREES),
        *tables,
        ("species", "care_taker"),
        "dbh",
        PLACEHOLDER_SPECIES,
        output_dir or new_staging_path(spark, "follow_ups"),
    ).withColumnsRenamed({"row_count": "tree_count", "mean": "avg_dbh"})


def replayed_versus_logged_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Rerun the SQL of logged verified answers and report cells that differ from the log."""
    logs = read_tables(spark, data_dir, "chat_messages", "a2a_responses")
    bindings = tree_bindings(data_dir) if bindings is None else bindings
    return answers.replay_logged_results(
        *logs, bindings, output_dir or new_staging_path(spark, "replay")
    )


def match_verified_fuzzy(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Fuzzy-match each request to its agent's most similar verified query to handle paraphrases."""
    requests, agents = read_tables(spark, data_dir, "chat_requests", "agents")
    agent_requests = (
        verified.filter_stored_agent_requests(requests)
        .select("request_id", "agent", "question")
        .distinct()
    )
    matched = verified.match_verified_queries(agent_requests, agents, min_score)
    return matched.select(
        "request_id", "agent", "entry_no", "matched_question", "score"
    )


def approx_nearest_verified_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest verified question to reuse for questions not in any catalog."""
    tables = read_tables(spark, data_dir, "chat_requests", "agents")
    return verified.find_nearest_verified_questions(*tables)


def learned_verified_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict which questions get a verified answer, and score the last week."""
    tables = read_tables(spark, data_dir, "chat_requests", "chat_messages", "agents")
    return training.learn_verified_match(
        *tables, output_dir or new_staging_path(spark, "match_model")
    )


def question_families(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Cluster each agent's questions into groups of paraphrases."""
    return questions.cluster_questions(
        read_table(spark, data_dir, "chat_requests"), min_similarity
    )


def unverified_question_ranking(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each agent's top ``k`` candidates for new verified queries."""
    requests, messages = read_tables(spark, data_dir, "chat_requests", "chat_messages")
    return questions.rank_unverified_questions(requests, messages, k)


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent questions across all agents, with approximate counts."""
    return estimates.estimate_frequent_questions(
        read_table(spark, data_dir, "chat_requests")
    )


def followup_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often users ask a suggested question next, by suggestion position."""
    return questions.compute_followup_uptake(
        read_table(spark, data_dir, "chat_messages")
    )
