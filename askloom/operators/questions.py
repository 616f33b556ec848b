"""Question analytics: paraphrase clusters, unverified questions, and follow-up uptake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, transform

from askloom.functions import messages as msg
from askloom.functions.columns import explode_with_position
from askloom.functions.text import normalize_question, word_tokens
from askloom.operators.analytics import count_by, top_per_group
from askloom.operators.graphs import connected_components
from askloom.operators.joins import lookup
from askloom.operators.ordered import running
from askloom.operators.similarity.links import build_similarity_edges
from askloom.operators.similarity.prefix_filter import stage_with_ids
from askloom.operators.turns import select_turn_messages
from askloom.operators.verified import (
    match_verified_queries,
    filter_stored_agent_requests,
)
from askloom.sources.workspace import stage


def extract_normalized_questions(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate requests, normalize ``question`` and drop rows where it is null."""
    distinct_requests = requests.select(
        "request_id", *extra_cols, "question"
    ).distinct()
    normalized = distinct_requests.withColumn(
        "question", normalize_question("question")
    )
    return normalized.filter("question IS NOT NULL")


def cluster_questions(requests: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Cluster each agent's distinct questions into connected components by token similarity.

    Each cluster (``family``) is labeled with its lexicographically smallest question, and could be
    served by a single verified query.
    """
    normalized = extract_normalized_questions(
        requests.filter("agent IS NOT NULL"), "agent"
    )
    counts = count_by(normalized, ["agent", "question"], "asks")
    questions = stage_with_ids(
        counts.withColumn("tokens", word_tokens("question")), "questions"
    )
    components = connected_components(
        build_similarity_edges(questions, ["agent"], min_similarity)
    )
    linked = stage(
        components.join(questions.select("id", "question"), "id"), "linked_questions"
    )
    clusters = linked.groupBy("component").agg(
        F.min("question").alias("family"), count("*").alias("family_size")
    )
    membership = lookup(linked.drop("question"), clusters, ["component"])
    return questions.join(membership, "id", "left").selectExpr(
        "agent",
        "question",
        "asks",
        "coalesce(family, question) AS family",
        "coalesce(family_size, 1) AS family_size",
    )


def find_uncovered_question_clusters(
    requests: DataFrame, agents: DataFrame, min_asks: int = 2
) -> DataFrame:
    """Return question clusters missing from a stored agent's catalog, with ``asks >= min_asks``.

    Each row has the cluster's most frequent ``question`` and that question's most frequent
    ``table_name``. Ties are broken by the smallest value.
    """
    agent_names = agents.selectExpr("name AS agent")
    agent_requests = filter_stored_agent_requests(requests).select(
        "request_id", "agent", "question", "table_name"
    )
    matches = match_verified_queries(
        lookup(agent_requests, agent_names, ["agent"], "left_semi"), agents
    )
    unmatched = extract_normalized_questions(
        matches.filter("entry_no IS NULL"), "agent", "table_name"
    )
    unmatched = stage(unmatched, "unmatched")
    clusters = (
        cluster_questions(unmatched)
        .groupBy("agent", "family")
        .agg(
            expr("min(struct(-asks, question)).question AS question"),
            F.sum("asks").alias("asks"),
        )
    )
    table_counts = count_by(
        unmatched.dropna(), ["agent", "question", "table_name"], "asks"
    )
    top_tables = table_counts.groupBy("agent", "question").agg(
        expr("min(struct(-asks, table_name)).table_name AS table_name")
    )
    frequent = clusters.filter(col("asks") >= min_asks)
    return frequent.join(top_tables, ["agent", "question"], "left").select(
        *clusters.columns, "table_name"
    )


def rank_unverified_questions(
    requests: DataFrame, messages: DataFrame, k: int = 10
) -> DataFrame:
    """Return each agent's ``k`` questions most often answered with generated SQL only."""
    sql_messages = messages.filter(msg.is_generated_sql() | msg.is_match())
    answered = sql_messages.groupBy("request_id").agg(
        bool_or(msg.is_match()).alias("verified")
    )
    questions = extract_normalized_questions(
        requests.filter("agent IS NOT NULL"), "agent", "caller"
    )
    unverified = questions.join(answered.filter("NOT verified"), "request_id")
    counts = unverified.groupBy("agent", "question").agg(
        count("*").alias("asks"), count_distinct("caller").alias("callers")
    )
    top_questions = top_per_group(counts, ["agent"], "question", "asks", k)
    return top_questions.select("agent", "place", "question", "asks", "callers")


def compute_followup_uptake(messages: DataFrame) -> DataFrame:
    """Compute how often a suggested follow-up is asked next, by its position in the list."""
    texts = msg.case_by_kind(user="array(user_message.text)", text=f"{msg.TEXT}.parts")
    normalized_texts = transform(texts, normalize_question).alias("wordings")
    with_next_question = running(
        select_turn_messages(
            messages, msg.is_reply("text", "FOLLOWUP_QUESTIONS"), normalized_texts
        ),
        ["conv_id"],
        "seq",
        latest={"next_question": expr("IF(is_question, wordings, NULL)")},
        descending=True,
    )
    suggestions = explode_with_position(
        with_next_question.filter("NOT is_question"),
        "wordings",
        "part_no",
        "suggestion",
    )
    counts = (
        suggestions.filter("suggestion IS NOT NULL")
        .groupBy("part_no")
        .agg(
            count("*").alias("offered"),
            count("next_question").alias("continued"),
            expr("count_if(get(next_question, 0) = suggestion) AS taken"),
        )
    )
    return counts.selectExpr("*", "taken / offered AS uptake_rate")
