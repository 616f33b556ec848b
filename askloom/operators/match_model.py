"""Predict whether the service will answer a question with a verified query.

The model has two features: the question's token similarity to its agent's closest catalog entry,
and whether the logs show it to be a paraphrase of one of that agent's entries. The prediction is
the smoothed verified-answer rate among training examples with the same features. Training is
count-based, so it is deterministic and needs only a few aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    when,
    xxhash64,
)

from askloom.functions import messages as msg
from askloom.functions.text import normalize_question, word_tokens
from askloom.operators.analytics import count_by, top_per_group
from askloom.operators.joins import lookup
from askloom.operators.verified import (
    explode_catalog_entries,
    match_verified_queries,
    filter_stored_agent_requests,
)
from askloom.sources.snapshots import read_snapshot, write_snapshot
from askloom.sources.workspace import run_concurrently

_MIN_SIMILARITY = 0.5
_NUM_BANDS = 10
_PRIOR_WEIGHT = 2


def build_labelled_examples(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Label answered requests to stored agents with ``verified`` and the matched catalog entry."""
    matched_entry = when(msg.is_match(), col(f"{msg.MATCH}.natural_language_question"))
    message_flags = messages.select(
        "request_id",
        msg.is_answer().alias("answered"),
        msg.is_match().alias("verified"),
        matched_entry.alias("matched_entry"),
    )
    replies = (
        message_flags.filter("answered OR verified")
        .groupBy("request_id")
        .agg(
            bool_or("answered").alias("answered"),
            bool_or("verified").alias("verified"),
            normalize_question(F.min("matched_entry")).alias("matched_entry"),
        )
    )
    agent_requests = filter_stored_agent_requests(requests)
    distinct_requests = agent_requests.select(
        "request_id", "ts", "agent", "question"
    ).distinct()
    return distinct_requests.join(
        replies.filter("answered").drop("answered"), "request_id"
    )


def with_similarity_features(questions: DataFrame, agents: DataFrame) -> DataFrame:
    """Add each question's token hash (``signature``) and similarity bucket (``band``)."""
    return match_verified_queries(questions, agents, _MIN_SIMILARITY).select(
        *questions.columns,
        xxhash64(sort_array(word_tokens("question"))).alias("signature"),
        expr(f"floor(coalesce(score, 0) * {_NUM_BANDS}) AS band"),
    )


@dataclass(frozen=True)
class MatchModel:
    """Count-based model of the probability of a verified answer.

    ``rewordings`` maps each signature to its most frequently matched entry. ``rates`` holds the
    probability for each feature combination.
    """

    rewordings: DataFrame
    rates: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, agents: DataFrame) -> MatchModel:
        """Fit the model to labelled examples prepared by ``with_similarity_features``."""
        pair_counts = count_by(
            examples.filter("matched_entry IS NOT NULL"), ["signature", "matched_entry"]
        )
        rewordings = top_per_group(
            pair_counts, ["signature"], "matched_entry", "row_count"
        ).selectExpr(
            "signature", "matched_entry AS usual_entry", "row_count AS support"
        )
        # Use leave-one-out support to avoid target leakage; otherwise every verified example
        # would look like a paraphrase.
        self_support = expr("CAST(matched_entry <=> usual_entry AS int)")
        counts = (
            _with_feature_cross(examples, rewordings, agents, self_support)
            .groupBy("cell")
            .agg(count("*").alias("examples"), count_if("verified").alias("verified"))
        )
        feature_grid = examples.sparkSession.range(
            2 * (_NUM_BANDS + 1), numPartitions=1
        ).toDF("cell")
        smoothed_rate = (col("verified") + _PRIOR_WEIGHT * base_rate(examples)) / (
            col("examples") + _PRIOR_WEIGHT
        )
        rates = (
            feature_grid.join(counts, "cell", "left")
            .fillna(0)
            .withColumn("probability", smoothed_rate)
        )
        return cls(rewordings, rates)

    def score(self, questions: DataFrame, agents: DataFrame) -> DataFrame:
        """Add the verified-answer ``probability`` to the output of ``with_similarity_features``."""
        features = _with_feature_cross(questions, self.rewordings, agents, lit(0))
        scored = lookup(features, self.rates.select("cell", "probability"), ["cell"])
        return scored.select(*questions.columns, "probability")

    def save(self, folder: str) -> MatchModel:
        """Save the model and return a copy backed by the saved snapshots."""
        return MatchModel(
            *run_concurrently(
                self.rates.sparkSession,
                lambda: write_snapshot(self.rewordings, f"{folder}/rewordings"),
                lambda: write_snapshot(self.rates, f"{folder}/rates"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MatchModel:
        """Load a saved model."""
        return cls(
            *(
                read_snapshot(spark, f"{folder}/{name}")
                for name in ("rewordings", "rates")
            )
        )


def base_rate(examples: DataFrame) -> Column:
    """Return the fraction of verified examples as a scalar subquery, or 0.5 for empty input."""
    return examples.selectExpr("coalesce(avg(CAST(verified AS int)), 0.5D)").scalar()


def _with_feature_cross(
    questions: DataFrame, rewordings: DataFrame, agents: DataFrame, self_support: Column
) -> DataFrame:
    """Add ``cell``, the index of each question's similarity band and paraphrase flag combination."""
    entries = explode_catalog_entries(agents).select(
        "agent",
        normalize_question("entry_question").alias("usual_entry"),
        lit(True).alias("held"),
    )
    with_rewordings = lookup(questions, rewordings, ["signature"])
    with_entries = lookup(with_rewordings, entries.distinct(), ["agent", "usual_entry"])
    is_rewording = (col("held") & (col("support") > self_support)).eqNullSafe(True)
    return with_entries.withColumn("cell", col("band") * 2 + is_rewording.cast("int"))
