"""Spelling corrections, drawn from verified questions or far more frequent values in a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from askloom.functions.text import normalize_question
from askloom.operators.analytics import count_by, unpivot_as_text
from askloom.operators.questions import extract_normalized_questions
from askloom.operators.similarity.edits import edit_distance_join
from askloom.operators.verified import deduplicate_entries, filter_stored_agent_requests
from askloom.sources.workspace import stage


def find_misspelled_questions(
    requests: DataFrame, agents: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find unmatched questions within ``max_distance`` edits of their agent's verified questions.

    The agent is returned as ``scope``.
    """
    question_counts = count_by(
        extract_normalized_questions(filter_stored_agent_requests(requests), "agent"),
        ["agent", "question"],
    )
    verified = deduplicate_entries(agents).selectExpr(
        "agent AS scope", "wording AS candidate"
    )
    texts = question_counts.toDF("scope", "text", "uses")
    unmatched = texts.join(
        verified.toDF("scope", "text"), ["scope", "text"], "left_anti"
    )
    return _select_closest_correction(
        edit_distance_join(unmatched, verified, ["scope"], max_distance)
    )


def find_misspelled_values(
    table: DataFrame,
    columns: Sequence[str],
    max_distance: int = 2,
    min_ratio: float = 10,
) -> DataFrame:
    """Find values within ``max_distance`` edits of one at least ``min_ratio`` times as frequent.

    Values are compared within each column, which is returned as ``scope``. Case and spacing are
    ignored, and corrections are not applied transitively.
    """
    value_counts = count_by(
        unpivot_as_text(table, columns), ["column", "value"], "uses"
    )
    texts = value_counts.groupBy(col("column"), normalize_question("value")).agg(
        F.sum("uses")
    )
    texts = stage(texts.toDF("scope", "text", "uses").dropna(), "labels")
    candidates = texts.filter(col("uses") >= min_ratio).toDF(
        "scope", "candidate", "candidate_uses"
    )
    pairs = edit_distance_join(texts, candidates, ["scope"], max_distance).filter(
        "distance > 0"
    )
    return _select_closest_correction(
        pairs.filter(col("candidate_uses") >= col("uses") * min_ratio)
    )


def _select_closest_correction(pairs: DataFrame) -> DataFrame:
    """Return each text's closest ``correction`` and its ``distance``.

    Ties go to the candidate that sorts first.
    """
    best = F.min(struct("distance", "candidate")).alias("best")
    return (
        pairs.groupBy("scope", "text", "uses")
        .agg(best)
        .selectExpr(
            "scope",
            "text",
            "uses",
            "best.candidate AS correction",
            "bigint(best.distance) AS distance",
        )
    )
