"""Train and evaluate the model that predicts verified answers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from askloom.operators.match_model import (
    MatchModel,
    base_rate,
    build_labelled_examples,
    with_similarity_features,
)
from askloom.sources.snapshots import write_snapshot
from askloom.sources.workspace import stage_and_measure


def learn_verified_match(
    requests: DataFrame,
    messages: DataFrame,
    agents: DataFrame,
    output_dir: str,
    held_out: timedelta = timedelta(days=7),
) -> DataFrame:
    """Train on older examples, save the ``model``, and write and return the holdout ``scores``.

    ``evaluation`` compares the holdout mean squared error with that of a baseline that always
    predicts the rate of verified answers in the training set.
    """
    examples, max_ts_micros = stage_and_measure(
        with_similarity_features(
            build_labelled_examples(requests, messages), agents
        ).drop("question"),
        "examples",
        expr("coalesce(max(unix_micros(ts)), 0)"),
    )
    is_holdout = unix_micros("ts") > max_ts_micros - held_out // timedelta(
        microseconds=1
    )
    training = examples.filter(~is_holdout)
    model = MatchModel.train(training, agents).save(f"{output_dir}/model")
    scored = model.score(examples.filter(is_holdout), agents)
    scores = write_snapshot(
        scored.select("request_id", "verified", "probability"), f"{output_dir}/scores"
    )
    evaluation = scores.withColumn("baseline", base_rate(training)).selectExpr(
        "count(*) AS held_out_examples",
        "avg(pow(probability - CAST(verified AS int), 2)) AS mean_squared_error",
        "avg(pow(baseline - CAST(verified AS int), 2)) AS baseline_error",
    )
    write_snapshot(evaluation, f"{output_dir}/evaluation")
    return scores
