"""Approximate usage metrics from mergeable sketches, whose size does not grow with the log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from askloom.functions.times import MICROS_PER_SECOND, utc_day, utc_week
from askloom.operators.questions import extract_normalized_questions

LATENCY_PERCENTILES = (50, 90, 99)

# Number of intermediate groups used to merge per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def estimate_frequent_questions(
    requests: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return every question with at least ``min_share`` of the total, with its estimated count.

    The error in ``est_asks`` is at most ``max_error`` times the total count, so a reported
    question's true share is at least ``min_share - 2 * max_error``.
    """
    if not 0 < max_error < min_share / 2:
        raise ValueError("max_error must be positive and below half of min_share")
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    # A frequent-items sketch that tracks n items has an error below 3 / n of the total count.
    max_items_tracked = max(math.ceil(3 / max_error), top_k)
    questions = extract_normalized_questions(requests).withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = questions.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(question, {max_items_tracked}) AS sketch"),
        count("*").alias("asks"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    # Spark fails when combining zero sketches. Grouping by a constant avoids this on empty input.
    estimates = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate({combine_sql}, {top_k}) AS leaders"),
        F.sum("asks").alias("all_asks"),
    )
    top_questions = estimates.selectExpr(
        "all_asks", "inline(leaders) AS (question, est_asks)"
    )
    return top_questions.filter(
        f"est_asks >= all_asks * {min_share - max_error}D"
    ).drop("all_asks")


def estimate_callers_per_agent(
    requests: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count requests and estimate distinct callers per agent and week.

    Each agent also gets a rollup row with a null week, which merges its weekly HyperLogLog
    sketches. With 14 bits the standard error is 0.8%.
    """
    # Hash callers because the sketch ignores empty strings.
    agent_requests = requests.filter("agent IS NOT NULL").select(
        "request_id",
        "agent",
        utc_week("ts").alias("week_start"),
        expr("IF(caller IS NULL, NULL, xxhash64(caller)) AS caller_hash"),
    )
    weekly_sketches = (
        agent_requests.distinct()
        .groupBy("agent", "week_start")
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("caller_hash", precision_bits).alias("callers"),
        )
    )
    return weekly_sketches.groupingSets(
        [["agent", "week_start"], ["agent"]], "agent", "week_start"
    ).agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("callers")).alias("est_callers"),
    )


def estimate_turn_latency(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per UTC day, in seconds from a request's first to last message.

    Only requests with at least two distinct timestamped messages are included. The percentile rank
    error is at most 1 / accuracy.
    """
    timestamped = messages.filter("request_id IS NOT NULL AND ts IS NOT NULL")
    # Duplicates do not affect min or max, so the log needs no deduplication.
    partial_spans = timestamped.groupBy("request_id", "conv_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        expr("IF(min(seq) = max(seq), 1, 2) AS at_least"),
    )
    request_latencies = partial_spans.groupBy("request_id").agg(
        utc_day(F.min("first_ts")).alias("utc_day"),
        expr("unix_micros(max(last_ts)) - unix_micros(min(first_ts)) AS micros"),
        F.sum("at_least").alias("at_least"),
    )
    seconds = col("micros") / MICROS_PER_SECOND
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES]
    daily_stats = (
        request_latencies.filter("at_least >= 2")
        .groupBy("utc_day")
        .agg(
            count("*").alias("turns"),
            F.max(seconds).alias("max_seconds"),
            percentile_approx(seconds, quantiles, accuracy).alias("levels"),
        )
    )
    percentile_exprs = (
        f"levels[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate(LATENCY_PERCENTILES)
    )
    return daily_stats.selectExpr("utc_day", "turns", "max_seconds", *percentile_exprs)
