"""Streaming jobs over the error log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_micros

from askloom.functions.times import utc_hour
from askloom.operators.outcomes import classify_errors
from askloom.streaming import sinks
from askloom.streaming.batches import latest_by

ERROR_WINDOW = timedelta(seconds=300)

# Maps each error to a request outcome. The highest-ranked outcome takes precedence.
_RANKED_OUTCOME_EXPR = """CASE
    WHEN is_exception AND is_denial THEN named_struct('rank', 3, 'outcome', 'denied')
    WHEN is_exception THEN named_struct('rank', 2, 'outcome', 'unexpected')
    WHEN is_denial THEN named_struct('rank', 1, 'outcome', 'denied')
    ELSE named_struct('rank', 0, 'outcome', 'succeeded') END"""


def stream_denials_per_hour(
    errors: DataFrame, output_dir: str, interval: str | None = None
) -> sinks.LiveTable:
    """Maintain counts of errors, denials and denied requests per UTC hour and origin."""
    group_keys = ["hour_start", "origin"]
    # Each denial also emits a marker row with a null timestamp and digest, so one deduplication
    # yields both the distinct errors and the distinct denied requests.
    markers_expr = """array_compact(array(
        named_struct('ts', ts, 'text_digest', text_digest),
        IF(is_denial, named_struct('ts', NULL, 'text_digest', NULL), NULL)))"""
    exploded_df = (
        classify_errors(errors)
        .withColumn("hour_start", utc_hour("ts"))
        .selectExpr(*group_keys, "request_id", "is_denial", f"inline({markers_expr})")
    )
    counts = (
        exploded_df.dropDuplicates()
        .groupBy(*group_keys)
        .agg(
            count("ts").alias("errors"),
            expr("count_if(ts IS NOT NULL AND is_denial) AS denials"),
            expr("count_if(ts IS NULL) AS denied_requests"),
        )
    )
    return sinks.maintain_batched_table(
        counts, latest_by(*group_keys), output_dir, interval
    )


def stream_request_outcomes(
    requests: DataFrame,
    errors: DataFrame,
    output_dir: str,
    interval: str | None = None,
    window: timedelta = ERROR_WINDOW,
) -> sinks.LiveTable:
    """Maintain each request's outcome based on the errors logged within ``window`` after it.

    A stream-stream outer join would require a watermark, which drops late errors and delays the
    latest requests. Instead, each request is emitted on arrival, and an inner join with state
    keyed by request adds its errors regardless of arrival order. Each batch looks up only its
    own keys and writes only its delta.
    """
    request_times = requests.select("request_id", "ts")
    distinct_errors = (
        classify_errors(errors).dropDuplicates().withColumnRenamed("ts", "error_ts")
    )
    delay_micros = unix_micros("error_ts") - unix_micros("ts")
    joined_df = request_times.dropDuplicates(["request_id"]).join(
        distinct_errors, "request_id"
    )
    in_window_df = joined_df.filter(
        delay_micros.between(0, window // timedelta(microseconds=1))
    )
    updates = request_times.unionByName(
        in_window_df, allowMissingColumns=True
    ).selectExpr(
        "request_id",
        "ts",
        "bigint(origin IS NOT NULL) AS errors",
        f"{_RANKED_OUTCOME_EXPR} AS ranked",
    )
    table = sinks.maintain_batched_table(
        updates,
        _aggregate_errors,
        output_dir,
        interval,
        finish=_aggregate_errors,
        mode="append",
    )
    return sinks.LiveTable(
        table.queries,
        lambda: table.read().select("request_id", "ts", "errors", "ranked.outcome"),
    )


def _aggregate_errors(news: DataFrame) -> DataFrame:
    return news.groupBy("request_id", "ts").agg(
        F.sum("errors").alias("errors"), F.max("ranked").alias("ranked")
    )
