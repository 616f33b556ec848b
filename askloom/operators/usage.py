"""Reports on traffic, verified answers, tables and warehouse jobs.

Logs are pre-aggregated to one row per request before joining to the request table, so requests
with many messages or errors do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from askloom.functions import messages as msg
from askloom.functions.identity import with_identity
from askloom.functions.names import dotted_name, table_ids, valid_table_name
from askloom.functions.times import utc_day
from askloom.operators.joins import lookup
from askloom.operators.transports import job_mentions
from askloom.operators.turns import with_turn_numbers
from askloom.schemas import MESSAGE_KEY
from askloom.sources.responses import parse_responses, response_parts

_APPROACH_EXPR = """CASE
    WHEN transport = 'a2a' THEN 'a2a'
    WHEN service IS NOT NULL THEN 'hosted'
    WHEN inline_context IS NOT NULL THEN 'inline'
    WHEN conv_id IS NOT NULL THEN 'conversation'
    ELSE 'agent' END"""


def verified_answer_rate(
    messages: DataFrame, responses: DataFrame, requests: DataFrame, by: str = "agent"
) -> DataFrame:
    """Compute the share of turns with a verified answer, per transport and request column ``by``."""
    turn_messages = with_turn_numbers(messages, msg.is_match(), "request_id").filter(
        "turn_no > 0"
    )
    native_turns = turn_messages.groupBy("conv_id", "turn_no").agg(
        expr("max(IF(is_question, request_id, NULL)) AS request_id"),
        expr("bool_or(NOT is_question) AS verified"),
    )
    native_counts = native_turns.groupBy("request_id").agg(
        lit("native").alias("transport"),
        count("*").alias("turns"),
        count_if("verified").alias("verified_turns"),
    )
    a2a_counts = (
        parse_responses(responses)
        .groupBy("request_id")
        .agg(
            lit("a2a").alias("transport"),
            lit(1).alias("turns"),
            F.max(_has_part("matched_query_question").cast("int")).alias(
                "verified_turns"
            ),
        )
    )
    request_groups = requests.select("request_id", by).distinct()
    request_counts = native_counts.unionByName(a2a_counts).join(
        request_groups, "request_id", "left"
    )
    totals = request_counts.groupBy("transport", by).agg(
        F.sum("turns").alias("turns"), F.sum("verified_turns").alias("verified_turns")
    )
    return totals.selectExpr("*", "verified_turns / turns AS verified_rate")


def compare_connection_modes(
    requests: DataFrame, messages: DataFrame, responses: DataFrame, errors: DataFrame
) -> DataFrame:
    """Count callers and total, answered, verified and failed requests per UTC day and approach."""
    flag_columns = ("answered", "verified", "failed")
    message_flags = messages.select(
        "request_id",
        msg.is_answer().alias("answered"),
        msg.is_match().alias("verified"),
    )
    response_flags = parse_responses(responses).select(
        "request_id",
        _has_part("final_response").alias("answered"),
        _has_part("matched_query_question").alias("verified"),
    )
    error_flags = errors.selectExpr("request_id", "origin = 'exception' AS failed")
    all_flags = message_flags.unionByName(response_flags).unionByName(
        error_flags, allowMissingColumns=True
    )
    request_flags = (
        all_flags.filter(" OR ".join(flag_columns))
        .groupBy("request_id")
        .agg(*(bool_or(flag).alias(flag) for flag in flag_columns))
    )
    request_details = requests.select(
        "request_id",
        "caller",
        utc_day("ts").alias("utc_day"),
        expr(f"{_APPROACH_EXPR} AS approach"),
    )
    request_outcomes = request_details.distinct().join(
        request_flags, "request_id", "left"
    )
    return request_outcomes.groupBy("utc_day", "approach").agg(
        count("*").alias("requests"),
        count_distinct("caller").alias("callers"),
        *(count_if(flag).alias(flag) for flag in flag_columns),
    )


def table_usage(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Count requests, callers and datasource mentions per table, grouping invalid names as null."""
    requested_tables = requests.select("request_id", "table_name", "caller").distinct()
    queries = messages.filter(msg.is_reply("data", "query"))
    sources = queries.select(
        *MESSAGE_KEY, msg.datasource_names().alias("names")
    ).distinct()
    mentions = sources.selectExpr("explode(names) AS table_name")
    usage = requested_tables.unionByName(mentions, allowMissingColumns=True)
    totals = usage.groupBy(valid_table_name("table_name").alias("table_name")).agg(
        count("request_id").alias("requests"),
        count_distinct("caller").alias("callers"),
        expr("count_if(request_id IS NULL) AS datasource_mentions"),
    )
    return totals.select("table_name", *table_ids("table_name"), *totals.columns[1:])


def jobs_by_billing_identity(
    requests: DataFrame, messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count requests and warehouse jobs per billing project and effective principal."""
    billing_key = ["billing_project", "principal"]
    request_identities = (
        with_identity(requests).select("request_id", "caller", *billing_key).distinct()
    )
    mentions = (
        job_mentions(messages, responses)
        .groupBy("request_id", "job_id")
        .agg(count("*").alias("mentions"))
    )
    billed_jobs = lookup(
        mentions, request_identities.drop("caller"), ["request_id"], "inner"
    )
    return (
        request_identities.unionByName(billed_jobs, allowMissingColumns=True)
        .groupBy(*billing_key)
        .agg(
            expr("count_if(job_id IS NULL) AS requests"),
            count_distinct("caller").alias("callers"),
            expr("coalesce(sum(mentions), 0) AS job_mentions"),
            count_distinct("job_id").alias("jobs"),
        )
    )


def result_cache_reuse(messages: DataFrame) -> DataFrame:
    """Find destination tables shared by multiple jobs, which indicates a result cache hit."""
    jobs = messages.filter(msg.is_job()).select(
        "conv_id",
        "ts",
        f"{msg.JOB}.job_id",
        dotted_name(f"{msg.JOB}.destination_table").alias("destination"),
    )
    destination_stats = (
        jobs.filter("job_id != '' AND destination IS NOT NULL")
        .groupBy("destination")
        .agg(
            count_distinct("job_id").alias("jobs"),
            count_distinct("conv_id").alias("conversations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return destination_stats.filter("jobs > 1")


def _has_part(subtype: str) -> Column:
    return array_contains(response_parts()["subtype"], subtype).eqNullSafe(True)
