"""Split native transcripts into turns and analyze the events within each turn.

A turn spans from one user message to the next in the same conversation, ordered by seq. Turns are
numbered from 1, and replies before the first question form turn 0. Each operator filters and
projects the log to the messages and fields it needs, then deduplicates before sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, concat_ws, count, lit, when

from askloom.functions import messages as msg
from askloom.functions.text import null_if_empty
from askloom.operators.joins import lookup
from askloom.operators.ordered import concat_in_order, running
from askloom.schemas import MESSAGE_KEY
from askloom.sources.workspace import stage


def with_turn_numbers(
    messages: DataFrame, reply_filter: Column, *fields: Column | str
) -> DataFrame:
    """Return the rows of ``select_turn_messages`` with each message's ``turn_no``."""
    rows = select_turn_messages(messages, reply_filter, *fields)
    return running(rows, ["conv_id"], "seq", totals={"turn_no": col("is_question")})


def select_turn_messages(
    messages: DataFrame, reply_filter: Column, *fields: Column | str
) -> DataFrame:
    """Select the distinct questions and matching replies, with ``is_question`` and ``fields``."""
    is_question = msg.is_question()
    filtered = messages.filter(is_question | reply_filter)
    return filtered.select(
        *MESSAGE_KEY, is_question.alias("is_question"), *fields
    ).distinct()


def assign_turns(messages: DataFrame) -> DataFrame:
    """Assign each message its ``turn_no``, ``step_no`` in the turn, and the turn's ``question_seq``."""
    totals = {"turn_no": col("is_question"), "position": lit(1)}
    numbered = running(
        select_turn_messages(messages, lit(True)), ["conv_id"], "seq", totals=totals
    )
    turn_start_expr = """last(IF(is_question, struct(seq, position), NULL)) IGNORE NULLS
        OVER (PARTITION BY conv_id, block ORDER BY seq ROWS UNBOUNDED PRECEDING)"""
    rows = stage(
        numbered.withColumn("opener", F.expr(turn_start_expr)).drop("block"),
        "turn_numbers",
    )
    # Only replies whose question is in an earlier block need a join to find it.
    needs_lookup = "opener.seq IS NULL AND turn_no > 0"
    questions = rows.filter("is_question").select("conv_id", "turn_no", "opener")
    cross_block_replies = lookup(
        rows.filter(needs_lookup).drop("opener"), questions, ["conv_id", "turn_no"]
    )
    return (
        rows.filter(f"NOT ({needs_lookup})")
        .unionByName(cross_block_replies)
        .selectExpr(
            *MESSAGE_KEY,
            "turn_no",
            "position - coalesce(opener.position, 1) AS step_no",
            "opener.seq AS question_seq",
        )
    )


def summarize_turns(messages: DataFrame) -> DataFrame:
    """Return one row per turn, with its question and a ``trace`` of one line per reply.

    A line is the reply's event type, followed by its job id or result name if it has one.
    """
    identifier = msg.case_by_kind(
        data={"big_query_job": f"{msg.JOB}.job_id", "result": f"{msg.RESULT}.name"}
    )
    line = concat_ws(
        " ", coalesce(msg.event_type(), lit("None")), null_if_empty(identifier)
    )
    is_reply = msg.is_reply()
    rows = with_turn_numbers(
        messages, is_reply, "user_message.text", when(is_reply, line).alias("line")
    )
    block_summaries = (
        rows.filter("turn_no > 0")
        .groupBy("conv_id", "block", "turn_no")
        .agg(
            F.max("text").alias("question"),
            count("line").alias("event_count"),
            concat_in_order("line", ["seq"], "\n").alias("trace"),
        )
    )
    return block_summaries.groupBy("conv_id", "turn_no").agg(
        F.max("question").alias("question"),
        F.sum("event_count").alias("event_count"),
        coalesce(concat_in_order("trace", ["block"], "\n"), lit("")).alias("trace"),
    )


def query_lineage(messages: DataFrame) -> DataFrame:
    """Link each result to the latest preceding source tables, SQL and job in its turn."""
    is_query = msg.is_reply("data", "query")
    is_job = msg.is_job()
    is_result = msg.is_result()
    sql_origin = msg.case_by_kind(
        data={"generated_sql": "'generated'", "matched_query": "'matched'"}
    )
    tables = coalesce(array_join(msg.datasource_names(), ",", "?"), lit(""))
    rows = select_turn_messages(
        messages,
        msg.is_reply("data"),
        when(is_query, tables).alias("source_tables"),
        sql_origin.alias("sql_origin"),
        msg.sql_text().alias("sql_text"),
        is_job.alias("is_job"),
        when(is_job, col(f"{msg.JOB}.job_id")).alias("job_id"),
        col(f"{msg.RESULT}.name").alias("result_name"),
        when(is_result, msg.result_rows()).alias("row_count"),
    )
    # A struct of nulls is not null, so a question resets all three and a null value stays null.
    forward_fill_exprs = {
        "last_query": "IF(is_question OR source_tables IS NOT NULL, struct(source_tables), NULL)",
        "last_sql": "IF(is_question OR sql_origin IS NOT NULL, struct(sql_origin, sql_text), NULL)",
        "last_job": "IF(is_question OR is_job, struct(job_id), NULL)",
    }
    lineage = running(
        rows,
        ["conv_id"],
        "seq",
        totals={"turn_no": col("is_question")},
        latest={name: F.expr(expr) for name, expr in forward_fill_exprs.items()},
    )
    return lineage.filter("row_count IS NOT NULL").selectExpr(
        *MESSAGE_KEY,
        "turn_no",
        "result_name",
        "row_count",
        *(f"{name}.*" for name in forward_fill_exprs),
    )


def link_charts_to_results(messages: DataFrame) -> DataFrame:
    """Link each chart request by result name to the latest preceding result in its turn, if any."""
    is_chart = msg.is_reply("chart", "query")
    result_name = coalesce(
        f"{msg.RESULT}.name", when(is_chart, col(f"{msg.CHART}.query.data_result_name"))
    )
    rows = select_turn_messages(
        messages,
        is_chart | msg.is_result(),
        is_chart.alias("is_chart"),
        result_name.alias("result_name"),
        when(msg.is_result(), msg.result_rows()).alias("result_rows"),
    )
    # Copy each chart into two window partitions so that one scan finds both its question
    # (keyed by '') and its result (keyed by result name).
    partition_keys_expr = """array_compact(array(
        IF(is_question OR is_chart, '', NULL), nullif(result_name, '')))"""
    forward_filled = running(
        rows.selectExpr("*", f"explode({partition_keys_expr}) AS lane"),
        ["conv_id", "lane"],
        "seq",
        totals={"turn_no": col("is_question")},
        latest={
            "question_seq": F.expr("IF(is_question, seq, NULL)"),
            "result_seq": F.expr("IF(result_rows IS NULL, NULL, seq)"),
            "result_rows": col("result_rows"),
        },
    )
    agg_columns = ("turn_no", "question_seq", "result_seq", "result_rows")
    charts = forward_filled.filter("is_chart").groupBy(*MESSAGE_KEY, "result_name")
    same_turn = "question_seq IS NULL OR result_seq > question_seq"
    return charts.agg(
        *(F.max(column).alias(column) for column in agg_columns)
    ).selectExpr(
        *MESSAGE_KEY,
        "turn_no",
        "result_name",
        f"IF({same_turn}, result_seq, NULL) AS result_seq",
        f"IF({same_turn}, result_rows, NULL) AS result_rows",
    )
