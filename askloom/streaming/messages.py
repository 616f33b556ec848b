"""Streaming jobs over the native message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, current_timestamp, expr, shiftright

from askloom.functions import messages as msg
from askloom.operators.activity import select_state_fields
from askloom.operators.decoding import decode_replies
from askloom.schemas import MESSAGE_KEY
from askloom.streaming.batches import latest_by
from askloom.streaming.first_seen import append_deduplicated
from askloom.streaming.sinks import LiveTable, append_rows, maintain_batched_table

# Each conversation block covers 128 seq values, with a bitmap of two 64-bit words per count.
_WORDS = (0, 1)
_COUNT_CONDITIONS = {
    "messages": "true",
    "turns": "user_message IS NOT NULL",
    "matches": "is_match",
}


def stream_decode(
    messages: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Append one decoded row per incoming reply. The job is stateless."""
    return append_rows(
        decode_replies(messages, [*MESSAGE_KEY, "ts"]), output_dir, interval
    )


def stream_conversation_state(
    messages: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain each conversation's counts, last question and last result as messages arrive.

    The state is a bitmap with one bit per message, split into fixed-size blocks. A duplicate sets
    the same bit, so no deduplication is needed, and long conversations are spread across tasks.
    """
    bitmap_aggs = (
        expr(
            f"bit_or(IF({condition} AND getbit(seq, 6) = {word}, bit, 0L)) AS {name}_{word}"
        )
        for name, condition in _COUNT_CONDITIONS.items()
        for word in _WORDS
    )
    fields_df = select_state_fields(messages).selectExpr(
        "*", "shiftleft(1L, int(seq & 63)) AS bit"
    )
    blocks = fields_df.groupBy("conv_id", shiftright("seq", 7).alias("block")).agg(
        *bitmap_aggs,
        F.max("seq").alias("last_seq"),
        expr(
            "max(IF(user_message IS NULL, NULL, struct(seq, user_message.text))) AS question"
        ),
        expr(
            "max(IF(result IS NULL, NULL, struct(seq, result.name, result.row_count))) result"
        ),
    )
    table = maintain_batched_table(
        blocks, latest_by("conv_id", "block"), output_dir, interval
    )
    return LiveTable(table.queries, lambda: _aggregate_conversations(table.read()))


def stream_distinct_jobs(
    messages: DataFrame,
    output_dir: str,
    interval: str | None = None,
    recent: str = "10 minutes",
) -> LiveTable:
    """Append the first occurrence of each warehouse job in a conversation.

    Most duplicates arrive immediately and are dropped using streaming state, which retains jobs for
    ``recent`` in processing time, not event time. Later ones are deduplicated against the output.
    """
    dedup_keys = ["conv_id", "job_id"]
    job_refs = messages.filter(msg.is_job()).select(
        "conv_id",
        *(f"{msg.JOB}.{field}" for field in ("job_id", "project_id", "location")),
        "seq",
    )
    timestamped_df = job_refs.filter("job_id != ''").withColumn(
        "arrived", current_timestamp()
    )
    jobs = timestamped_df.withWatermark(
        "arrived", recent
    ).dropDuplicatesWithinWatermark(dedup_keys)
    return append_deduplicated(jobs.drop("arrived"), dedup_keys, output_dir, interval)


def _aggregate_conversations(blocks: DataFrame) -> DataFrame:
    count_aggs = (
        F.sum(sum(bit_count(f"{name}_{word}") for word in _WORDS)).alias(name)
        for name in _COUNT_CONDITIONS
    )
    return blocks.groupBy("conv_id").agg(
        *count_aggs,
        F.max("last_seq").alias("last_seq"),
        expr("max(question).text AS last_question"),
        expr("max(result).name AS last_result_name"),
        expr("max(result).row_count AS last_result_rows"),
    )
