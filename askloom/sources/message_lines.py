"""Read native messages from raw JSON lines and parse them into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from askloom.functions.json_text import with_typed_json
from askloom.functions.times import epoch_to_timestamp
from askloom.schemas import JSON_MEMBERS, MESSAGE_LINE
from askloom.sources.workspace import stage

_FILE_COLUMNS = ("_metadata.file_modification_time AS received_at", "value AS payload")

_STATUS_EXPR = """CASE
    WHEN message IS NULL THEN 'malformed'
    WHEN coalesce(message.conv_id, '') = '' THEN 'incomplete'
    WHEN message.user_message IS NULL AND message.system_message IS NULL THEN 'incomplete'
    ELSE 'ok' END"""


def parse_message_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each payload, adding status, conv_id, ts, user_message and system_message columns.

    The status is ``malformed`` unless the payload is one JSON object whose known fields match the
    schema, ``incomplete`` if the conversation ID or message is missing, and ``ok`` otherwise.
    """
    parsed_df = with_typed_json(
        lines_df, "message", "payload", MESSAGE_LINE, JSON_MEMBERS
    )
    return parsed_df.select(
        *lines_df.columns,
        expr(f"{_STATUS_EXPR} AS status"),
        "message.conv_id",
        epoch_to_timestamp(
            "message.timestamp.seconds", "message.timestamp.nanos"
        ).alias("ts"),
        "message.user_message",
        "message.system_message",
    )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of newline-delimited payloads into the ``message_lines`` schema.

    Line IDs are sequential from 0 across files, in file name order. ``received_at`` is the file's
    modification time, and ``request_id`` is always null.
    """
    lines_df = spark.read.text(path).selectExpr(
        *_FILE_COLUMNS,
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS read_order",
    )
    lines_df = stage(lines_df, "line_files")
    splits_df = lines_df.groupBy("split").agg(
        F.min("read_order").alias("first"), count("*").alias("size")
    )
    # An unpartitioned window is safe: one row per file split, a list the driver holds anyway.
    offsets_df = splits_df.selectExpr(
        "split", "sum(size) OVER (ORDER BY split) - size - first AS offset"
    )
    return lines_df.join(offsets_df, "split").selectExpr(
        "read_order + offset AS line_id",
        "CAST(NULL AS bigint) AS request_id",
        "received_at",
        "payload",
    )


def read_messages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read JSON Lines files as typed messages with a parse status. Streams have no line IDs."""
    if streaming:
        return parse_message_lines(
            spark.readStream.text(path).selectExpr(*_FILE_COLUMNS)
        )
    return parse_message_lines(read_line_files(spark, path))
