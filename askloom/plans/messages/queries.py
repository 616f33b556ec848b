"""Queries that load, decode, flatten and export native messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askloom.functions import messages as msg
from askloom.jobs import transcripts
from askloom.operators import decoding, unfolding
from askloom.sources.message_lines import read_line_files
from askloom.sources.tables import read_table, read_tables
from askloom.sources.workspace import new_staging_path


def ingest_message_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_dir: str | None = None,
) -> DataFrame:
    """Load raw JSON lines as typed, ordered messages, and return each line's ingestion status.

    Reads the JSON Lines files in ``lines_dir`` if given, otherwise the ``message_lines`` table.
    """
    if lines_dir:
        lines = read_line_files(spark, lines_dir)
    else:
        lines = read_table(spark, data_dir, "message_lines")
    outputs = transcripts.ingest_lines(
        lines, output_dir or new_staging_path(spark, "ingested")
    )
    loaded = outputs["messages"].select(
        "line_id",
        lit("ok").alias("status"),
        "conv_id",
        "seq",
        "ts",
        msg.kind().alias("kind"),
    )
    quarantined = outputs["quarantine"].selectExpr("line_id", "reason AS status")
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def append_transcripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly received lines to the stored transcripts and return all their messages.

    Rerunning with the same ``output_dir`` writes only new lines.
    """
    existing_messages, lines = read_tables(
        spark, data_dir, "chat_messages", "message_lines"
    )
    output_dir = output_dir or new_staging_path(spark, "appended")
    all_messages = transcripts.append_lines(existing_messages, lines, output_dir)
    return all_messages.select(
        "conv_id", "seq", "line_id", "request_id", msg.kind().alias("kind")
    )


def export_message_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all replies verbatim and as summaries, then read back and return the summaries."""
    output_dir = output_dir or new_staging_path(spark, "message_log")
    outputs = transcripts.export_replies(_read_messages(spark, data_dir), output_dir)
    return outputs["parsed"].select("conv_id", "seq", "head", "line_count", "summary")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each reply into flat, typed columns."""
    return decoding.decode_messages(_read_messages(spark, data_dir))


def summarize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reply to the compact event format returned by the hosted endpoint."""
    return decoding.summarize_messages(_read_messages(spark, data_dir))


def resolve_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each citation anchor to its sources."""
    return unfolding.resolve_citations(_read_messages(spark, data_dir))


def citation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the span of answer text referenced by each citation anchor."""
    return unfolding.citation_spans(_read_messages(spark, data_dir))


def result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all logged result sets into one row per cell."""
    return unfolding.explode_result_cells(_read_messages(spark, data_dir))


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the mark type, title, axes and data points of each logged chart."""
    return unfolding.explode_chart_points(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")
