"""Jobs that ingest, append to and export native transcripts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from askloom.functions import messages as msg
from askloom.operators.decoding import describe_messages
from askloom.operators.history import assign_sequence_numbers
from askloom.operators.joins import deduplicate_log, lookup
from askloom.operators.ordered import running
from askloom.schemas import MESSAGE_KEY
from askloom.sources.message_lines import parse_message_lines
from askloom.sources.segments import SegmentContents, SegmentStore
from askloom.sources.snapshots import Output, write_outputs, write_snapshot
from askloom.sources.workspace import stage, stage_and_measure

OUTPUT_FORMS = ("parsed", "verbatim")

_MESSAGE_COLUMNS = (
    "conv_id",
    "line_id",
    "request_id",
    "ts",
    "user_message",
    "system_message",
)


def validate_output_form(form: str) -> str:
    """Return ``form`` if it is a supported output form, otherwise raise ``ValueError``."""
    if form not in OUTPUT_FORMS:
        raise ValueError(
            f"The output form is {' or '.join(OUTPUT_FORMS)}, not {form!r}"
        )
    return form


def message_log(messages: DataFrame, form: str) -> Output:
    """Return deduplicated messages as readable summaries or verbatim JSON lines with all fields."""
    if validate_output_form(form) == "parsed":
        return Output(describe_messages(messages))
    return Output(messages.dropDuplicates(MESSAGE_KEY), "json")


def write_message_log(messages: DataFrame, destination: str, form: str) -> DataFrame:
    """Create or replace a table with the ``message_log`` and return the written table."""
    df, file_format = message_log(messages, form)
    return write_snapshot(df, destination, file_format)


def export_replies(messages: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the replies to ``parsed`` and ``verbatim`` and return both written tables."""
    replies = messages.filter(msg.is_reply())
    return write_outputs(
        output_dir, **{form: message_log(replies, form) for form in OUTPUT_FORMS}
    )


def ingest_lines(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write valid lines as typed ``messages`` in line ID order, and the rest to ``quarantine``."""
    valid, quarantine = _parse_and_split_lines(lines)
    sequenced = running(
        valid, ["conv_id"], "line_id", totals={"seq": lit(1)}, include_current=False
    )
    return write_outputs(
        output_dir, messages=sequenced.drop("block"), quarantine=quarantine
    )


def append_lines(stored: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to ``transcripts``, ``quarantine`` the rest, and return all messages.

    The first run seeds the store with the ``stored`` messages. After that, the output transcripts
    are the source of truth and each run writes only its new lines. A run reads the last sequence
    number of each affected conversation, plus the line IDs of segments with an overlapping ID range
    so that no line is appended twice.
    """
    store = SegmentStore(lines.sparkSession, f"{output_dir}/transcripts")
    if not store.segments:
        history = deduplicate_log(stored, *MESSAGE_KEY)
        if "line_id" not in history.columns:
            history = history.withColumn("line_id", lit(None).cast("bigint"))
        store.append(_build_transcript_segment(history), mergeable=False)
    valid, quarantine = _parse_and_split_lines(lines)
    write_snapshot(quarantine, f"{output_dir}/quarantine")
    if id_range := _get_line_id_range(valid):
        overlapping = [
            segment
            for segment in store.segments
            if _ranges_overlap(segment.facts["lines"], id_range)
        ]
        existing_ids = store.read("messages", overlapping).select("line_id")
        new_messages = valid.join(existing_ids, "line_id", "left_anti")
        conversations = valid.select("conv_id").distinct()
        last_seqs = lookup(store.read("ends"), conversations, ["conv_id"], "left_semi")
        sequenced = assign_sequence_numbers(last_seqs, new_messages, "line_id")
        appended, count = stage_and_measure(sequenced, "appended", F.count("*"))
        if count:
            store.append(_build_transcript_segment(appended))
            store.merge(
                lambda segments: _build_transcript_segment(
                    store.read("messages", segments)
                )
            )
    return store.read("messages").drop("segment")


def _build_transcript_segment(messages: DataFrame) -> SegmentContents:
    last_seqs = messages.groupBy("conv_id").agg(F.max("seq").alias("seq"))
    tables = {"messages": messages.drop("segment"), "ends": last_seqs}
    return SegmentContents(tables, {"lines": _get_line_id_range(messages)})


def _get_line_id_range(messages: DataFrame) -> list[int]:
    """Return the minimum and maximum line ID, or an empty list if there are none."""
    bounds = (
        messages.filter("line_id IS NOT NULL")
        .agg(F.min("line_id"), F.max("line_id"))
        .first()
    )
    return [line_id for line_id in bounds if line_id is not None]


def _ranges_overlap(left: Sequence[int], right: Sequence[int]) -> bool:
    return bool(left) and left[0] <= right[1] and right[0] <= left[1]


def _parse_and_split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each distinct line once and return typed messages and invalid lines with raw text."""
    parsed = parse_message_lines(deduplicate_log(lines, "line_id"))
    staged = stage(
        parsed.withColumn("payload", expr("IF(status = 'ok', NULL, payload)")), "lines"
    )
    quarantine = staged.filter("status != 'ok'").selectExpr(
        *lines.columns, "status AS reason"
    )
    return staged.filter("status = 'ok'").select(*_MESSAGE_COLUMNS), quarantine
