"""Represent WARC 1.1 records as DataFrame rows, and read and write WARC files.

A record has a ``record_id`` and three binary columns: ``warc_header`` and ``http_header``, each
with its terminating blank line, and ``payload``. The last two form the record's content block.
"""

from __future__ import annotations

import gzip
import io
import itertools
import re
import string
from collections.abc import Iterator
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    decode,
    encode,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    when,
)

from askloom.functions.columns import ColumnOrName, let
from askloom.llm.workers import text_bytes
from askloom.workers import map_rows

PAGE_URN = "urn:askloom:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32_ALPHABET = "abcdefghijklmnopqrstuvwxyz234567"
_RECORD_END = "\r\n\r\n"
# Headers are decoded as Latin-1, which round-trips every byte as a single character.
_BYTE_CHARSET = "ISO-8859-1"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\n\r?\n")


def build_response_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record dated ``date`` for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. A null URL becomes
    ``about:blank``, and line breaks in a URL are percent-encoded.
    """
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    escaped_url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    rows = pages.select(
        col("page_id").cast("bigint").alias("record_id"),
        escaped_url.alias("url"),
        text_bytes("html").alias("payload"),
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": "response",
            "WARC-Record-ID": format_string(f"<{PAGE_URN}%d>", "record_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha256:"), sha2("payload", 256)),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header) + length("payload"),
        },
    )
    return rows.select(
        "record_id",
        warc_header.alias("warc_header"),
        http_header.alias("http_header"),
        "payload",
    )


def get_header_field(header: ColumnOrName, name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(decode(header, _BYTE_CHARSET), pattern, 1), lit(""))


def has_digest_mismatch(
    header: ColumnOrName, payload: ColumnOrName, sha256: Column
) -> Column:
    """Check whether the header's declared digest (hex or Base32) differs from the payload's.

    Returns false for unknown algorithms and for revisit records, whose digest describes another
    record's payload.
    """
    digest_field = lower(get_header_field(header, "WARC-Payload-Digest"))
    algorithm = translate(substring_index(digest_field, ":", 1), "-", "")
    expected = rtrim(substring_index(digest_field, ":", -1), lit("= \t"))
    actual = (
        when(algorithm == "sha256", lower(F.hex(sha256)))
        .when(algorithm == "sha1", sha1(payload))
        .when(algorithm == "md5", md5(payload))
    )

    def to_base32(hex_chunk: Column) -> Column:
        digits = lpad(conv(rpad(hex_chunk, 10, "0"), 16, 32), 8, "0")
        unpadded = left(digits, ceil(length(hex_chunk) * 4 / 5).cast("int"))
        return translate(
            unpadded, string.digits + string.ascii_uppercase[:22], _BASE32_ALPHABET
        )

    def is_mismatch(digest: Column) -> Column:
        base32_chunks = transform(
            regexp_extract_all(digest, lit(".{1,10}"), 0), to_base32
        )
        return (expected != digest) & (expected != array_join(base32_chunks, ""))

    is_revisit = get_header_field(header, "WARC-Type").eqNullSafe("revisit")
    return coalesce(let(actual, is_mismatch) & ~is_revisit, lit(False))


def build_revisit_header(
    header: ColumnOrName, content_length: Column, target_id: ColumnOrName
) -> Column:
    """Rewrite a response's WARC header as a revisit header that refers to ``target_id``."""
    strip_pattern = r"(?i)(?<=\n)(?:(?:WARC-Type|WARC-Block-Digest|Content-Length):[^\n]*\n|\r?\n\z)"
    base_header = regexp_replace(decode(header, _BYTE_CHARSET), strip_pattern, "")
    revisit_fields = _build_header(
        "WARC-Type: revisit",
        {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": concat(target_id),
            "Content-Length": content_length,
        },
    )
    return concat(encode(base_header, _BYTE_CHARSET), revisit_fields)


def serialize_record() -> Column:
    """Serialize a row as a complete record in the WARC file format."""
    return concat("warc_header", "http_header", "payload", lit(_RECORD_END.encode()))


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 50_000
) -> None:
    """Write records to a new directory of gzipped WARC files, using Spark's commit protocol."""
    serialized = records.select(
        concat("warc_header", "http_header", "payload").cast("string")
    )
    writer = serialized.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="gzip", lineSep=_RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from uncompressed or gzipped WARC files. A corrupt file raises an error.

    Files named ``*.gz`` have no size limit: they are streamed, and a task holds only one batch of
    records at a time. Other files are loaded whole and limited to 2 GB, since Spark's text reader
    would split them mid-record. ``record_id`` is a hash of the file path and the record's index
    within the file.
    """
    is_gzip = col("_metadata.file_name").endswith(".gz")
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzip)
        .select("path", "content")
    )
    chunk = concat(col("value").cast("binary"), lit(_RECORD_END.encode()))
    gzip_chunks = spark.read.text(path, lineSep=_RECORD_END).filter(is_gzip)
    chunks = whole_files.union(gzip_chunks.select("_metadata.file_path", chunk))
    schema = "path string, place bigint, warc_header binary, http_header binary, payload binary"
    return map_rows(chunks, _parse_file_records, schema).selectExpr(
        "xxhash64(path, place) AS record_id", "warc_header", "http_header", "payload"
    )


def _build_header(first_line: str, fields: dict[str, str | Column]) -> Column:
    lines = [concat(lit(f"\r\n{name}: "), lit(value)) for name, value in fields.items()]
    return concat(lit(first_line), *lines, lit(_RECORD_END)).cast("binary")


class _ChunkedReader(io.RawIOBase):
    """A file-like object that reads lazily from an iterator of byte chunks."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _parse_file_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    for path, rows in itertools.groupby(pieces, itemgetter(0)):
        stream = io.BufferedReader(_ChunkedReader(map(itemgetter(1), rows)))
        decompressed = (
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(b"\x1f\x8b")
            else stream
        )
        for index, record in enumerate(_split_records(decompressed, path)):
            yield path, index, *record


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path} holds something other than a WARC record")
        while (line := stream.readline()).strip():
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_RECORD_END)) != _RECORD_END.encode():
            raise ValueError(f"{path} has a record that does not end where it says")
        blank_line = _HTTP_CONTENT_TYPE.search(header) and _BLANK_LINE.search(block)
        payload_offset = blank_line.end() if blank_line else 0
        yield header + line, block[:payload_offset], block[payload_offset:]
