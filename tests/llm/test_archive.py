"""Tests that WARC records round-trip byte for byte through the archive and WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from askloom.llm.archive import Archive
from askloom.llm.queries import archived_pages
from askloom.llm.warc import (
    read_warc_files,
    serialize_record,
    build_response_records,
    write_warc_files,
)
from tests.comparing import collect_sorted

LONG_PAYLOAD = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10
RECORD_PARTS = ("warc_header", "http_header", "payload")


def make_records(spark, *rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return build_response_records(pages.withColumn("payload", lit("extra")))


def test_archive_deduplicates_payloads_and_restores_all_records(unaided_spark, out):
    duplicates = [
        (page_id, f"http://a.example/{page_id}", LONG_PAYLOAD)
        for page_id in range(10, 160)
    ]
    edge_cases = [
        (1, None, None),
        (2, "a\r\nb", ""),
        (3, "u", "x" * 10**6),
        (None, "u", LONG_PAYLOAD),
        duplicates[0],
    ]
    records = make_records(unaided_spark, *duplicates, *edge_cases)
    archive = Archive(unaided_spark, out)
    archive.write(records.withColumns({"digest": lit(1), "uses": lit(1)}))
    assert archive.payloads.read().count() == 3
    assert collect_sorted(Archive(unaided_spark, out).originals()) == collect_sorted(
        records
    )
    revisits = collect_sorted(
        archive.with_revisits().filter("refers_to = 10"), "record_id", "payload"
    )
    assert revisits == [(page_id, b"") for page_id in range(11, 160)]


def test_writes_well_formed_response_and_revisit_records(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.write(
        make_records(
            spark,
            (5, "http://a.example/", LONG_PAYLOAD),
            (4, "http://b.example/", LONG_PAYLOAD),
        )
    )
    records = archive.with_revisits()
    write_warc_files(records, str(tmp_path / "files"))
    reloaded_records = read_warc_files(spark, str(tmp_path / "files"))
    assert collect_sorted(reloaded_records, *RECORD_PARTS) == collect_sorted(
        records, *RECORD_PARTS
    )
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 230\r\n\r\n"
    expected_revisit = (
        "WARC/1.1\r\nWARC-Record-ID: <urn:askloom:page:5>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
        "WARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(LONG_PAYLOAD.encode()).hexdigest()}\r\n"
        "Content-Type: application/http; msgtype=response\r\nWARC-Type: revisit\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        f"WARC-Refers-To: <urn:askloom:page:4>\r\nContent-Length: {len(http_header)}\r\n\r\n{http_header}\r\n\r\n"
    )
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "files").glob("*.gz")
    ]
    assert expected_revisit.encode() in b"".join(file_contents)


def test_preserves_nonstandard_headers_and_binary_payloads_of_external_records(
    spark, tmp_path
):
    header = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: \xff\r\ncontent-length: 256\r\n\r\n"
    record = header + bytes(range(256)) + b"\r\n\r\n"
    (tmp_path / "in.warc").write_bytes(record * 2)
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.write(read_warc_files(spark, str(tmp_path / "in.warc")))
    write_warc_files(archive.with_revisits(), str(tmp_path / "files"))
    reloaded_records = read_warc_files(spark, str(tmp_path / "files"))
    assert collect_sorted(reloaded_records.select(serialize_record())) == [
        (record,),
        (record,),
    ]


def test_streaming_and_whole_file_reads_return_same_records(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/1.1",
        b"\xef\xbb\xbf",
        b"\xff\x00",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=size)) for size in [*range(200), 500_000]
    ]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(payload), payload)
        for payload in payloads
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "unmarked.warc").write_bytes(gzip.compress(b"".join(records), 1))
    (tmp_path / "one member.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(r, 1) for r in records)
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    rows = read_warc_files(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in rows) == sorted(payloads * 4)
    assert len({row.record_id for row in rows}) == len(rows)


@pytest.mark.parametrize("lost_bytes", [(3, 0), (0, 12)])
def test_truncated_gzip_file_raises(spark, tmp_path, lost_bytes):
    # Deliberately truncate the data before or after compression.
    trim_before, trim_after = lost_bytes
    record = (
        b"WARC/1.1\r\nContent-Length: 256\r\n\r\n" + bytes(range(256)) + b"\r\n\r\n"
    )
    compressed = gzip.compress(record[: len(record) - trim_before])
    (tmp_path / "cut.warc.gz").write_bytes(compressed[: len(compressed) - trim_after])
    with pytest.raises((PySparkException, Py4JJavaError), match="cut.warc.gz"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_truncated_file_raises(spark, tmp_path):
    # The payload is deliberately shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(PySparkException, match="does not end where it says"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_stored_payload_digest_mismatch_raises(spark, out):
    archive = Archive(spark, out)
    # Deliberately store a payload under the wrong digest.
    corrupt_rows = [(hashlib.sha256(b"true").digest(), b"false")]
    archive.payloads.add_missing(
        spark.createDataFrame(corrupt_rows, "digest binary, payload binary")
    )
    archive.write(make_records(spark, (1, "u", "true")))
    with pytest.raises(PySparkException, match="Lost or damaged payload"):
        archive.originals().collect()


def test_archived_pages_match_python_reference(spark, corpus):
    first_id_by_payload, expected = {}, []
    for page in pq.read_table(f"{corpus}/pages.parquet").sort_by("page_id").to_pylist():
        payload = (page["html"] or "").encode()
        refers_to = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        digest = hashlib.sha256(payload).hexdigest()
        record_type = "response" if refers_to is None else "revisit"
        expected.append((page["page_id"], len(payload), digest, record_type, refers_to))
    assert collect_sorted(archived_pages(spark, corpus)) == expected


def test_records_with_header_digest_mismatch_are_stored_and_reported(spark, out):
    # Odd-numbered records have deliberately corrupted payloads.
    digests = {
        name: hashlib.new(name, b"sound").digest() for name in ("md5", "sha1", "sha256")
    }
    headers = [
        f"WARC/1.1\r\nWARC-Payload-Digest: {name}:{encode(digest).decode()}\r\n\r\n".encode()
        for name, digest in digests.items()
        for encode in (base64.b16encode, base64.b32encode)
    ]
    rows = [
        (header, b"", payload)
        for header in headers
        for payload in (b"sound", b"damaged")
    ]
    rows += [
        (headers[0].replace(b"md5", b"new"), b"", b"x"),
        (b"WARC/1.1\r\n\r\n", b"", b"x"),
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    records = spark.createDataFrame(rows_with_ids, ["record_id", *RECORD_PARTS])
    archive = Archive(spark, out)
    archive.write(records)
    assert collect_sorted(archive.contradicted(), "record_id") == [
        (n,) for n in range(1, 12, 2)
    ]
    assert collect_sorted(archive.originals()) == collect_sorted(records)
