"""Test lossless WARC round trips, third-party archives and corrupt file handling."""

import base64
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tillhouse.llm import warc, warc_format
from tillhouse.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_FRAME_MAGIC,
    WarcError,
    skippable_frame,
)

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)

# This record and its corrupted variants below are synthetic test data.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:example:1>\r\n"
    b"WARC-Date: 2024-05-01T12:00:00Z\r\nWARC-Target-URI:\r\n http://example.com/\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_blocks_or_errors(archive: bytes, max_bytes: int = 10_000) -> list[bytes | str]:
    records = warc_format.read_records(io.BytesIO(archive), max_bytes)
    return [
        str(record) if isinstance(record, WarcError) else record.block
        for _, record in records
    ]


@pytest.mark.parametrize("stream_from_bytes", [0, 2**30], ids=["streamed", "loaded"])
def test_round_trip(spark, tmp_path, stream_from_bytes):
    rng = random.Random(1)
    html_bodies = [f"<p>{random_text(rng, 200)}</p>" for _ in range(150)]
    html_bodies += [
        *html_bodies[:9],
        *EDGE_CASE_TEXTS,
        RECORD.decode(),
        random_text(rng, 300_000),
        "a" * 500_000,
    ]
    urls = [None, "", "http://example.com/é ß\r\nWARC-Type: forged"]
    pages = [(i - 5, urls[i % 3], html) for i, html in enumerate(html_bodies)]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [*pages, *pages[:2], (None, None, "no id")]
    )
    archive_dir = tmp_path / "web archives"
    warc.write_archives(
        pages_df.withColumn("payload", F.lit(1)), str(archive_dir), NOON, 50_000
    )

    first_id_by_payload, expected = {}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, b"")
        )
        expected.append(
            (page_id, *record_fields, len(payload), digest, "2024-05-01T12:00:00Z")
        )
    records_df = warc.read_archives(
        spark, str(archive_dir), stream_from_bytes=stream_from_bytes
    )
    header_columns = (
        warc.parse_page_id("record_id"),
        "record_type",
        warc.parse_page_id("refers_to"),
    )
    result_df = records_df.select(
        *header_columns, "payload", "payload_bytes", "payload_digest", "date"
    )
    assert_same_rows(result_df, expected)

    archives = [path.read_bytes() for path in archive_dir.glob("*.warc.zst")]
    archives_with_dictionary = [
        data
        for data in archives
        if data[:4] == DICTIONARY_FRAME_MAGIC.to_bytes(4, "little")
    ]
    assert len(archives) > 1 and archives_with_dictionary
    for data in archives_with_dictionary:
        dictionary = zstandard.decompress(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        decompressed = decompressor.stream_reader(data, read_across_frames=True).read()
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            b"\r\n\r\n"
        )


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_compression_dictionary_from_first_frame(pack):
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD), write_content_size=False
    )
    frames = skippable_frame(SKIPPABLE_FRAME_MAGIC + 1, b"?").join(
        [compressor.compress(RECORD)] * 2
    )
    assert read_blocks_or_errors(
        skippable_frame(DICTIONARY_FRAME_MAGIC, pack(RECORD)) + frames
    ) == [b"hello", b"hello"]
    assert b"hello" not in read_blocks_or_errors(frames)


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "no WARC header"),
        (RECORD.replace(b"WARC-Date", b"Date"), "missing warc-date"),
        (RECORD.replace(b"WARC-Target", b"Target"), "missing warc-target-uri"),
        (RECORD.replace(b"2024-05", b"May"), "malformed warc-date"),
        (RECORD.replace(b"type: ", b"type "), "malformed or repeated field"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "content-length"),
        (RECORD.replace(b"Length: 5", b"Length: -4"), "content-length"),
        (RECORD + RECORD, "content-length"),
        (RECORD.replace(b"hello", b"jello"), "warc-block-digest"),
        (RECORD + bytes(20_000), "exceeds"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before, error, after = read_blocks_or_errors(
        b"".join(map(zstandard.compress, [RECORD, damaged, RECORD]))
    )
    assert before == after == b"hello" and complaint in error


def test_truncated_archive_raises_if_strict_and_reports_error_otherwise(
    spark, tmp_path
):
    frame = zstandard.compress(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-3])
    with pytest.raises(PythonException, match="ends within a frame"):
        warc.read_archives(spark, str(tmp_path)).collect()
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False)
    rows = collect_rows(
        permissive_df.select("offset", "target_uri", "payload", F.isnull("error"))
    )
    assert rows == [
        (0, "http://example.com/", b"hello", True),
        (len(frame), None, None, False),
    ]


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"), NOON
    )
    assert warc.read_archives(spark, str(tmp_path / "archives")).isEmpty()
