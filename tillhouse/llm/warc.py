"""Read and write web archives in the Zstandard WARC format."""

import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.llm import warc_format
from tillhouse.llm.corpus import (
    digest,
    find_exact_duplicates,
    deduplicate_by_id,
    encode_utf8,
)
from tillhouse.llm.steps import store
from tillhouse.llm.tasks import map_partitions, map_rows
from tillhouse.llm.warc_format import WarcError

SUFFIX = ".warc.zst"

# WARC header fields that the reader exposes as columns, keyed by column name.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD = (
    "path string, offset long, "
    + "".join(f"{column} string, " for column in _FIELD_COLUMNS)
    + "payload_bytes long, http_header binary, payload binary, error string"
)

_PAGE_URN = "urn:tillhouse:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_STREAM_BUFFER_BYTES = 1 << 20
# Spark's text writer appends a line feed to each row. This header wraps it in a skippable frame.
_END_MARKER = warc_format.skippable_frame(
    warc_format.SKIPPABLE_FRAME_MAGIC, b"\n"
).removesuffix(b"\n")


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    stream_from_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at or below ``path``, returning one row per record.

    The columns are the file's ``path``, the frame's ``offset``, ``record_type``, ``record_id``,
    ``date``, ``target_uri``, ``refers_to``, ``payload_digest``, ``payload_bytes``, ``http_header``
    and ``payload``. A revisit record reports the digest and size of its omitted payload.

    Mandatory fields, lengths, digests and checksums are validated. A corrupt record fails the job
    if ``strict``, and otherwise yields a row with only path, offset and ``error``. Empty files and
    empty folders yield no rows.

    Each archive is decoded by one task. Archives smaller than ``stream_from_bytes`` can be on any
    file system Spark supports. Larger ones are streamed, so they must be accessible to Arrow.
    """
    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_large = F.col("length") >= stream_from_bytes
    loaded = archives.where(~is_large).select("path", "content")
    streamed = archives.where(is_large).select("path", F.lit(None).cast("binary"))
    return map_rows(
        loaded.union(streamed),
        partial(_read_archive, strict, max_record_bytes),
        _RECORD,
    )


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 64 << 20
) -> None:
    """Write one record per page into archives of about ``archive_bytes``, in a new ``folder``.

    Only ``page_id``, ``url`` and ``html`` are read, and ids are deduplicated with
    ``corpus.deduplicate_by_id``. The payload is the UTF-8 encoded HTML, or empty if that is null.
    Among pages with identical payloads, the lowest id gets a response record and the others get
    revisit records referring to it. A page without a URL uses its record id as the target URI. Each
    archive has its own compression dictionary, trained on its first records.

    Spark commits the files, so failed and retried tasks leave no extra output. The suffix is added
    only after the commit, so readers never see a partially written archive.
    """
    spark = pages.sparkSession
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", F.col("url").cast("binary"), encode_utf8("html").alias("payload")
    )
    digests = store(pages.select("page_id", digest(F.col("payload")).alias("digest")))
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise_partition(rows: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        return _build_archives(
            (_build_record(date, *row) for row in rows), archive_bytes
        )

    with_original_ids = pages.join(
        find_exact_duplicates(digests, "page_id"), "page_id", "left"
    )
    archives = map_partitions(
        with_original_ids, serialise_partition, "archive binary"
    ).selectExpr("string(archive)")
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )
    for file_path in spark.read.text(folder).inputFiles():
        name = file_path.rpartition("/")[2]
        files.move(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{SUFFIX}"
        )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a ``write_archives`` record id, or return null for other ids."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _read_archive(
    strict: bool, max_bytes: int, path: str, content: bytes | None
) -> Iterator[tuple]:
    if content is None:
        file_system, location = pyarrow.fs.FileSystem.from_uri(_to_arrow_uri(path))
        stream = file_system.open_input_stream(location, None, _STREAM_BUFFER_BYTES)
    else:
        stream = io.BytesIO(content)
    with stream:
        for offset, record in warc_format.read_records(stream, max_bytes):
            if not isinstance(record, WarcError):
                fields = map(record.fields.get, _FIELD_COLUMNS.values())
                yield path, offset, *fields, record.payload_size(), *record.split(), None
            elif strict:
                raise WarcError(f"{path} at byte {offset}: {record}")
            else:
                yield path, offset, *[None] * (len(_FIELD_COLUMNS) + 3), str(record)


def _to_arrow_uri(path: str) -> str:
    scheme, _, rest = path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _build_record(
    date: str, page_id: int, url: bytes | None, payload: bytes, original_id: int | None
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or f"{_PAGE_URN}{page_id}", safe=string.punctuation
        ),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return warc_format.serialise_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{original_id}>",
    }
    return warc_format.serialise_record(fields, http_header)


def _build_archives(
    records: Iterator[bytes], archive_bytes: int
) -> Iterator[tuple[bytes]]:
    while training_records := list(
        _take_until_size(records, min(_TRAINING_BYTES, archive_bytes))
    ):
        dictionary = _train_dictionary(training_records)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        frames = list(map(compressor.compress, training_records))
        if dictionary is not None:
            content = zstandard.compress(dictionary.as_bytes())
            frames.insert(
                0,
                warc_format.skippable_frame(
                    warc_format.DICTIONARY_FRAME_MAGIC, content
                ),
            )
        rest = _take_until_size(
            map(compressor.compress, records), archive_bytes - sum(map(len, frames))
        )
        yield (b"".join(chain(frames, rest, [_END_MARKER])),)


def _take_until_size(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Yield chunks until their total length reaches or exceeds ``size``."""
    while size > 0 and (chunk := next(chunks, None)) is not None:
        size -= len(chunk)
        yield chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on ``records``, or return None if there are too few."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8, f=16, steps=1
        )
    except zstandard.ZstdError:
        return None
