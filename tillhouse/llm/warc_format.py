"""The Zstandard WARC binary format: a dictionary followed by one ISO 28500 record per frame.

The layout follows the IIPC's "Zstandard compression for WARC files" and uses RFC 8878 frames.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a compressed frame, the first of the sixteen skippable frame types,
# and the skippable frame type that holds the dictionary.
ZSTD_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE
)

_RUN_LENGTH_BLOCK = 1
_CHECKSUM_FLAG = 0b100


class WarcError(ValueError):
    """An archive or record is malformed."""


class Record(NamedTuple):
    """A WARC record, with header fields keyed by lower-case name."""

    fields: dict[str, str]
    block: bytes

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. The header is empty for non-HTTP blocks."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header, payload

    def payload_size(self) -> int | None:
        """Return the payload size, or for a revisit record its HTTP Content-Length, if present."""
        header, payload = self.split()
        if self.fields["warc-type"] != "revisit":
            return len(payload)
        length_match = _HTTP_LENGTH_PATTERN.search(header)
        return int(length_match[1]) if length_match else None


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding the block's digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(raw: bytes) -> Record:
    """Parse a single record from ``raw``, validating its header, length and digests."""
    header, separator, rest = raw.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if (
            not name
            or not colon
            or (name.lower() in fields and name.lower() in _MANDATORY_FIELDS)
        ):
            raise WarcError(f"malformed or repeated field {line[:80]!r}")
        fields[name.lower()] = value.strip()

    target_fields = (
        ["warc-target-uri"] if fields.get("warc-type") in _TYPES_WITH_TARGET else []
    )
    if missing := [
        name for name in (*_MANDATORY_FIELDS, *target_fields) if not fields.get(name)
    ]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("malformed warc-date")
    length = fields["content-length"]
    if not _LENGTH_PATTERN.fullmatch(length) or rest[int(length) :] != _BLANK_LINE:
        raise WarcError("content-length doesn't match the frame")

    record = Record(fields, rest[: int(length)])
    _check_digest(fields, "warc-block-digest", record.block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", record.split()[1])
    return record


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        actual_base32 = base64.b32encode(actual).decode().lower()
        if expected.rstrip("=") not in (actual_base32.rstrip("="), actual.hex()):
            raise WarcError(f"{name} doesn't match")


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_records(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield ``(offset, record)`` for each record frame, or ``(offset, error)`` if it is corrupt.

    Only one frame is held in memory at a time, limited to ``max_bytes``. Reading continues after a
    corrupt record, but stops at a framing or dictionary error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame = _read_frame(stream, magic, max_bytes)
            frame_type = int.from_bytes(magic, "little")
            if frame_type == DICTIONARY_FRAME_MAGIC:
                decompressor = _build_decompressor(frame[8:], max_bytes)
            elif frame_type == ZSTD_FRAME_MAGIC:
                yield offset, _try_parse_frame(frame, decompressor, max_bytes)
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"unreadable from here on: {error}")


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read the frame starting with ``magic``. Block headers locate its end without decoding."""
    frame = bytearray(magic)

    def read_exact(size: int) -> bytes:
        if len(frame) + size > max_bytes:
            raise WarcError(f"a frame exceeds {max_bytes} bytes")
        if len(chunk := stream.read(size)) < size:
            raise WarcError("the archive ends within a frame")
        frame.extend(chunk)
        return chunk

    frame_type = int.from_bytes(magic, "little")
    if frame_type & ~0xF == SKIPPABLE_FRAME_MAGIC:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif frame_type == ZSTD_FRAME_MAGIC:
        (flags,) = read_exact(1)
        read_exact(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last, block_type, size = (
                block_header & 1,
                block_header >> 1 & 3,
                block_header >> 3,
            )
            read_exact(1 if block_type == _RUN_LENGTH_BLOCK else size)
        read_exact(4 if flags & _CHECKSUM_FLAG else 0)
    else:
        raise WarcError("not a Zstandard frame")
    return bytes(frame)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(ZSTD_FRAME_MAGIC.to_bytes(4, "little")):
        dictionary = _decompress_frame(
            dictionary, zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"a record exceeds {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _try_parse_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record | WarcError:
    try:
        return parse_record(_decompress_frame(frame, decompressor, max_bytes))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(error)
