"""WARC record (ISO 28500) serialization, validation and resynchronization after corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Close to Spark's row size limit. Larger records are reported as gaps instead of being decompressed into memory.
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(_BLANK_LINE)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*([^\r\n]*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")

_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_MAX_MARKER_BYTES = 16


class Record(NamedTuple):
    """A validated record and its byte range in the file. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no recoverable record, and the validation error at its start."""

    offset: int
    length: int
    damage: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with its digest and length as a separate gzip member, which isolates corruption."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WINDOW
    )


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def get_payload(record: Record) -> bytes:
    """Return the record's content block with any HTTP header stripped."""
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


def scan(stream: pa.NativeFile) -> Iterator[Record | Gap]:
    """Yield the valid records of a compressed, uncompressed or mixed archive, and the gaps between them.

    After a validation error, each subsequent gzip member or version line is tried until one is valid. The search
    resumes at the next byte, so an incorrect length cannot cause records to be skipped. Items inside a gzip member
    are reported with that member's offset and length.
    """
    return _scan(_BufferedSource(stream), inflate=True)


class _BufferedSource:
    """Buffered random-access file reader with pattern search."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self.size = stream, stream.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < end and (
            offset < self._start or end > self._start + len(self._buffer)
        ):
            self._start, self._buffer = offset, self._stream.read_at(
                min(max(length, _BUFFER_BYTES), self.size - offset), offset
            )
        return self._buffer[offset - self._start : end - self._start]

    def find(self, marker: re.Pattern, offset: int) -> int:
        """Return the offset of the next match of ``marker``, or the file size if there is none."""
        for start in range(offset, self.size, _STEP_BYTES):
            if match := marker.search(
                self.read(start, _STEP_BYTES + _MAX_MARKER_BYTES)
            ):
                return start + match.start()
        return self.size


def _scan(source: _BufferedSource, inflate: bool) -> Iterator[Record | Gap]:
    offset, gap = 0, None
    while offset < source.size:
        try:
            if inflate and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                content, end = _decompress_member(source, offset)
                items = _scan(_BufferedSource(pa.BufferReader(content)), inflate=False)
            else:
                record = _parse_uncompressed_record(source, offset)
                items, end = [record], offset + record.length
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = source.find(_RECORD_START, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        for item in items:
            yield item._replace(offset=offset, length=end - offset)
        offset, gap = end, None
    if gap:
        yield gap._replace(length=source.size - gap.offset)


def _decompress_member(source: _BufferedSource, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := source.read(offset, _STEP_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > MAX_RECORD_BYTES:
            raise _CorruptRecordError("oversized gzip member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_uncompressed_record(source: _BufferedSource, offset: int) -> Record:
    if not _VERSION_LINE.match(source.read(offset, _MAX_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    header_end = source.find(_HEADER_END, offset)
    if header_end == source.size or header_end - offset > MAX_RECORD_BYTES:
        raise _CorruptRecordError("truncated header")
    fields = _fields(source.read(offset, header_end - offset).decode(errors="replace"))
    if (
        not re.fullmatch("[0-9]{1,18}", fields["content-length"])
        or int(fields["content-length"]) > MAX_RECORD_BYTES
    ):
        raise _CorruptRecordError("impossible length")
    start = header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if source.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    block = source.read(start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, start + length + len(_BLANK_LINE) - offset, fields, block)


def _fields(header: str) -> dict[str, str]:
    """Parse header fields. A duplicate required field is rejected because it indicates two merged records."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")[1:]:
        match = _FIELD.fullmatch(line)
        if not match or (
            (name := match[1].lower()) in fields and name in _REQUIRED_FIELDS
        ):
            raise _CorruptRecordError("malformed header")
        fields[name] = match[2].rstrip(" \t")
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("missing header field")
    return fields


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check a block against a Base32 or hex digest. Missing digests and unknown algorithms always pass."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
