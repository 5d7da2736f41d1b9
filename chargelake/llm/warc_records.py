"""Write and read individual WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 64 * 1024
_MAX_HEADER_LINE = 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record and the offset of its gzip member. Header names are lowercase; ``error`` is None if valid."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class CorruptRecordError(ValueError):
    """Raised when bytes cannot be parsed as a WARC record."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding the block's length and digest. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream the records of a seekable archive, keeping one in memory at a time.

    A digest mismatch is reported in the record's ``error``. A corrupt byte range yields a single error-only record,
    and reading resumes at the next valid gzip member.
    """
    offset, pending, in_corrupt_range = 0, b"", False
    while pending := pending or archive.read(_READ_CHUNK_BYTES):
        member = _GzipMemberReader(archive, pending)
        stream = io.BufferedReader(member, _READ_CHUNK_BYTES)
        try:
            while stream.peek(1):
                headers, block = _read_headers_and_block(stream)
                # Peeking at the end of the member forces zlib to verify its checksum.
                stream.peek(1)
                yield _verify_record(offset, headers, block)
                in_corrupt_range = False
            pending = member.unused
            offset = archive.tell() - len(pending)
        except (zlib.error, CorruptRecordError) as error:
            if not in_corrupt_range:
                yield Record(offset, {}, None, str(error))
            offset, pending, in_corrupt_range = (
                _seek_member(archive, offset + 1),
                b"",
                True,
            )


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, pending: bytes):
        self._archive = archive
        self._pending = pending
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def unused(self) -> bytes:
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._archive.read(_READ_CHUNK_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise CorruptRecordError("the archive ends inside a gzip member")
        return 0


def _seek_member(archive: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to the end of the archive, and return that offset."""
    archive.seek(offset)
    while len(chunk := archive.read(_READ_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        magic_index = chunk.find(_GZIP_MAGIC)
        offset += magic_index if magic_index >= 0 else len(chunk) - len(_GZIP_MAGIC) + 1
        archive.seek(offset)
        if magic_index >= 0:
            break
    return offset


def _read_headers_and_block(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not stream.readline(_MAX_HEADER_LINE).startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("no valid Content-Length")

    # Read in chunks so that an incorrect Content-Length cannot trigger an oversized allocation.
    chunks = []
    remaining = int(headers["content-length"])
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("the block does not end where Content-Length says")
    return headers, b"".join(chunks)


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and truncated records lack the full payload, so their payload digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _matches_digest(block, headers.get("warc-block-digest")):
        return Record(offset, headers, payload, "wrong block digest")
    if has_full_payload and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        return Record(offset, headers, payload, "wrong payload digest")
    return Record(offset, headers, payload, None)


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
