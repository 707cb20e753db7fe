"""Serialize and parse WARC 1.1 (ISO 28500) records, stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 2**16
MAX_RECORD_BYTES = 2**28
COMPRESSION_LEVEL = 3

_GZIP_WINDOW, _GZIP_START = 31, b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed gzip member of `length` bytes at `offset`. Header names are lowercase. `fault` is None if valid."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    fault: str | None = None


class _InvalidRecordError(Exception):
    """Raised when a record fails decompression or validation. The message gives the reason."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    block_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([head, _BLANK_LINE, block, _BLANK_LINE]),
        COMPRESSION_LEVEL,
        _GZIP_WINDOW,
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield all records from a seekable archive, keeping one in memory at a time.

    The records cover every input byte. Corrupt or oversized records are returned with a `fault` and no content.
    After a decompression error, reading resumes at the next gzip header.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        end = None
        try:
            content, buffer = _inflate_member(stream, buffer, max_record_bytes)
            end = stream.tell() - len(buffer)
            yield Record(offset, end - offset, *_parse_record(content))
        except _InvalidRecordError as error:
            if end is None:
                end, buffer = _seek_member(stream, offset + 1), b""
            yield Record(offset, end - offset, fault=str(error))
        offset = end


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the next gzip member and return its content (None if oversized) and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    chunks = []
    size = 0
    while not decompressor.eof:
        buffer = buffer or stream.read(READ_BYTES)
        try:
            chunk = decompressor.decompress(buffer, 16 * READ_BYTES)
        except zlib.error as error:
            raise _InvalidRecordError("corrupt gzip") from error
        if not (buffer or chunk or decompressor.eof):
            raise _InvalidRecordError("truncated")
        size = size + len(chunk)
        buffer = decompressor.unconsumed_tail
        if size <= max_bytes:
            chunks.append(chunk)
    return b"".join(chunks) if size <= max_bytes else None, decompressor.unused_data


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the first gzip header at or after `position`, or to EOF if there is none, and return the offset."""
    while True:
        stream.seek(position)
        chunk = stream.read(READ_BYTES)
        if (header_index := chunk.find(_GZIP_START)) >= 0:
            return stream.seek(position + header_index)
        if len(chunk) < READ_BYTES:
            return position + len(chunk)
        position += READ_BYTES - len(_GZIP_START) + 1


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(
    content: bytes | None,
) -> tuple[dict[str, str], dict[str, str] | None, bytes]:
    if content is None:
        raise _InvalidRecordError("oversized")
    head, separator, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(head)
    if not (head.startswith(b"WARC/") and separator and headers.get("content-length")):
        raise _InvalidRecordError("bad header")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise _InvalidRecordError("wrong length")
    _verify_digest(headers, "block", block)

    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_head)
    # Revisit, segmented and truncated records don't contain the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "payload", payload)
    return headers, http_headers, payload


def _verify_digest(headers: Mapping[str, str], digest_type: str, data: bytes) -> None:
    """Verify a Base32 or hex digest. Skip the check if the header is missing or the algorithm is unsupported."""
    algorithm, _, expected = headers.get(f"warc-{digest_type}-digest", "").partition(
        ":"
    )
    if (algorithm := algorithm.lower().replace("-", "")) in _DIGESTS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise _InvalidRecordError(f"wrong {digest_type} digest")
