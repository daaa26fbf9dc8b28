"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_MAX_BLOCK_BYTES = 2**31 - 1


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record without ``RECORD_END``, omitting None fields and percent-encoding header control characters."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = [
        re.sub(r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    return "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block


def build_segmented_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, followed by continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield build_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield build_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield build_record(continuation, block[start : start + segment_bytes])


def record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so that retried tasks write identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def read_records(
    archive: bytes,
) -> Iterator[tuple[dict[str, str], bytes | None, str | None]]:
    """Yield ``(fields, block, error)`` for each record of a plain or gzipped archive, with lowercase field names.

    Each run of unparseable bytes yields one ``malformed`` error, and parsing resumes at the next
    record. An incomplete archive or corrupt gzip stream ends with a ``truncated`` error.
    """
    stream = io.BytesIO(archive)
    stream = (
        gzip.GzipFile(fileobj=stream) if archive.startswith(b"\x1f\x8b") else stream
    )
    is_resyncing = False
    try:
        while line := stream.readline():
            fields = (
                _read_header_fields(stream) if _VERSION_PATTERN.fullmatch(line) else {}
            )
            length = parse_int64(fields.get("content-length"))
            if length is not None and 0 <= length <= _MAX_BLOCK_BYTES:
                block, is_resyncing = stream.read(length), False
                yield (
                    (fields, block, None)
                    if len(block) == length
                    else (fields, None, "truncated")
                )
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield fields, None, "malformed"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None, "truncated"


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line. A line with leading whitespace continues the previous field."""
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, returning None if it is missing or invalid."""
    is_int64 = (
        text is not None
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def build_http_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Return the response head and body, using chunked transfer encoding if the payload exceeds ``chunk_bytes``."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return head + b"Content-Length: %d\r\n\r\n" % len(payload), payload
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return head + b"Transfer-Encoding: chunked\r\n\r\n", body


def payload_of(block: bytes, is_http: bool) -> tuple[bytes | None, str | None]:
    """Return ``(payload, error)`` for a complete block. An HTTP payload is the body with chunked encoding removed."""
    if not is_http:
        return block, None
    stream = io.BytesIO(block)
    stream.readline()
    is_chunked = (
        _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    if not is_chunked:
        return stream.read(), None
    chunks, offset = [], stream.tell()
    while chunk_header := _CHUNK_SIZE_PATTERN.match(block, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks), None
        if block[end : end + 2] != b"\r\n":
            break
        chunks.append(block[chunk_header.end() : end])
        offset = end + 2
    return None, "bad_chunking"
