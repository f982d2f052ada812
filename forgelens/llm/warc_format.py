"""Parsing and serialization of WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(;[^\r\n]*)?\r?\n")
_READ_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A record's header fields keyed by lowercase name, its content block, and any parse error."""

    fields: dict[str, str]
    block: bytes
    fault: str | None = None


class HttpResponse(NamedTuple):
    """An HTTP response. `payload` is the dechunked body, or None if the chunking is malformed."""

    status: int | None = None
    content_type: str | None = None
    content_encoding: str | None = None
    payload: bytes | None = None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a content block as a WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + RECORD_END


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield all records in a stream, resuming at the next "WARC/" line after a corrupt record."""
    is_resyncing = False
    for line in stream:
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            is_resyncing = record.fault is not None
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield WarcRecord({}, b"", "malformed")


def parse_non_negative_int(value: str | None) -> int | None:
    """Parse a field as a non-negative integer, returning None if it is missing or invalid."""
    return int(value) if value and _LENGTH_PATTERN.fullmatch(value) else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def parse_response(block: bytes) -> HttpResponse:
    """Parse the HTTP response in a record's block. All fields are None if it has no status line."""
    stream = io.BytesIO(block)
    status_line = _STATUS_LINE_PATTERN.match(stream.readline())
    if not status_line:
        return HttpResponse()
    fields = _read_fields(stream)
    is_chunked = fields.get("transfer-encoding", "").lower().endswith("chunked")
    return HttpResponse(
        int(status_line[1]),
        fields.get("content-type"),
        fields.get("content-encoding"),
        _decode_chunked(stream) if is_chunked else stream.read(),
    )


def _decode_chunked(stream: BinaryIO) -> bytes | None:
    chunks = []
    while header := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (b"\r\n", b"\n"):
            break
    return None


def _read_record(stream: BinaryIO) -> WarcRecord:
    fields = _read_fields(stream)
    remaining = parse_non_negative_int(fields.get("content-length"))
    if remaining is None:
        return WarcRecord(fields, b"", "malformed")
    # Read incrementally so an incorrect Content-Length cannot trigger an oversized allocation.
    parts = []
    while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
        parts.append(part)
        remaining -= len(part)
    if stream.read(len(RECORD_END)) != RECORD_END:
        return WarcRecord(fields, b"", "truncated")
    return WarcRecord(fields, b"".join(parts))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields
