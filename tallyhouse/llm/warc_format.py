"""Serialize and parse WARC/1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

CRLF = b"\r\n"
VERSION = b"WARC/1.1"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def record_id(*parts: object) -> str:
    """Return a deterministic record ID derived from `parts`."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(parts))}>"


def serialize_segmented_record(
    headers: Mapping[str, object], block: bytes, max_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuations if `block` exceeds `max_bytes`."""
    if len(block) <= max_bytes:
        yield _serialize_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield _serialize_record({**headers, "WARC-Segment-Number": 1}, block[:max_bytes])
    for segment_number, start in enumerate(
        range(max_bytes, len(block), max_bytes), start=2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield _serialize_record(continuation_headers, block[start : start + max_bytes])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block.

    Raises `ValueError` if a record is malformed or truncated.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for `payload` using chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding decoded, or None if it is malformed."""
    head, separator, body = message.partition(CRLF * 2)
    if not separator:
        return None
    if not CHUNKED.search(head):
        return body
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE.match(body, offset):
        start = size_match.end()
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        if body[start + size : start + size + 2] != CRLF:
            break
        chunks.append(body[start : start + size])
        offset = start + size + 2
    return None


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in all_headers.items()
        if value is not None
    ]
    return CRLF.join([VERSION, *lines, b"", block, b"", b""])
