"""Serialize and parse WARC records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_HOST_AND_REST = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _sanitize_target_uri(url: str | None, page_id: int | None) -> str:
    """Percent-encode characters that could terminate a header or index field. Fall back to a page URN without a URL."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _serialize_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def build_page_record(page: dict, captured_at: datetime) -> tuple[bytes, dict]:
    """Return a page's WARC record as a gzip member, and its index fields. A non-null `refers_to` makes it a revisit."""
    payload = page["payload"]
    page_id = page["page_id"]
    original_id = page["refers_to"]
    digest = payload_digest(payload)
    url = _sanitize_target_uri(page["url"], page_id)
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original_id is None:
        block += payload
    else:
        reference_headers = {
            "WARC-Refers-To": _record_id(original_id, digest),
            "Refers-To-Page-ID": original_id,
        }
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            **reference_headers,
        }
    record = (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    mime = "text/html" if original_id is None else "warc/revisit"
    return zlib.compress(record, 1, zlib.MAX_WBITS | 16), {
        "url": url,
        "mime": mime,
        "digest": f"sha1:{digest}",
    }


def format_index_line(fields: dict, captured_at: datetime) -> str:
    """Format a CDXJ line. Its SURT-style key starts with the reversed host, so sorting groups pages by site."""
    key = fields["url"].lower()
    if parts := _HOST_AND_REST.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def parse_index_entries(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Yield the JSON fields of each entry in a CDXJ index."""
    remainder = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            json.loads(line.split(b" ", 2)[2])
            for line in lines
            if line.strip() and line[:1] != b"!"
        )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the first line, keyed by lowercase name. Indented continuation lines are unfolded."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse a byte stream into `RECORD_SCHEMA` rows, buffering one record at a time."""
    buffer = bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (header_end := buffer.find(_BLANK_LINE)) < 0:
            if not read_next_chunk():
                if buffer.strip():
                    raise ValueError("a WARC header is cut off")
                return
        raw_headers = bytes(buffer[:header_end]).lstrip()
        del buffer[: header_end + len(_BLANK_LINE)]
        if not raw_headers:
            continue
        headers = _parse_headers(raw_headers)
        if (
            not raw_headers.startswith(b"WARC/")
            or (size := _number(headers.get("content-length"))) is None
        ):
            raise ValueError("not a WARC record")
        while len(buffer) < size:
            if not read_next_chunk():
                raise ValueError("a WARC record is cut off")
        yield _parse_record(headers, bytes(buffer[:size]))
        del buffer[:size]


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, block = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_headers)
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _number(http_headers.get("content-length"))
        digest = expected_digest
    else:
        payload = block
        size = len(block)
        digest = payload_digest(block)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers.get('warc-record-id')} does not match its digest"
            )
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": _number(headers.get("page-id")),
        "refers_to": _number(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
