"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from headroom.errors import InputError

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"


class CaptureKey(NamedTuple):
    """Composite key that identifies an archived page."""

    url: str | None
    page_id: int | None
    payload_digest: str

    def target_uri(self) -> str:
        """Return the URL, percent-encoding any characters that could break a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else PLACEHOLDER_URL


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _record(
        "warcinfo", fields, b"software: headroom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    key: CaptureKey,
    duplicate_index: int,
    payload: bytes,
    original: CaptureKey | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``original`` is given.

    ``duplicate_index`` gives pages with the same key distinct record ids.
    """
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Record-ID": _record_id(*key, duplicate_index, date),
        "WARC-Date": date,
        "WARC-Target-URI": key.target_uri(),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": key.page_id,
    }
    if original is None:
        return _record("response", fields, http_headers + payload)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original, 0, date),
        "WARC-Refers-To-Target-URI": original.target_uri(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _record("revisit", fields, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    A corrupt record raises `InputError`. The block digest is optional and is only verified if it is SHA-1.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise InputError(f"a record starts with {version[:20]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_header_fields(b"".join(lines))
        block = stream.read(int(fields["content-length"]))
        digest = fields.get("warc-block-digest", "")
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or (
            digest.startswith("sha1:") and digest != _sha1_digest(block)
        ):
            raise InputError(f"the record {fields['warc-record-id']} is damaged")
        yield fields, block


def parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    """Parse a page record. Size and digest are computed from a response's payload, or read from a revisit's headers."""
    http_headers, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        size = int(_parse_header_fields(http_headers)["content-length"])
        payload = None
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
    }


def _record(record_type: str, fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        "WARC-Type": record_type,
        **fields,
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, BLANK_LINE])


def _parse_header_fields(header: bytes) -> dict[str, str]:
    parts = (line.partition(":") for line in header.decode().split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in parts if name}


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
