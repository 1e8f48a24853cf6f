"""Build and parse WARC 1.1 records. Each is a separate gzip member to allow byte-range reads."""

import base64
import gzip
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"
COMPRESSION_LEVEL = 4

_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Revisits have a payload size and digest but no ``html``."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    html: str | None


def build(page: dict, date: str) -> bytes:
    """Serialize ``page`` as a revisit record if it has an ``original``, otherwise as a response."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _HEADER_TERMINATOR,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def parse(gzip_member: bytes) -> Record:
    """Parse one record, raising ``ValueError`` on a length or response digest mismatch."""
    headers, body = _parse_headers(gzip.decompress(gzip_member))
    length = int(headers["content-length"])
    http_headers, payload = _parse_headers(body[:length])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    actual_digest = (
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if is_response
        else digest
    )
    if body[length:] != _HEADER_TERMINATOR or actual_digest != digest:
        raise ValueError(f"the record {headers['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    size = len(payload) if is_response else int(http_headers["content-length"])
    html = payload.decode(errors="replace") if is_response else None
    return Record(page_id, size, digest, headers["warc-type"], refers_to, html)


def _encode_uri(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, safe=string.punctuation)


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_HEADER_TERMINATOR)
    pairs = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body
