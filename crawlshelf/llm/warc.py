"""Serialization and parsing of WARC 1.1 (ISO 28500) records, as written by `archives`.

A response record contains an HTTP message with the page as its payload. A revisit record contains only the HTTP header
and references the response with the same payload. The extension fields `Page-ID` and `Refers-To-Page-ID` hold page IDs.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from crawlshelf.llm.seekable import CorruptArchiveError

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_record string, payload binary"
)

_DOUBLE_CRLF = b"\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def serialize_record(record: WarcRecord, date: str) -> bytes:
    """Serialize a record to WARC bytes.

    Spaces and control characters in the URL are percent-encoded. A missing URL is written as PLACEHOLDER_URL.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), record.url or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
    }
    if record.record_type == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{record.refers_to_record}>"
        fields["Refers-To-Page-ID"] = record.refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header(VERSION, fields) + block + _DOUBLE_CRLF


def iter_records(data: bytes, start: int = 0) -> Iterator[WarcRecord]:
    """Yield records from offset `start`, validating each response payload against its declared size and digest."""
    return (record for record, _ in iter_records_with_offsets(data, start))


def iter_records_with_offsets(
    data: bytes, start: int = 0
) -> Iterator[tuple[WarcRecord, range]]:
    """Yield the same records as `iter_records`, each with its byte range."""
    while start < len(data):
        if not data.startswith(VERSION.encode(), start):
            raise CorruptArchiveError(f"no record begins at offset {start}")
        fields, block_start = _fields(data, start)
        stop = block_start + int(fields["Content-Length"])
        if not data.startswith(_DOUBLE_CRLF, stop):
            raise CorruptArchiveError(
                f"the record at offset {start} does not end where it says"
            )
        http_headers, payload_start = _fields(data, block_start)
        record = WarcRecord(
            record_id=fields["WARC-Record-ID"].strip("<>"),
            record_type=fields["WARC-Type"],
            page_id=_parse_optional_int(fields.get("Page-ID")),
            url=fields["WARC-Target-URI"],
            payload_bytes=int(http_headers["Content-Length"]),
            payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            refers_to=_parse_optional_int(fields.get("Refers-To-Page-ID")),
            refers_to_record=fields.get("WARC-Refers-To", "").strip("<>") or None,
            payload=(
                data[payload_start:stop] if fields["WARC-Type"] == "response" else None
            ),
        )
        if record.payload is not None:
            actual = len(record.payload), encode_base32(
                hashlib.sha1(record.payload).digest()
            )
            if actual != (record.payload_bytes, record.payload_digest):
                raise CorruptArchiveError(
                    f"the payload of {record.record_id} does not match its digest"
                )
        yield record, range(start, stop + len(_DOUBLE_CRLF))
        start = stop + len(_DOUBLE_CRLF)


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _fields(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at offset `start`, returning its fields and the offset just past it."""
    stop = data.index(_DOUBLE_CRLF, start)
    _, *lines = data[start:stop].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), stop + len(_DOUBLE_CRLF)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
