"""Serialize and parse WARC 1.1 records (ISO 28500). Serialization is deterministic."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID = "Page-ID"
REFERS_TO_PAGE = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_GZIP_FORMAT = 31
_DOUBLE_CRLF = b"\r\n\r\n"


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: tickflow\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", _record_id(file_name, date), date, fields, block)


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if `original` (`page_id`, `url`) is given.

    Revisits omit the payload, but the HTTP header reports the full payload length in both cases.
    """
    digest = labelled_digest(payload)
    target_uri = _escape_target_uri(url)
    fields = {
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    record_id = _record_id(page_id, target_uri, digest, date)
    if original is None:
        return _build_record("response", record_id, date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], _escape_target_uri(original["url"]), digest, date
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE: original["page_id"],
    }
    return _build_record("revisit", record_id, date, fields, http_header)


def compress_record(record: bytes) -> bytes:
    """Compress a record as its own gzip member (with no timestamp) so readers can seek to it."""
    return zlib.compress(record, wbits=_GZIP_FORMAT)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, failing on a truncated or corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
        fields = read_fields(stream)
        block = stream.read(int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF or (
            expected_digest.startswith("sha1:")
            and expected_digest != labelled_digest(block)
        ):
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is damaged"
            )
        yield Record(fields, block)


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _build_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    base_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    block_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return (
        _build_header("WARC/1.1", base_fields | fields | block_fields)
        + block
        + _DOUBLE_CRLF
    )


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL, which also prevents header injection through line breaks."""
    return quote(url, _URI_CHARACTERS) if url else "about:blank"
