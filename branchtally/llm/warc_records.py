"""Serialize and parse WARC 1.1 records (ISO 28500). Serialization is deterministic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
PAGE_ID = "WARC-Page-ID"
# The profile URI that the WARC spec defines for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: branchtally\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int, url: str, payload: bytes, date: str, original: tuple[int, str] | None
) -> bytes:
    """Build a response record, or a payload-free revisit record if ``original`` gives the original page's id and URL."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        PAGE_ID: page_id,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if not original:
        return _build_gzip_member(headers, http_headers + _BLANK_LINE + payload)
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, *original),
        "WARC-Refers-To-Target-URI": _target_uri(*original),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers, http_headers + _BLANK_LINE)


def read_records(compressed_stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block. Raises ``ValueError`` on a malformed record or digest mismatch."""
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as stream:
        while version := stream.readline():
            if version != VERSION:
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or digest(block) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            yield headers, block


def http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress one record as a separate gzip member so that readers can seek to any record."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items()
    ).encode()
    return gzip.compress(
        b"".join([VERSION, header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _target_uri(page_id: int, url: str) -> str:
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
        or f"urn:page:{page_id}"
    )
