"""Encoding and decoding of WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import gzip
import hashlib
import re
import zlib
from base64 import b32decode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MISSING_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_READ_BYTES = 64 << 10


class Record(NamedTuple):
    """A captured page. A revisit has no payload and refers to the response that stores it."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


def encode_record(record: Record, crawl: str, date: str) -> bytes:
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _format_record_id(crawl, record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_url(record.url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == REVISIT:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(crawl, record.refers_to),
            "WARC-Refers-To-Target-URI": _encode_header_url(record.refers_to_url),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    return _encode_gzip_member(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b""),
    )


def decode_record(member: bytes) -> Record | None:
    """Decode a response or revisit from a gzip member written by any WARC tool. Return None for other types.

    A response's size and digest are recomputed, and the digest must match the declared SHA-1, if any. The
    payload is returned as sent, without decoding HTTP content or transfer encodings. Only records written by
    ``encode_record`` have page ids.
    """
    raw_headers, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = int(headers.get("content-length", 0))
    if not raw_headers.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    if headers["warc-type"] not in (RESPONSE, REVISIT):
        return None

    raw_http_headers, payload = b"", body[:length]
    if payload.startswith(b"HTTP/"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
    page = (
        _parse_page_id(headers.get("warc-record-id")),
        _decode_header_url(headers.get("warc-target-uri")),
    )
    declared_digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == REVISIT:
        size = _parse_headers(raw_http_headers).get("content-length", "")
        original = (
            _parse_page_id(headers.get("warc-refers-to")),
            _decode_header_url(headers.get("warc-refers-to-target-uri")),
        )
        return Record(
            *page,
            REVISIT,
            int(size) if size.isdecimal() else None,
            declared_digest,
            *original,
            None,
        )
    digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not fit its digest"
        )
    return Record(*page, RESPONSE, len(payload), digest, None, None, payload)


def iter_gzip_members(source: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, member)`` for each gzip member in a file, in a single sequential pass."""
    offset, buffer = 0, b""
    while buffer := buffer or source.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        member = bytearray()
        while not decompressor.eof:
            if not (chunk := buffer or source.read(_READ_BYTES)):
                raise ValueError(f"the file ends inside the record at byte {offset}")
            decompressor.decompress(chunk)
            buffer = decompressor.unused_data
            member += chunk[: len(chunk) - len(buffer)]
        yield offset, bytes(member)
        offset += len(member)


def _encode_gzip_member(headers: dict, block: bytes) -> bytes:
    record = (
        _encode_headers(_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Return a SHA-1 digest as hex, or None for other algorithms. Most crawlers write digests in Base32."""
    algorithm, _, digest = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest


def _format_record_id(crawl: str, page_id: int | None) -> str:
    return f"<urn:page:{quote(crawl)}:{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str | None) -> int | None:
    match = re.fullmatch(r"<urn:page:.*:(-?[0-9]+)>", record_id or "")
    return int(match[1]) if match else None


def _encode_header_url(url: str | None) -> str:
    """Percent-encode whitespace and control characters so that a URL cannot corrupt the header."""
    return (
        re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)
        if url
        else _MISSING_URL
    )


def _decode_header_url(header_url: str | None) -> str | None:
    return None if header_url == _MISSING_URL else header_url
