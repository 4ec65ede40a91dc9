"""Encode and decode WARC 1.1 (ISO 28500) records in chunks, without buffering entire records."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for a missing URL, since response records require a target URI.
_UNKNOWN_URL = "urn:x-unknown"

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_MAX_HEAD_BYTES = 2**24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3


class Header(NamedTuple):
    """WARC record metadata. For revisit records, the size and digest are those of the original."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    stated_bytes: int | None
    stated_digest: str | None


def encode_record(
    header: Header, date: str, chunks: Iterable[bytes]
) -> Iterator[bytes]:
    """Encode a response or revisit record as a single gzip member, one chunk at a time."""
    is_revisit = header.record_type == "revisit"
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {header.stated_bytes}\r\n\r\n"
    )
    fields = {
        "WARC-Type": header.record_type,
        "WARC-Record-ID": header.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda m: quote(m[0]), header.url or _UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha1:{header.stated_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": header.refers_to,
        "Page-ID": header.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers)
        + (0 if is_revisit else header.stated_bytes),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    yield compressor.compress(f"WARC/1.1\r\n{lines}\r\n{http_headers}".encode())
    yield from map(compressor.compress, chunks)
    yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line or ``max_bytes``.

    Returns the fields keyed by lowercase name and the number of bytes read.
    """
    fields, name, bytes_read = {}, "", 0
    while bytes_read < max_bytes:
        line = stream.readline(min(max_bytes, _MAX_HEAD_BYTES) - bytes_read)
        if not line:
            raise ValueError("A record's head is cut off or far too long")
        bytes_read += len(line)
        if not line.strip():
            break
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    return fields, bytes_read


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _read_header(stream: BinaryIO) -> tuple[Header, int]:
    """Read a record's header and return it with the payload size, excluding any HTTP headers."""
    fields, _ = _read_fields(stream, _MAX_HEAD_BYTES + 1)
    size = declared_size = _parse_int(fields.get("content-length"))
    if size is None or size < 0:
        raise ValueError("A record does not state its length")
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, bytes_read = _read_fields(stream, size)
        size -= bytes_read
        is_revisit = fields.get("warc-type") == "revisit"
        declared_size = (
            _parse_int(http_headers.get("content-length")) if is_revisit else size
        )
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    url = fields.get("warc-target-uri")
    header = Header(
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        _parse_int(fields.get("page-id")),
        None if url == _UNKNOWN_URL else url,
        fields.get("warc-refers-to"),
        declared_size,
        digest.upper() if algorithm.lower() == "sha1" else None,
    )
    return header, size


def decode_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield one row per payload chunk, with at least one row per record.

    Each row contains the header fields, the chunk number, a last-chunk flag, the cumulative size
    and base32 SHA-1 of the payload through this chunk, and the chunk data.
    """
    while line := stream.readline(_MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, but found {line[:40]!r}")
        header, size = _read_header(stream)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, size or 1, chunk_bytes)):
            stop = min(start + chunk_bytes, size)
            if len(data := stream.read(stop - start)) < stop - start:
                raise ValueError(f"The payload of {header.record_id} is cut off")
            digest.update(data)
            yield *header, chunk_no, stop == size, stop, b32encode(
                digest.digest()
            ).decode(), data
