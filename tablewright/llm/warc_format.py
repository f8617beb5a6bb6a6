"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

# Standard WARC profile URI for revisit records with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), level=1, wbits=31
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block from a plain or gzip archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                headers = _parse_headers(stream)
                yield headers, _read_block(stream, int(headers["content-length"]))
            elif line.strip():
                raise ValueError("a record must begin with its version")
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise WarcFormatError("unreadable_archive") from error


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    headers_end = _END_OF_HEADERS.search(message)
    if headers_end is None:
        raise WarcFormatError("bad_http")
    if not _CHUNKED.search(message, 0, headers_end.start()):
        return message[headers_end.end() :]
    chunks, pos = [], headers_end.end()
    while size_line := _CHUNK_SIZE.match(message, pos):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        line_end = _LINE_END.match(message, size_line.end() + size)
        if line_end is None:
            break
        chunks.append(message[size_line.end() : line_end.start()])
        pos = line_end.end()
    raise WarcFormatError("bad_chunking")


def _parse_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, None
    for raw_line in stream:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            return headers
        if line[0] in " \t":
            headers[name] = (headers[name] + " " + line.strip(" \t")).lstrip(" ")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    raise EOFError("the headers do not end")


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read a block incrementally so that a corrupt length cannot cause an oversized allocation."""
    parts = []
    while length > 0 and (part := stream.read(min(length, 1 << 20))):
        parts.append(part)
        length -= len(part)
    if length:
        raise EOFError("the block does not have its stated length")
    return b"".join(parts)
