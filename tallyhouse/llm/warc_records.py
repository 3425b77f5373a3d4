"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

Headers = dict[str, str]

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return format_digest(hashlib.sha1(content).digest())


def format_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 digest as uppercase Base32 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(sha1).decode()


def record_id(*parts: object) -> str:
    """Derive a deterministic record id from ``parts``, so that it is stable across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body without chunk framing, extensions or trailers, or None if it is malformed."""
    header_end = _BLANK_LINE.search(message)
    if not header_end:
        return None
    position, chunks = header_end.end(), []
    if not _CHUNKED.search(message, 0, position):
        return message[position:]
    while size_line := _CHUNK_SIZE.match(message, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        line_end = _LINE_END.match(message, min(size_line.end() + size, len(message)))
        if not line_end:
            break
        chunks.append(message[size_line.end() : line_end.start()])
        position = line_end.end()
    return None


def _gzip_member(headers: Headers, block: bytes) -> bytes:
    all_headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in all_headers.items())
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        compresslevel=3,
        mtime=0,
    )


def compressed_segments(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record as one gzip member, or as a first segment plus continuation records if its block is too large."""
    if len(block) <= segment_bytes:
        yield _gzip_member(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield _gzip_member(headers | {"WARC-Segment-Number": "1"}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_number),
        }
        if start + segment_bytes >= len(block):
            continuation_headers["WARC-Segment-Total-Length"] = str(len(block))
        yield _gzip_member(continuation_headers, block[start : start + segment_bytes])


def _read_headers(stream: io.BufferedIOBase) -> Headers:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def iter_records(content: bytes) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped WARC file. Header names are lowercased.

    If the rest of the file is unreadable, yield a final record whose block is None.
    """
    stream, headers = io.BytesIO(content), {}
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise ValueError("not a record")
                headers = _read_headers(stream)
                length = int(headers["content-length"])
                if (
                    not 0 <= length < 2**31
                    or len(block := stream.read(length)) < length
                ):
                    raise EOFError("cut off")
                yield headers, block
                headers = {}
    except (EOFError, KeyError, OSError, ValueError, zlib.error):
        yield headers, None
