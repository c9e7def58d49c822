"""Encode and parse WARC 1.1 records (ISO 28500): headers, HTTP blocks, and one gzip member per record."""

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from fieldfuse.runtime import MIB

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END
GZIP_FORMAT = 16 + zlib.MAX_WBITS
COPY_BUFFER_BYTES = MIB
MAX_HEAD_BYTES = 64 * MIB


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a complete WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + RECORD_END + block + RECORD_END


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def read_fields(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Read `Name: value` lines up to a blank line. Returns the fields keyed by lowercase name, and the raw bytes.

    Raises ValueError if the headers exceed `MAX_HEAD_BYTES`, so a corrupt file cannot exhaust memory.
    """
    fields = {}
    lines = []
    name = ""
    remaining_bytes = MAX_HEAD_BYTES
    while True:
        lines.append(stream.readline(remaining_bytes + 1))
        remaining_bytes -= len(lines[-1])
        if remaining_bytes < 0:
            raise ValueError(
                f"a record's headers don't end within {MAX_HEAD_BYTES} bytes"
            )
        line = lines[-1].rstrip(LINE_END).decode(errors="replace")
        if not line:
            return fields, b"".join(lines)
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")


def rewrite_as_members(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], int, int]]:
    """Copy each record of a decompressed stream into a separate gzip member, yielding its headers, offset and length.

    Blocks are streamed in chunks, so a record may be larger than memory. Raises ValueError for a malformed or
    truncated record.
    """
    offset = 0
    while version_line := source.readline(COPY_BUFFER_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        headers, raw_headers = read_fields(source)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
        length = target.write(compressor.compress(version_line + raw_headers))
        remaining_bytes = int(headers["content-length"])
        while remaining_bytes:
            chunk = source.read(min(remaining_bytes, COPY_BUFFER_BYTES))
            if not chunk:
                raise ValueError("the last record is cut off")
            remaining_bytes -= len(chunk)
            length += target.write(compressor.compress(chunk))
        length += target.write(compressor.compress(RECORD_END) + compressor.flush())
        yield headers, offset, length
        offset += length


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the conventional WARC form, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(digest_header: str | None) -> str | None:
    """Convert a base32 or hex SHA-1 digest header to lowercase hex, or return None for any other value."""
    algorithm, _, value = (digest_header or "").partition(":")
    if algorithm.lower() != "sha1" or not re.fullmatch(
        r"[A-Za-z2-7]{32}|[0-9A-Fa-f]{40}", value
    ):
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )
