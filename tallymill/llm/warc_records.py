"""Streaming reader and writer for WARC records (ISO 28500)."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP_WBITS = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"

_COPY_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, skipping the first line."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] = f"{fields[name]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header and its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record cannot start with {line[:20]!r}")
    lines, size = [line], len(line)
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES)
        size += len(line)
        if not line or size > _MAX_HEADER_BYTES:
            raise ValueError("a record's header does not end")
        lines.append(line)
    return b"".join(lines)


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _COPY_BYTES))
        if not chunk:
            raise ValueError("a record's content is cut short")
        remaining -= len(chunk)
        yield chunk


def copy_as_members(
    source: BinaryIO, sink: BinaryIO, level: int
) -> Iterator[tuple[int, dict]]:
    """Copy each record from an uncompressed stream to ``sink`` as a separate gzip member.

    Yields each record's compressed size and header fields.
    """
    while header := read_header(source):
        fields = parse_fields(header)
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        size = sink.write(compressor.compress(header))
        for chunk in read_block(source, fields):
            size += sink.write(compressor.compress(chunk))
        yield size + sink.write(
            compressor.compress(BLANK_LINE) + compressor.flush()
        ), fields


def split_http(fields: dict[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """Split a content block into HTTP header fields (empty if not HTTP) and the raw payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    header, _, payload = block.partition(BLANK_LINE)
    return parse_fields(header), payload
