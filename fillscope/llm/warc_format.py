"""Parse WARC records (ISO 28500) from a byte stream, one chunk at a time."""

import hashlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 * 1024 * 1024


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative length and SHA-1 including this chunk."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    head: bytes | None
    data: bytes | None
    fields: dict[str, str]
    bytes_so_far: int
    digest_so_far: str


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield every record as one or more chunks. Raise ``ValueError`` on a corrupt archive.

    The first chunk's ``head`` holds all bytes before the payload: the WARC header and, if the
    record contains an HTTP message, the HTTP header. Field names are lowercased.
    """
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        header = _read_header(stream, _MAX_HEADER_BYTES)
        fields = _parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length")
        remaining_bytes = int(fields["content-length"])
        head = version + header
        if fields.get("content-type", "").lower().startswith("application/http"):
            http_header = _read_header(stream, min(remaining_bytes, _MAX_HEADER_BYTES))
            remaining_bytes = remaining_bytes - len(http_header)
            head = head + http_header
        yield from _read_payload(stream, fields, head, remaining_bytes, chunk_bytes)


def _read_payload(
    stream: BinaryIO, fields: dict[str, str], head: bytes, length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = fields.get("warc-record-id")
    digest = hashlib.sha1()
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, length - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise ValueError(f"The archive ends inside record {record_id}")
        digest.update(data)
        bytes_read += read_size
        yield Chunk(
            record_id,
            chunk_no,
            bytes_read == length,
            head,
            data,
            fields,
            bytes_read,
            digest.hexdigest(),
        )
        if bytes_read == length:
            return
        head = None


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}
