"""Helpers for the WARC record format (ISO 28500) and for retry-safe archive writes."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

CHUNK_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"


class BrokenArchiveError(ValueError):
    """Raised when an archive is truncated or contains an invalid WARC record."""


def format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header block, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a header block into a dict keyed by lowercase field name."""
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header block, or return empty bytes at the end of the stream."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise BrokenArchiveError(f"a record starts with {line[:20]!r}")
    header = bytearray(line)
    while line.strip():
        header += (line := stream.readline(CHUNK_BYTES))
        if not line or len(header) > CHUNK_BYTES:
            raise BrokenArchiveError("a record's header does not end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block described by the header fields, in chunks to bound memory use."""
    if not fields.get("content-length", "").isdecimal():
        raise BrokenArchiveError("a record has no length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
            raise BrokenArchiveError("a record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failures leave no partial output."""
    file_system, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path, None, CHUNK_BYTES) as output:
            yield output
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)
