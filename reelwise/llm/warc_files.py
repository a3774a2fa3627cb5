"""Task-side I/O for individual WARC files (ISO 28500), either uncompressed or with one gzip member per record."""

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = b"WARC/1.0\r\n", b"WARC/1.1\r\n"
_GZIP_WINDOW = 31
_INFLATE_BYTES = 1 << 13
_PIECE_BYTES = 1 << 16
# Prefetch past the end of a range, so a record that spans the boundary rarely needs a second request.
_READ_AHEAD = 1 << 18


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int


def write_file(path: str, records: Iterable[bytes], gzip_level: int) -> int:
    """Write records, gzip-compressed if the path ends in ``.gz``, and return the file size in bytes.

    Writes to a temporary file and renames it on completion, so failed or retried attempts leave no partial archive.
    """
    fs, final_path = _resolve_filesystem(path)
    folder, _, name = final_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in records:
            file.write(
                zlib.compress(record, gzip_level, _GZIP_WINDOW)
                if path.endswith(".gz")
                else record
            )
        length = file.tell()
    fs.move(temp_path, final_path)
    return length


@contextmanager
def open_range(path: str, start: int, end: int) -> Iterator["ByteRange"]:
    """Open a file to read the records that start in the byte range ``[start, end)``."""
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_file(fs_path), end - start + _READ_AHEAD
    ) as file:
        yield ByteRange(
            file, path.endswith(".gz"), start, end, file.seek(0, io.SEEK_END)
        )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, possibly ``s3a`` or ``s3n``) to an Arrow filesystem and path."""
    scheme, rest = re.fullmatch(
        r"(?:([a-z][a-z0-9+.-]*):)?(.*)", path, re.DOTALL
    ).groups()
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme or 'file')}:{quote(rest, safe='/:@')}"
    )


@dataclass(frozen=True)
class ByteRange:
    """A byte range of an open archive. ``length`` is the size of the whole file."""

    file: io.BufferedReader
    compressed: bool
    start: int
    end: int
    length: int

    def magic_offsets(self) -> list[int]:
        """Return the candidate record offsets in the range by scanning for magic bytes."""
        magic = _GZIP_MAGIC if self.compressed else _PLAIN_MAGIC
        self.file.seek(self.start)
        data = self.file.read(self.end - self.start + len(magic) - 1)
        return [
            self.start + match.start() for match in re.finditer(re.escape(magic), data)
        ]

    def record_at(self, offset: int, with_block: bool) -> Record | None:
        """Parse the record at ``offset``, or return None if it is malformed. The record may extend past the range.

        If ``with_block`` is false, only the header is retained in memory.
        """
        self.file.seek(offset)
        try:
            return (
                self._member_record(with_block)
                if self.compressed
                else self._plain_record(with_block)
            )
        except (_MalformedRecordError, zlib.error):
            return None

    def _plain_record(self, with_block: bool) -> Record:
        fields, content_length = _read_header(self.file)
        if (block_end := self.file.tell() + content_length) > self.length:
            raise _MalformedRecordError
        block = self.file.read(content_length) if with_block else None
        self.file.seek(block_end)
        if self.file.read(len(RECORD_END)) != RECORD_END:
            raise _MalformedRecordError
        return Record(fields, block, self.file.tell())

    def _member_record(self, with_block: bool) -> Record:
        member = _GzipMember(self.file)
        reader = io.BufferedReader(member, _PIECE_BYTES)
        chunks = []
        fields, remaining = _read_header(reader)
        while chunk := reader.read(min(remaining, _PIECE_BYTES)):
            remaining -= len(chunk)
            if with_block:
                chunks.append(chunk)
        # Read one extra byte to verify that the gzip member has no trailing data after the record.
        if reader.read(len(RECORD_END) + 1) != RECORD_END:
            raise _MalformedRecordError
        return Record(fields, b"".join(chunks) if with_block else None, member.end)


class _MalformedRecordError(Exception):
    """Raised when the input is not a well-formed WARC record."""


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(_GZIP_WINDOW)

    @property
    def end(self) -> int:
        """The file offset just past the member. Only valid once the member has been fully read."""
        return self.file.tell() - len(self.inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self.inflater.eof:
            if not (
                compressed := self.inflater.unconsumed_tail
                or self.file.read(_INFLATE_BYTES)
            ):
                raise _MalformedRecordError
            content = self.inflater.decompress(compressed, len(buffer))
        buffer[: len(content)] = content
        return len(content)


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields and the length of the content block."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _MalformedRecordError
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
            continue
        raw_name, colon, value = line.partition(":")
        if not colon:
            raise _MalformedRecordError
        name = raw_name.lower()
        value = value.strip(" \t\r\n")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise _MalformedRecordError
    return fields, int(fields["content-length"])
