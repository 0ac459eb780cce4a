"""Serialize and parse WARC 1.1 records (ISO 28500), either uncompressed or as one gzip member per record.

Members written by this module store their size in the gzip extra field ``sl``, as the standard recommends. This lets a
reader decompress only the header and seek past the rest.
"""

import gzip
import io
import struct
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Header = dict[str, str]
Record = tuple[Header, Callable[[], bytes]]

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Deflate, FEXTRA flag, no mtime, unknown OS. The 12-byte extra field holds an "sl" subfield with 8 bytes of data.
_MEMBER_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + 8
_HEADER_CHUNK_BYTES = 512
_MAX_LINE_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 16


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def serialize_record(header: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one record. Line breaks in header values are percent-encoded to prevent header injection."""
    fields = (
        f"{name}: {value}"
        for name, value in {**header, "Content-Length": len(block)}.items()
    )
    lines = (field.replace("\r", "%0D").replace("\n", "%0A") for field in fields)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_HEADER_PREFIX
        + struct.pack("<II", _MEMBER_HEADER_BYTES + len(body), len(record))
        + body
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield each record's header, keyed by lowercase field name, and a function that lazily reads its block.

    The function is valid only until the iterator advances. Unread blocks are skipped by seeking, except in gzip members
    without a stored size, where they must still be decompressed.
    """
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        file.seek(offset)
        member_header = file.read(_MEMBER_HEADER_BYTES)
        if (member_size := _parse_member_size(member_header)) is None:
            file.seek(offset)
            yield from _stream_records(
                gzip.GzipFile(fileobj=file)
                if member_header.startswith(_GZIP_MAGIC)
                else file
            )
            return
        offset += member_size
        if offset > file_size or member_size <= _MEMBER_HEADER_BYTES:
            raise WarcError("a gzip member is cut off")
        yield _read_member_record(file, member_header, offset)


def find_split_offsets(file: BinaryIO, min_split_bytes: int) -> list[int]:
    """Return split offsets that fall on record boundaries and are at least ``min_split_bytes`` apart.

    Offsets are found by seeking from header to header, so payload content is never mistaken for a boundary. In a
    compressed file each offset also starts a gzip member, so a single-member file cannot be split.
    """
    split_offsets = [0]
    for offset in _iter_record_offsets(file):
        if offset - split_offsets[-1] >= min_split_bytes:
            split_offsets.append(offset)
    return split_offsets[1:]


def open_split(file: BinaryIO, start: int, stop: int) -> BinaryIO:
    """Open the byte range between two split offsets or file boundaries as a standalone file object."""
    return io.BufferedReader(_FileSlice(file, start, stop), _BUFFER_BYTES)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the status line) and its raw body."""
    stream = io.BytesIO(block)
    while stream.readline().strip():
        pass
    return block[: stream.tell()].rstrip(b"\r\n"), block[stream.tell() :]


class _FileSlice(io.RawIOBase):
    """A view of a byte range in a file, with positions relative to the start of the range."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        self._file = file
        self._start = start
        self._size = stop - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        self._file.seek(self._start + self._position)
        data = self._file.read(min(len(buffer), self._size - self._position))
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _GzipMemberStream(io.RawIOBase):
    """A forward-only stream that decompresses concatenated gzip members.

    ``starts`` holds the (decompressed offset, compressed offset) of each member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = None
        self._pending = b""
        self._position = 0
        self.starts: deque[tuple[int, int]] = deque()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        while self._position < target and self.read(
            min(target - self._position, _BUFFER_BYTES)
        ):
            pass
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (
            compressed := self._pending or self._file.read(_BUFFER_BYTES)
        ):
            if self._inflater is None or self._inflater.eof:
                self._pending = compressed = compressed.lstrip(b"\x00")
                if not compressed:
                    continue
                self.starts.append(
                    (self._position, self._file.tell() - len(compressed))
                )
                self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
            data = self._inflater.decompress(compressed, len(buffer))
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _parse_member_size(header: bytes) -> int | None:
    if len(header) < _MEMBER_HEADER_BYTES or (header[:4], header[10:16]) != (
        _MEMBER_HEADER_PREFIX[:4],
        _MEMBER_HEADER_PREFIX[10:],
    ):
        return None
    return struct.unpack("<II", header[len(_MEMBER_HEADER_PREFIX) :])[0]


def _iter_record_offsets(file: BinaryIO) -> Iterator[int]:
    """Yield every offset at which reading can start. Only gzip members without a stored size are decompressed."""
    file_size = file.seek(0, io.SEEK_END)
    start = file.seek(0)
    while member_size := _parse_member_size(
        member_header := file.read(_MEMBER_HEADER_BYTES)
    ):
        yield start
        start = file.seek(min(start + member_size, file_size))
    remainder = open_split(file, start, file_size)
    position = 0
    gzip_stream = (
        _GzipMemberStream(remainder) if member_header.startswith(_GZIP_MAGIC) else None
    )
    stream = io.BufferedReader(gzip_stream) if gzip_stream else remainder
    for header, _ in _stream_records(stream):
        if not gzip_stream:
            yield start + position
        while (
            gzip_stream and gzip_stream.starts and gzip_stream.starts[0][0] <= position
        ):
            decompressed_offset, compressed_offset = gzip_stream.starts.popleft()
            if decompressed_offset == position:
                yield start + compressed_offset
        position = stream.tell() + int(header["content-length"]) + len(_DOUBLE_CRLF)


def _read_member_record(file: BinaryIO, member_header: bytes, end: int) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    record_prefix = decompressor.decompress(member_header)
    while _DOUBLE_CRLF not in record_prefix and (
        chunk := file.read(min(_HEADER_CHUNK_BYTES, end - file.tell()))
    ):
        record_prefix += decompressor.decompress(chunk)
    stream = io.BytesIO(record_prefix)
    header = _read_header(stream, stream.readline())

    def read_block() -> bytes:
        remainder = stream.read() + decompressor.decompress(
            file.read(end - file.tell())
        )
        return _read_block(io.BytesIO(remainder), header)

    return header, read_block


def _stream_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            header = _read_header(stream, line)
            end = stream.tell() + int(header["content-length"])
            yield header, lambda: _read_block(stream, header)
            stream.seek(end)
            if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
                raise WarcError("a record does not end where its length says")


def _read_header(stream: BinaryIO, version_line: bytes) -> Header:
    """Parse a record header, joining folded lines with a space and the values of repeated fields with a comma."""
    if not version_line.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {version_line[:20]!r}")
    header, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            header[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            header[name] = f"{header[name]}, {value}" if name in header else value
    if not header.get("content-length", "").isdecimal():
        raise WarcError("a record has no length")
    return header


def _read_block(stream: BinaryIO, header: Header) -> bytes:
    length = int(header["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise WarcError("a record is cut off")
    return block
