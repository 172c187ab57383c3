"""Serialization and parsing of WARC records and their Zstandard frames.

An archive may start with a skippable frame containing a dictionary, either raw or compressed. Each
record is then stored in its own frame, which allows random access by offset. Other skippable frames
may appear between records.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of skippable frames, one of which identifies the dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 2**10

# Headers that the WARC standard requires for all records, and for specific record types.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A WARC record's headers, keyed by lower-case name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items()]
    header_text = "\r\n".join(
        [_SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(frame: bytes) -> Record:
    """Parse the single record in a decompressed frame, validating its headers and length."""
    header_bytes, separator, body = frame.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _SUPPORTED_VERSIONS or not separator:
        raise ArchiveError("The frame doesn't begin with a WARC header")

    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ArchiveError(f"Malformed header {line[:80]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    required = _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    )
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"Missing header {', '.join(missing)}")

    block = body.removesuffix(_BLANK_LINE)
    declared_length = headers["content-length"]
    if len(block) == len(body):
        raise ArchiveError("The record doesn't end with a blank line")
    if declared_length.lstrip("0") != str(len(block)).lstrip("0"):
        raise ArchiveError(
            f"Content-Length is {declared_length[:80]}, but the block has {len(block)} bytes"
        )
    return Record(headers, block)


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed))
        + compressed
    )


class FrameReader:
    """Iterates over an archive's decompressed frames, holding at most one in memory.

    ``offset`` is the start position of the most recent frame, even if that frame is corrupt.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = b""
        self._taken = 0
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while lookahead := self._next():
                self._put_back(lookahead)
                self.offset = self._taken
                header = self._exactly(struct.calcsize(_SKIPPABLE_HEADER_FORMAT))
                magic, size = struct.unpack(_SKIPPABLE_HEADER_FORMAT, header)
                if magic == _DICTIONARY_MAGIC and self.offset == 0:
                    decompressor = zstandard.ZstdDecompressor(self._dictionary(size))
                elif magic in _SKIPPABLE_MAGIC_RANGE:
                    self._exactly(size)
                else:
                    self._put_back(header)
                    yield self._frame(decompressor)
        except zstandard.ZstdError as error:
            raise ArchiveError(str(error)) from error

    def _dictionary(self, size: int) -> zstandard.ZstdCompressionDict:
        data = self._exactly(size)
        if data.startswith(zstandard.FRAME_HEADER):
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        return zstandard.ZstdCompressionDict(data)

    def _frame(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder, parts = decompressor.decompressobj(), []
        while not decoder.eof:
            parts.append(decoder.decompress(self._more()))
        self._put_back(decoder.unused_data)
        return b"".join(parts)

    def _exactly(self, size: int) -> bytes:
        data = bytearray()
        while len(data) < size:
            data += self._more()
        self._put_back(bytes(data[size:]))
        return bytes(data[:size])

    def _more(self) -> bytes:
        if data := self._next():
            return data
        raise ArchiveError("The archive ends inside a frame")

    def _next(self) -> bytes:
        data, self._unread = self._unread or self._stream.read(_READ_BYTES), b""
        self._taken += len(data)
        return data

    def _put_back(self, data: bytes) -> None:
        self._unread = data + self._unread
        self._taken -= len(data)
