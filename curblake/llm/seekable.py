"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

Any zstd decoder can read these files sequentially. The seek table stores each frame's sizes and
checksum, so a reader can decompress only the frames it needs.
"""

import os
from bisect import bisect_right
from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, flag and struct layouts defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class SeekableWriter:
    """Writes records into frames of up to ``frame_bytes``. Only oversized records span frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> None:
        if len(self._pending) + len(record) > self._frame_bytes:
            self._flush()
        self._pending += record

    def finish(self, metadata: bytes) -> None:
        """Flush pending records, write ``metadata`` in a skippable frame, then the seek table."""
        self._flush()
        self._write(
            _pack_skippable_frame(_METADATA_MAGIC, self._compress(metadata)), b""
        )
        footer = pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _flush(self) -> None:
        for start in range(0, len(self._pending), self._frame_bytes):
            content = bytes(self._pending[start : start + self._frame_bytes])
            self._write(self._compress(content), content)
        self._pending.clear()

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(pack(_ENTRY, len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads byte ranges of a file's decompressed content, validating each frame it reads."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = zip(
            *iter_unpack(_ENTRY, self._seek_table())
        )
        self._stored_at = [0, *accumulate(compressed_sizes)]
        self._plain_at = [0, *accumulate(decompressed_sizes)]
        self._open_frame = (-1, b"")

    def note(self) -> bytes:
        """Return the metadata written after the records."""
        start, end = self._stored_at[-2:]
        return self._decompress(start + calcsize(_SKIPPABLE_HEADER), end)

    def read(self, start: int, end: int) -> bytes:
        """Return the decompressed bytes in the range ``[start, end)``."""
        if end > self._plain_at[-1]:
            raise CorruptFileError("The frames end before the requested range does.")
        parts = []
        while start < end:
            index = bisect_right(self._plain_at, start) - 1
            frame_offset = self._plain_at[index]
            parts.append(self._frame(index)[start - frame_offset : end - frame_offset])
            start = self._plain_at[index + 1]
        return b"".join(parts)

    def _seek_table(self) -> bytes:
        file_size = self._stream.seek(0, os.SEEK_END)
        footer_offset = file_size - calcsize(_FOOTER)
        if footer_offset > 0:
            n_frames, flags, magic = unpack(
                _FOOTER, self._stored(footer_offset, file_size)
            )
            table_offset = footer_offset - n_frames * calcsize(_ENTRY)
            if (magic, flags) == (
                _FOOTER_MAGIC,
                _CHECKSUM_FLAG,
            ) and 0 < table_offset < footer_offset:
                return self._stored(table_offset, footer_offset)
        raise CorruptFileError("The file does not end in a seek table with checksums.")

    def _frame(self, index: int) -> bytes:
        if self._open_frame[0] != index:
            content = self._decompress(
                self._stored_at[index], self._stored_at[index + 1]
            )
            expected_size = self._plain_at[index + 1] - self._plain_at[index]
            if (len(content), _checksum(content)) != (
                expected_size,
                self._checksums[index],
            ):
                raise CorruptFileError(f"Frame {index} does not match its checksum.")
            self._open_frame = (index, content)
        return self._open_frame[1]

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._stored(start, end))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame at byte {start} is damaged: {error}"
            ) from error

    def _stored(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
