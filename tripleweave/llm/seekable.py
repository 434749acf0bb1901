"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any zstd tool can decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants and record layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when the seek table is missing or corrupt, or a frame fails decompression or validation."""


class FrameWriter:
    """Appends frames to a stream; the file is complete after :meth:`finish`."""

    def __init__(self, stream: BinaryIO, level: int = 1):
        self._stream, self._table = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def __len__(self) -> int:
        return len(self._table) // _ENTRY.size

    def append(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        body = self._table + _FOOTER.pack(len(self), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._stream.write(_HEADER.pack(SKIPPABLE_MAGIC, len(body)) + body)


class FrameReader:
    """Loads a file's seek table, then reads individual frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        if file_size < _HEADER.size + _FOOTER.size:
            raise CorruptFileError("the file is too short for a seek table")
        frame_count, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, _FOOTER.size)
        )
        table_start = file_size - _FOOTER.size - frame_count * _ENTRY.size
        if (flags, magic) != (
            CHECKSUM_FLAG,
            SEEKABLE_MAGIC,
        ) or table_start < _HEADER.size:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )

        self._entries = np.frombuffer(
            self._read(table_start, frame_count * _ENTRY.size), "<u4"
        ).reshape(frame_count, 3)
        sizes = self._entries[:, :2].astype(np.int64)
        self._starts = sizes.cumsum(axis=0) - sizes
        if sizes[:, 0].sum() != table_start - _HEADER.size:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )

    def __len__(self) -> int:
        return len(self._entries)

    def content_start(self, frame_index: int) -> int:
        """Return the frame's byte offset in the decompressed data."""
        return int(self._starts[frame_index, 1])

    def read(self, frame_index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[
            frame_index
        ].tolist()
        try:
            content = self._decompressor.decompress(
                self._read(int(self._starts[frame_index, 0]), compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
