"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file as a single stream. A seekable reader can decompress individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Constants and struct layouts defined by the format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TABLE_HEADER = "<II"
TABLE_ENTRY = "<III"
TABLE_FOOTER = "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            TABLE_FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._sink.write(struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(
            struct.pack(
                TABLE_ENTRY, len(compressed), len(self._frame), _checksum(self._frame)
            )
        )
        self._frame = bytearray()


class SeekableReader:
    """Reads individual frames from a file written by :class:`SeekableWriter`. Raises ``ValueError`` on corrupt data."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_size = struct.calcsize(TABLE_FOOTER)
        entry_size = struct.calcsize(TABLE_ENTRY)
        source.seek(-footer_size, 2)
        num_frames, descriptor, magic = struct.unpack(
            TABLE_FOOTER, source.read(footer_size)
        )
        if (descriptor, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        source.seek(-footer_size - num_frames * entry_size, 2)
        self._entries = list(
            struct.iter_unpack(TABLE_ENTRY, source.read(num_frames * entry_size))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``."""
        compressed_size, size, checksum = self._entries[index]
        self._source.seek(self._starts[index])
        try:
            content = zstandard.decompress(self._source.read(compressed_size), size)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
