"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to a
frame with two small reads at the end of the file and one range read.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # skippable magic, payload size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_FOOTER_FORMAT = "<IBI"  # frame count, flags, seekable magic


class BundleWriter:
    """Groups records into frames of at least ``frame_bytes``; no record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self._frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame.clear()


class BundleReader:
    """Reads individual frames from a file written by ``BundleWriter``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = source.size() - footer_bytes
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, source.read_at(footer_bytes, footer_offset)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the bundle does not end in a seek table")
        table_bytes = num_frames * struct.calcsize(_ENTRY_FORMAT)
        seek_table = source.read_at(table_bytes, footer_offset - table_bytes)
        compressed_sizes = (
            size for size, _ in struct.iter_unpack(_ENTRY_FORMAT, seek_table)
        )
        self._starts = list(accumulate(compressed_sizes, initial=0))
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, frame_index: int) -> bytes:
        start, stop = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._source.read_at(stop - start, start))
