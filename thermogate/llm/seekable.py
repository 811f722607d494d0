"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard reader can also read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable frame containing the seek table and for the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. A record is never split across frames."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self._pending = bytearray()
        self.compressed_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        position = len(self._frames), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> bytes:
        """Flush pending records and return the complete file contents, including the seek table."""
        if self._pending:
            self._close_frame()
        seek_table = b"".join(
            [
                *self._entries,
                struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC),
            ]
        )
        return b"".join(
            [
                *self._frames,
                struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._frames.append(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending = bytearray()
        self.compressed_bytes += len(frame)


class BundleReader:
    """Reads individual frames using the file's seek table. A corrupt table or frame raises an error."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        if size < _HEADER_BYTES + _FOOTER_BYTES:
            raise ValueError("the bundle has no seek table")
        self.n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(size - _FOOTER_BYTES, _FOOTER_BYTES)
        )
        table_start = size - _FOOTER_BYTES - self.n_frames * _ENTRY_BYTES
        if magic != _SEEKABLE_MAGIC or flags or table_start < _HEADER_BYTES:
            raise ValueError("the bundle has no seek table")
        entries = struct.iter_unpack(
            _ENTRY, self._read(table_start, self.n_frames * _ENTRY_BYTES)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        if self._starts[-1] + _HEADER_BYTES != table_start:
            raise ValueError("the seek table does not fit the bundle")

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)
