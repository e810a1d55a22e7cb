"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table adds random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers for the seek table frame and its footer, and the footer flag indicating that entries have checksums.
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# Seek table layout: header (magic, size), entries (compressed size, decompressed size, checksum) and
# footer (frame count, flags, magic).
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptArchiveError(ValueError):
    """Raised when stored data fails an integrity check."""


class SeekableWriter:
    def __init__(self, level: int):
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self._data = bytearray()

    @property
    def frames(self) -> int:
        return len(self._entries)

    @property
    def size(self) -> int:
        return len(self._data)

    def add_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        self._data += frame

    def finish(self) -> bytearray:
        """Append the seek table and return the complete file contents."""
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, self.frames, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._data += struct.pack(_HEADER, TABLE_MAGIC, len(table)) + table
        return self._data


class SeekableReader:
    """Random-access reader that loads the seek table eagerly and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER)
        self.frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptArchiveError(
                "the file does not end in a seek table with checksums"
            )
        table_size = self.frames * struct.calcsize(_ENTRY)
        self._entries = list(
            struct.iter_unpack(
                _ENTRY, self._read(footer_offset - table_size, table_size)
            )
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]
        if self._starts[-1] + struct.calcsize(_HEADER) + table_size != footer_offset:
            raise CorruptArchiveError(
                "the seek table does not add up to the size of the file"
            )

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"frame {index} cannot be decompressed: {error}"
            ) from None
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptArchiveError(f"frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptArchiveError("the file is shorter than its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
