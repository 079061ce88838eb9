"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the file normally.
"""

import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def compress_frame(content: bytes) -> bytes:
    """Compress `content` into one independent frame with a checksum."""
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def seek_table(frames: Sequence[bytes]) -> bytes:
    """Build the trailing seek table of each frame's compressed and decompressed size."""
    entries = b"".join(
        struct.pack(_ENTRY, len(frame), zstandard.frame_content_size(frame))
        for frame in frames
    )
    table = entries + struct.pack(_FOOTER, len(frames), 0, _SEEKABLE_MAGIC)
    return struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table


class SeekableFile:
    """A random-access reader that loads only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(-_FOOTER_BYTES, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a plain Zstandard seek table.")
        file.seek(-_FOOTER_BYTES - n_frames * _ENTRY_BYTES, 2)
        entries = struct.iter_unpack(_ENTRY, file.read(n_frames * _ENTRY_BYTES))
        self.offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at `index`."""
        start, end = self.offsets[index : index + 2]
        self.file.seek(start)
        return zstandard.ZstdDecompressor().decompress(self.file.read(end - start))
