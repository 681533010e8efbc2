"""Streaming decompression of multi-member data of any size, raising errors on corrupt input."""

import io
import zlib
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
# zlib wbits values: auto-detect a gzip or zlib header, or read raw deflate with no header.
WRAPPED = zlib.MAX_WBITS | 32
RAW = -zlib.MAX_WBITS
_BLOCK_BYTES = 1 << 16


class DecompressingReader(io.RawIOBase):
    """Decompresses all members of a compressed stream, one block at a time.

    A corrupt or truncated member raises `zlib.error`. Reading again after the error resumes at
    the next gzip member.
    """

    def __init__(self, source: BinaryIO, header: int = WRAPPED):
        self._source, self._header = source, header
        self._member, self._unread = None, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self._member or self._has_more():
            is_new_member = not self._member
            compressed = self._unread or self._source.read(_BLOCK_BYTES)
            decompressor, self._member = (
                self._member or zlib.decompressobj(self._header),
                None,
            )
            try:
                decompressed = decompressor.decompress(compressed, len(buffer))
                if not (compressed or decompressed or decompressor.eof):
                    raise zlib.error("the data ends within a member")
            except zlib.error:
                self._skip_to_member(compressed[is_new_member:])
                raise
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0

    def _has_more(self) -> bool:
        """Return whether input remains, skipping the padding some writers add after a member."""
        self._unread = self._unread.lstrip(b"\0\r\n")
        while not self._unread and (block := self._source.read(_BLOCK_BYTES)):
            self._unread = block if self._header == RAW else block.lstrip(b"\0\r\n")
        return bool(self._unread)

    def _skip_to_member(self, remaining: bytes) -> None:
        while GZIP_MAGIC not in remaining and (
            block := self._source.read(_BLOCK_BYTES)
        ):
            remaining = remaining[1 - len(GZIP_MAGIC) :] + block
        self._unread = b"".join(remaining.partition(GZIP_MAGIC)[1:])
