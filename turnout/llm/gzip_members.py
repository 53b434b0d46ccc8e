"""Multi-member gzip reader that supports resuming after a corrupt member."""

import io
import re
import zlib
from collections.abc import Iterator

# A member starts with two magic bytes and the ID of DEFLATE, the only compression method in use.
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
PADDING_PATTERN = re.compile(rb"\0*")
# A chunk of this size decompresses to at most about 16 MB.
CHUNK_BYTES = 16 << 10


class GzipMemberReader(io.RawIOBase):
    """Decompresses the members of `content` from offset `start`. Corrupt data raises `zlib.error`."""

    def __init__(self, content: bytes, start: int):
        self._content, self._member = content, start
        self._chunks = filter(None, self._inflate())
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._pending or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._pending = pending[:size], pending[size:]
        return size

    def next_start(self) -> int:
        """Return the offset of the next candidate member after the current one, or -1 if none."""
        return self._content.find(GZIP_MAGIC, self._member + 1)

    def _inflate(self) -> Iterator[bytes]:
        while self._member < len(self._content):
            decompressor = zlib.decompressobj(GZIP_WBITS)
            offset = self._member
            while not decompressor.eof:
                chunk = self._content[offset : offset + CHUNK_BYTES]
                if not chunk:
                    raise zlib.error("The file ends within a member.")
                yield decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
            self._member = PADDING_PATTERN.match(self._content, offset).end()
