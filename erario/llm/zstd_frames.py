"""The ``.warc.zst`` container format: a dictionary in a leading skippable frame, followed by Zstandard frames."""

import struct
from collections.abc import Callable, Iterator, Sequence
from io import SEEK_END
from math import inf
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878, and the skippable frame that the WARC convention reserves for the dictionary.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_SUFFIX = b"\x2a\x4d\x18"
_DICTIONARY_FRAME_MAGIC = b"\x5d" + _SKIPPABLE_MAGIC_SUFFIX
_RUN_LENGTH_BLOCK, _RESERVED_BLOCK = 1, 3

# Bytes to decompress from a frame before checking its declared size.
_MAX_TRUSTED_BYTES = 4 << 20
_MIN_SAMPLES = 16
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 20
_MIN_DICTIONARY = 256


class Frame(NamedTuple):
    """A frame's byte range in its file, with either its ``content`` or the ``error`` that prevented reading it."""

    offset: int
    size: int
    content: bytes | None
    error: str | None


class _FrameBoundaryError(Exception):
    """Raised when the end of the current frame cannot be found, making the rest of the stream unreadable."""


class FrameReader:
    """Decodes frames from a seekable stream, holding at most one in memory at a time.

    Frame boundaries come from block headers, so corrupt content or a checksum mismatch affects only
    that frame. Any other corruption stops the read with a final frame that reports the error.
    ``size_fn`` returns the expected content size given its leading bytes. Large frames that exceed it
    are rejected as ``bad_length`` to guard against decompression bombs.
    """

    def __init__(
        self, stream: BinaryIO, size_fn: Callable[[bytes], float] = lambda _: inf
    ):
        self._stream, self._stated_size = stream, size_fn
        self._size = self._position = stream.seek(0, SEEK_END)
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[Frame]:
        return self.frames()

    def frames(self, offset: int = 0, size: float = inf) -> Iterator[Frame]:
        """Iterate over the decoded frames that start within ``size`` bytes of the frame at ``offset``."""
        # Scanning the first frame loads the dictionary, if present.
        if offset and any(
            first_frame.error == "bad_dictionary" for first_frame in self._walk(0, 1)
        ):
            return iter([Frame(offset, 0, None, "bad_dictionary")])
        return (
            frame if frame.error else self._decoded(frame)
            for frame in self._walk(offset, offset + size)
        )

    def stretches(self, split_bytes: int) -> Iterator[tuple[int, int]]:
        """Split the whole stream into frame-aligned (offset, size) ranges of about ``split_bytes``, without decoding records."""
        start = 0
        for frame in self._walk(0, inf):
            if frame.offset - start >= split_bytes:
                yield start, frame.offset - start
                start = frame.offset
        yield start, self._size - start

    def _walk(self, start: int, end: float) -> Iterator[Frame]:
        """Yield the compressed frames that begin in ``[start, end)``."""
        self._position = self._stream.seek(start)
        while (offset := self._position) < min(end, self._size):
            try:
                magic = self._read(4)
                if magic == _FRAME_MAGIC:
                    compressed = self._rest_of_frame()
                    yield Frame(offset, len(compressed), compressed, None)
                elif magic[1:] == _SKIPPABLE_MAGIC_SUFFIX and magic[0] >> 4 == 5:
                    size = int.from_bytes(self._read(4), "little")
                    if magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                        self._load_dictionary(self._read(size))
                    else:
                        self._stream.seek(self._advance(size))
                else:
                    raise _FrameBoundaryError("not_zstandard")
            except _FrameBoundaryError as error:
                yield Frame(offset, self._position - offset, None, str(error))
                return

    def _advance(self, size: int) -> int:
        """Advance the position by ``size`` bytes. Bounds are checked before reading so a corrupt length allocates no memory."""
        self._position += size
        if self._position > self._size:
            self._position = self._size
            raise _FrameBoundaryError("truncated")
        return self._position

    def _read(self, size: int) -> bytes:
        self._advance(size)
        return self._stream.read(size)

    def _rest_of_frame(self) -> bytes:
        prefix = _FRAME_MAGIC + self._read(1)
        parts = [prefix, self._read(zstandard.frame_header_size(prefix) - len(prefix))]
        is_last = False
        while not is_last:
            header = self._read(3)
            fields = int.from_bytes(header, "little")
            is_last = fields & 1
            block_type = fields >> 1 & 3
            block_size = fields >> 3
            if block_type == _RESERVED_BLOCK:
                raise _FrameBoundaryError("bad_block")
            parts += [
                header,
                self._read(1 if block_type == _RUN_LENGTH_BLOCK else block_size),
            ]
        has_checksum = prefix[-1] & 4
        return b"".join([*parts, self._read(4 if has_checksum else 0)])

    def _decoded(self, frame: Frame) -> Frame:
        chunks, size, limit = [], 0, _MAX_TRUSTED_BYTES
        try:
            for chunk in self._decompressor.read_to_iter(frame.content):
                chunks.append(chunk)
                size += len(chunk)
                if size > limit and size > (
                    limit := self._stated_size(b"".join(chunks))
                ):
                    return frame._replace(content=None, error="bad_length")
        except zstandard.ZstdError:
            return frame._replace(content=None, error="bad_frame")
        return Frame(frame.offset, frame.size, b"".join(chunks), None)

    def _load_dictionary(self, content: bytes) -> None:
        try:
            if content.startswith(_FRAME_MAGIC):
                content = self._decompressor.decompressobj().decompress(content)
            self._decompressor = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise _FrameBoundaryError("bad_dictionary") from error


class FrameWriter:
    """Writes one frame per record, using a dictionary trained on ``samples`` if there is enough sample data."""

    def __init__(
        self,
        stream: BinaryIO,
        samples: Sequence[bytes],
        dictionary_bytes: int,
        level: int,
    ):
        size = min(
            dictionary_bytes,
            sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE,
        )
        dictionary = None
        if len(samples) >= _MIN_SAMPLES and size >= _MIN_DICTIONARY:
            dictionary = zstandard.train_dictionary(
                size, list(samples), k=_MIN_DICTIONARY, d=8, level=level
            )
            compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            stream.write(
                _DICTIONARY_FRAME_MAGIC
                + struct.pack("<I", len(compressed))
                + compressed
            )
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level=level, dict_data=dictionary, write_checksum=True
        )

    def write(self, record: bytes) -> None:
        self._stream.write(self._compressor.compress(record))
