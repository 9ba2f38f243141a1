"""Texts packed into one byte array for vectorized extraction of words, lines and n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from erario.llm import arrays

_LINE_FEED = 10
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are hashed individually, which is faster than many vectorized passes over a few spans.
_SHORT_SPAN = 32


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in :class:`Texts`. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return arrays.offsets_to_segment_ids(self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span ``values`` for each text."""
        return arrays.segment_sums(values, self.offsets)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a line feed so that no word or line spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        data, offsets = arrays.from_binaries(column)
        return cls(
            np.insert(data, offsets[1:], _LINE_FEED), offsets + np.arange(len(offsets))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[memoryview]:
        view = memoryview(self.data)
        offsets = self.offsets.tolist()
        return (view[start : end - 1] for start, end in zip(offsets, offsets[1:]))

    @cached_property
    def lengths(self) -> np.ndarray:
        """Length of each text in bytes."""
        return np.diff(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        """Mask of bytes that are not ASCII whitespace."""
        return (self.data != 32) & (self.data - 9 > 4)

    @cached_property
    def begins_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    @cached_property
    def eight_bytes(self) -> np.ndarray:
        """Sliding view of the eight bytes starting at each position, as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(
            self.data | (self.data - 65 < 26).view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text. Intended for sparse masks."""
        return np.diff(mask.nonzero()[0].searchsorted(self.offsets))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, starts.searchsorted(self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude line feeds."""
        boundaries = np.diff(mask, prepend=False).nonzero()[0]
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    @cached_property
    def words(self) -> Spans:
        """Spans of words, delimited by ASCII whitespace."""
        return self.runs(self.in_word)

    @cached_property
    def lines(self) -> Spans:
        """Spans of non-blank lines."""
        ends = (self.data == _LINE_FEED).nonzero()[0]
        starts = np.append(0, ends + 1)[:-1]
        has_words = self.words.starts.searchsorted(
            starts
        ) < self.words.starts.searchsorted(ends)
        return self.spans(starts[has_words], ends[has_words])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, deterministic across processes."""
        starts, lengths = spans.starts, spans.lengths
        hashes = lengths.astype(np.uint64) * arrays.GOLDEN_RATIO
        hashes = arrays.mix64(
            hashes ^ self.eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = (lengths > 8).nonzero()[0]
        for offset in range(8, _SHORT_SPAN, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                self.eight_bytes[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        view = memoryview(self.data)
        bounds = zip(starts[pending].tolist(), spans.ends[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds],
            np.uint64,
        )
        return hashes

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.words)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram of ``size`` words. N-grams never span texts."""
        starts = arrays.concat_ranges(
            self.words.offsets[:-1], np.maximum(self.words.counts - size + 1, 0)
        )
        hashes = self.word_hashes
        for shift in range(1, size):
            hashes = arrays.mix64(hashes[:-1]) + self.word_hashes[shift:]
        return hashes[starts], starts


def duplicate_masks(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for values duplicated within a group: all occurrences, and all but one of each value."""
    salted = hashes + arrays.mix64(group_ids.astype(np.uint64))
    order = salted.argsort()
    duplicate_indices = (~arrays.change_mask(salted[order])).nonzero()[0]
    is_redundant = np.zeros(len(hashes), bool)
    is_redundant[order[duplicate_indices]] = True
    has_duplicate = is_redundant.copy()
    has_duplicate[order[duplicate_indices - 1]] = True
    return has_duplicate, is_redundant
