"""Anchor selection for byte windows using winnowing (Schleimer et al. 2003).

A window's anchor is a substring half its length, selected by hashing its content. Identical windows
therefore have identical anchors, and a window typically shares its anchor with a dozen adjacent windows.
"""

from typing import NamedTuple

import numpy as np

from erario.llm import arrays
from erario.llm.texts import Texts


class Anchors(NamedTuple):
    """Anchors in text order, with the index of each anchor's text in ``owners``.

    Each anchor covers the windows of that text that start between ``first`` and ``last``, inclusive.
    """

    hashes: np.ndarray
    owners: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_anchors(texts: Texts, window: int) -> Anchors:
    """Find the anchors of all windows that lie within a single text. ``window`` must be at least 16 bytes."""
    anchor_length = window // 2
    minimizers = _minimizer_positions(texts.eight_bytes, window - anchor_length + 1)
    first, run_lengths = arrays.runs(minimizers)
    positions = minimizers[first].astype(np.int64)
    text_indices = texts.offsets.searchsorted(positions, "right") - 1
    last = np.minimum(first + run_lengths, texts.offsets[text_indices + 1] - window) - 1
    first = np.maximum(first, texts.offsets[text_indices])
    in_bounds = first <= last
    hashes = texts.hashes(
        texts.spans(positions[in_bounds], positions[in_bounds] + anchor_length)
    )
    return Anchors(hashes, text_indices[in_bounds], first[in_bounds], last[in_bounds])


def _minimizer_positions(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``window_size`` words."""
    minimizers = np.empty(max(len(words) - window_size + 1, 0), np.uint32)
    # With chunks of this size, a hash (high bits) and its offset (low bits) pack into 32 bits.
    offsets = np.arange(1 << 16, dtype=np.uint32)
    for start in range(0, len(minimizers), len(offsets) - window_size + 1):
        chunk = words[start : start + len(offsets)]
        minima = (chunk * arrays.GOLDEN_RATIO >> 48).astype(np.uint32) << 16 | offsets[
            : len(chunk)
        ]
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        minimizers[start : start + len(minima)] = (minima & 0xFFFF) + start
    return minimizers
