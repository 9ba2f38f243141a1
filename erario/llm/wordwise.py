"""Word-level tokenization cache. Most words in a corpus repeat, so tokenizing each once saves most of the work."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from erario.llm import arrays

# Use large slices so that each contains many repeats of the same words.
SLICE_BYTES = 4 << 20

Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """An LFU cache of token IDs for up to ``capacity`` words. Caching never changes the output.

    ``encode_fn`` takes words as Arrow strings and returns their flattened token IDs and per-word offsets.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], Encoded], capacity: int = 400_000
    ):
        self._encode, self._capacity = encode_fn, capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> Encoded:
        """Tokenize the texts at ``offsets`` in ``data``. No token crosses a boundary marked by ``is_word_start``."""
        boundaries = np.append(is_word_start, True)
        boundaries[offsets] = True
        boundaries = boundaries.nonzero()[0]
        n_cached = len(self._words)
        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        dict_array = pa.concat_arrays(
            [self._words, arrays.to_binaries(data, boundaries)]
        ).dictionary_encode()
        words = dict_array.dictionary
        word_indices = dict_array.indices[n_cached:]
        new_ids, new_offsets = self._encode(words[n_cached:].cast(pa.string()))
        ids = pa.concat_arrays(
            [self._ids, arrays.to_binaries(new_ids.astype("<i4"), new_offsets)]
        )
        counts = np.bincount(word_indices.to_numpy(), minlength=len(words))
        counts[:n_cached] += self._uses
        self._remember(words, ids, counts)
        values, word_offsets = arrays.from_binaries(ids.take(word_indices), "<i4")
        return values, word_offsets[boundaries.searchsorted(offsets)]

    def _remember(self, words: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        if len(words) > self._capacity:
            top_indices = np.sort(
                np.argpartition(-counts, self._capacity)[: self._capacity]
            )
            words = words.take(top_indices)
            ids = ids.take(top_indices)
            counts = counts[top_indices]
        self._words, self._ids, self._uses = words, ids, counts
