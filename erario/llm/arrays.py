"""Array utilities shared by the operators: run-length encoding, ranges, hashing and Arrow conversions."""

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier: the odd number nearest to 2**64 / golden ratio. Its multiples are evenly distributed.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a mask of run starts whose first element must be true."""
    starts = is_start.nonzero()[0]
    lengths = np.empty_like(starts)
    lengths[:-1] = starts[1:]
    lengths[-1:] = len(is_start)
    lengths -= starts
    return starts, lengths


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first element is always true."""
    changed = np.empty(len(values), bool)
    changed[:1] = True
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    return find_runs(change_mask(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of integers that fit in 32 bits with one plain sort, which is several times faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def radix_argsort(values: np.ndarray, limit: int) -> np.ndarray:
    """Compute a stable ``argsort`` of integers in ``[0, limit)`` in linear time, using NumPy's 16-bit radix sort."""
    digits = np.ascontiguousarray(values, "<i8").view("<u2").reshape(-1, 4).T
    return np.lexsort(digits[: -(-limit.bit_length() // 16)])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    order = starts.argsort(kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    first, count = find_runs(is_start)
    return starts[first], max_ends[first + count - 1]


class KeyIndex:
    """A hash table of distinct 64-bit integers with vectorized lookups, several times faster than binary search."""

    def __init__(self, keys: np.ndarray):
        self._bits = (2 * len(keys) + 1).bit_length()
        slots = self._slots(keys)
        self._places = slots.argsort()
        self._keys = keys[self._places]
        self._offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in the indexed array, or -1 if it is missing."""
        positions = np.full(len(keys), -1)
        slots = self._slots(keys)
        query_ids = np.arange(len(keys))
        probes = self._offsets.take(slots)
        ends = self._offsets[1:].take(slots)
        pending = (probes < ends).nonzero()[0]
        while len(pending):
            query_ids = query_ids.take(pending)
            probes = probes.take(pending)
            ends = ends.take(pending)
            hits = self._keys.take(probes) == keys.take(query_ids)
            positions[query_ids[hits]] = self._places.take(probes[hits])
            probes += 1
            pending = (~hits & (probes < ends)).nonzero()[0]
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - self._bits).view(np.int64)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array with the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets. Null lists are treated as empty."""
    lists = whole(lists)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def from_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary array into values of ``dtype`` and offsets. The inverse of :func:`to_binaries`."""
    binaries = whole(binaries).cast(pa.large_binary()).fill_null(b"")
    if not len(binaries):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def lockstep_indices(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each step of a lockstep iteration, the current element index of every unfinished sequence.

    Sequences are ordered by descending length, so each keeps its position from step to step.
    """
    starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def pack_by_destination(
    address: str, destinations: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Pack entries into one row of lists per destination, preserving their order.

    ``address`` names the destination column. Spark shuffles packed rows far more cheaply than
    individual entries. Two-dimensional byte arrays are concatenated into a binary value instead of a list.
    """
    order = stable_argsort(destinations)
    starts, sizes = runs(destinations[order])
    offsets = lengths_to_offsets(sizes)

    def pack_column(values: np.ndarray) -> pa.Array:
        return (
            to_lists(values, offsets)
            if values.ndim == 1
            else to_binaries(values, offsets * values.shape[1])
        )

    return {address: destinations[order[starts]]} | {
        name: pack_column(values[order]) for name, values in columns.items()
    }
