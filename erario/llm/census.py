"""Find the hashed keys shared by multiple documents in a corpus, at a cost of a few bytes per key.

Keys are pre-aggregated within each block, so even a key that occurs in every document costs one entry
per block. Entries are shuffled as arrays, one row per block and bucket. A key's high bits select its
bucket and only its low 32 bits are sent. Because bucket size is bounded, about one key in a thousand
collides with another at any scale. Collisions can cause false positives, but never false negatives.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm import arrays
from erario.llm.blocks import Block, Blocks
from erario.llm.tasks import Columns, map_groups

_POSITION_BITS = 16
_MAX_COUNT_PER_BLOCK = np.iinfo(np.int16).max


class Occurrences(NamedTuple):
    """The key occurrences in a block, ordered by row index (``owners``).

    ``spots`` holds their ascending positions within the block. Only the low 16 bits are used.
    """

    hashes: np.ndarray
    owners: np.ndarray
    spots: np.ndarray


def find_shared_keys(
    blocks: Blocks, extract_occurrences: Callable[[Block], Occurrences]
) -> DataFrame:
    """Return each block's keys that occur in more than one row of the corpus, for use with :func:`look_up`."""
    n_buckets = blocks.count

    def count_block_keys(block: Block) -> Columns:
        hashes, row_ids, positions = extract_occurrences(block)
        keys = _keys(hashes, n_buckets)
        order = keys.argsort()
        starts, counts = arrays.runs(keys[order])
        first = np.minimum.reduceat(order, starts)
        last = np.maximum.reduceat(order, starts)
        # A negative count means that all occurrences are in the same row.
        signed_counts = np.zeros(len(keys), np.int16)
        signed_counts[first] = np.minimum(counts, _MAX_COUNT_PER_BLOCK) * np.where(
            row_ids[first] == row_ids[last], -1, 1
        )
        first = signed_counts.nonzero()[0]
        first = first[arrays.stable_argsort(keys[first] >> 32)]
        keys, positions, bucket_ids = (
            keys[first].astype(np.int32),
            positions[first],
            keys[first] >> 32,
        )
        # Delta-encode the positions within each bucket: the deltas are small and compress very well.
        deltas = np.where(
            arrays.change_mask(bucket_ids), positions, np.diff(positions, prepend=0)
        ).astype(np.int16)
        packed = arrays.pack_by_destination(
            "bucket", bucket_ids, keys=keys, counts=signed_counts[first], steps=deltas
        )
        return packed | {"block": np.full(len(packed["bucket"]), block.number)}

    partial_schema = "bucket long, block long, keys array<int>, counts array<smallint>, steps array<smallint>"
    output_schema = "block long, bucket long, keys array<int>, counts array<float>, homes array<long>"
    return map_groups(
        blocks.map(count_block_keys, partial_schema),
        "bucket",
        _aggregate_shared_keys,
        output_schema,
    )


def _aggregate_shared_keys(reports: pa.Table) -> Columns:
    reports = reports.sort_by("block")
    block_ids, keys, counts, deltas = _entries(
        reports, "block", "keys", "counts", "steps"
    )
    block_starts, block_sizes = arrays.runs(block_ids)
    positions = deltas.cumsum(dtype=np.int16)
    positions -= (positions[block_starts] - deltas[block_starts]).repeat(block_sizes)

    order = arrays.stable_argsort(keys)
    starts, lengths = arrays.runs(keys[order])
    is_shared = (lengths > 1) | (counts[order[starts]] > 0)
    starts = starts[is_shared]
    lengths = lengths[is_shared]
    entries = order[arrays.concat_ranges(starts, lengths)]
    first = order[starts]
    totals = arrays.segment_sums(
        np.abs(counts[entries]), arrays.lengths_to_offsets(lengths)
    ).astype(np.float32)
    homes = block_ids[first] << _POSITION_BITS | positions[first].astype(np.uint16)

    input_order = arrays.stable_argsort(entries)
    entries = entries[input_order]
    totals = totals.repeat(lengths)[input_order]
    homes = homes.repeat(lengths)[input_order]
    packed = arrays.pack_by_destination(
        "block", block_ids[entries], keys=keys[entries], counts=totals, homes=homes
    )
    return packed | {
        "bucket": np.full(len(packed["block"]), reports["bucket"][0].as_py())
    }


def look_up(
    shared_keys: pa.Table, n_buckets: int, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the shared keys in ``hashes``, with their corpus counts and their homes.

    A key's *home* encodes the block and position of its first occurrence. It is the same for all rows
    that contain the key, and usually for all keys of a duplicated passage. Partitioning by home
    therefore co-locates matching rows while shuffling the data in a few large batches.
    """
    bucket_ids, keys, counts, homes = _entries(
        shared_keys, "bucket", "keys", "counts", "homes"
    )
    full_keys = bucket_ids << 32 | keys.astype(np.uint32)
    matches = arrays.KeyIndex(full_keys).find(_keys(hashes, n_buckets))
    shared_indices = (matches >= 0).nonzero()[0]
    entries = matches[shared_indices]
    return shared_indices, counts[entries].astype(np.int64), homes[entries]


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build 64-bit keys from the bucket id (high half) and the low 32 bits of each hash (low half)."""
    return (
        ((hashes >> 32) * np.uint64(n_buckets) >> 32) << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _entries(packed: pa.Table, source_column: str, *columns: str) -> list[np.ndarray]:
    """Flatten packed rows into each entry's ``source_column`` value, followed by the values of each of ``columns``."""
    values, offsets = zip(*(arrays.from_lists(packed[name]) for name in columns))
    return [packed[source_column].to_numpy().repeat(np.diff(offsets[0])), *values]
