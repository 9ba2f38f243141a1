"""Find duplicate windows across text excerpts, using one suffix array per lane.

An excerpt is a row holding ``content`` and its source ``doc_id``, ``block`` and ``start``. Excerpts
are partitioned by ``lane``, and identical windows share a lane unless it is flagged ``is_split``.
The first occurrence in a split lane may still have an earlier duplicate in another lane, so these
pending windows are batched into merge groups, keyed by ``ballot``. Each group's distinct windows are
hashed into buckets by content and resolved there, so a bucket gets at most one entry per window
and merge group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from erario.llm import arrays
from erario.llm.blocks import MAX_ID
from erario.llm.suffix_array import sort_suffixes
from erario.llm.tasks import Columns, cuts, rebatch_by_key

SPANS_SCHEMA = "block long, starts array<long>, ends array<long>"
RESULTS_SCHEMA = "ballot long, kinds array<int>, doc_ids array<long>"
# Each row holds the duplicate spans in one ``block``, a merge group's entries for one ``bucket``, or its pending runs.
FINDINGS_SCHEMA = (
    f"{SPANS_SCHEMA}, {RESULTS_SCHEMA}, bucket long, windows binary, blocks array<long>"
)

_READ_BATCH_BYTES = 8 << 20
_SORT_BATCH_BYTES = 1 << 20
_WINDOWS_PER_MERGE_GROUP = 1 << 17


def search(
    batches: Iterator[pa.RecordBatch], window: int, num_buckets: int
) -> Iterator[Columns]:
    """Yield :data:`FINDINGS_SCHEMA` rows for excerpts sorted by lane, content and document id."""
    for excerpts in rebatch_by_key(batches, "lane", _READ_BATCH_BYTES):
        is_lane_start = arrays.change_mask(excerpts["lane"].to_numpy())
        lane_starts, row_counts = arrays.find_runs(is_lane_start)
        lengths = np.diff(arrays.from_binaries(excerpts["content"])[1])
        lane_sizes = np.add.reduceat(
            lengths * (is_lane_start | _content_change_mask(excerpts)), lane_starts
        )
        # Batch lanes of similar size, since the largest lane determines the number of sort steps.
        size_order = lane_sizes.argsort()
        for chunk in cuts(lane_sizes[size_order], _SORT_BATCH_BYTES):
            row_indices = arrays.concat_ranges(
                lane_starts[size_order[chunk]], row_counts[size_order[chunk]]
            )
            yield from _LaneBatch(excerpts.take(row_indices), window).findings(
                num_buckets
            )


def run_off(entries: pa.Table, window: int) -> Columns:
    """Resolve duplicates across the merge groups in one bucket.

    Returns :data:`RESULTS_SCHEMA` rows listing each group's window ids (``kinds``) that also occur
    elsewhere with a smaller document id.
    """
    (window_ids, offsets), (doc_ids, _) = arrays.from_lists(
        entries["kinds"]
    ), arrays.from_lists(entries["doc_ids"])
    content_ids = _factorize_windows(
        arrays.from_binaries(entries["windows"])[0].reshape(-1, window)
    )
    min_doc_ids = _min_doc_id_per_group(content_ids, doc_ids)[content_ids]
    is_duplicate = min_doc_ids < doc_ids
    results = arrays.pack_by_destination(
        "row",
        arrays.offsets_to_segment_ids(offsets)[is_duplicate],
        kinds=window_ids[is_duplicate],
        doc_ids=min_doc_ids[is_duplicate],
    )
    return results | {"ballot": entries["ballot"].take(results["row"])}


def settle(ballot: pa.Table, window: int) -> Columns:
    """Return a merge group's duplicate spans (:data:`SPANS_SCHEMA`), given its pending row and its result rows."""
    pending = ballot.filter(ballot["blocks"].is_valid())
    results = ballot.filter(ballot["blocks"].is_null())
    window_ids, doc_ids, blocks, starts, ends = (
        arrays.from_lists(pending[name])[0]
        for name in ("kinds", "doc_ids", "blocks", "starts", "ends")
    )
    run_ids = np.arange(len(starts)).repeat(ends - starts)
    starts = arrays.concat_ranges(starts, ends - starts)
    min_doc_ids = _min_doc_id_per_group(window_ids, doc_ids[run_ids])
    min_doc_ids[arrays.from_lists(results["kinds"])[0]] = arrays.from_lists(
        results["doc_ids"]
    )[0]
    is_duplicate = doc_ids[run_ids] > min_doc_ids[window_ids]
    first, counts = arrays.find_runs(
        arrays.change_mask(run_ids) | arrays.change_mask(is_duplicate)
    )
    first, lengths = (
        first[is_duplicate[first]],
        counts[is_duplicate[first]] + window - 1,
    )
    return arrays.pack_by_destination(
        "block",
        blocks[run_ids[first]],
        starts=starts[first],
        ends=starts[first] + lengths,
    )


class _LaneBatch:
    """A batch of complete lanes, each with its distinct excerpts concatenated with separators and suffix-sorted."""

    def __init__(self, excerpts: pa.Table, window: int):
        self._window = window
        self._doc_ids, self._blocks, self._starts, self._is_split, lanes = (
            excerpts[name].to_numpy()
            for name in ("doc_id", "block", "start", "is_split", "lane")
        )
        is_lane_start = arrays.change_mask(lanes)
        self._first_holders, self._holder_counts = arrays.find_runs(
            is_lane_start | _content_change_mask(excerpts)
        )
        is_lane_start = is_lane_start[self._first_holders]

        data, offsets = arrays.from_binaries(
            excerpts["content"].take(self._first_holders)
        )
        separators = np.sort(np.concatenate([offsets[:-1][is_lane_start], offsets[1:]]))
        self._data = np.insert(data, separators, 0)
        self._begins = offsets[:-1] + separators.searchsorted(offsets[:-1], "right")
        self._window_counts = np.diff(offsets) - window + 1
        lane_offsets = np.append(self._begins[is_lane_start] - 1, len(self._data))
        self._suffixes = sort_suffixes(
            self._data, separators + np.arange(len(separators)), lane_offsets
        )

        # Compare windows as 8-byte words; the last word may overlap the previous one.
        self._words = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        self._word_offsets = [*range(0, window - 8, 8), window - 8]

    def findings(self, num_buckets: int) -> Iterator[Columns]:
        positions = arrays.concat_ranges(self._begins, self._window_counts)
        excerpt_ids = np.arange(len(self._begins)).repeat(self._window_counts)
        min_doc_ids = self._earliest_ids(
            positions, self._doc_ids[self._first_holders][excerpt_ids]
        )

        # Consecutive windows with the same minimum id get the same result, so check each row once per run.
        first, counts = arrays.find_runs(
            arrays.change_mask(excerpt_ids) | arrays.change_mask(min_doc_ids)
        )
        row_counts = self._holder_counts[excerpt_ids[first]]
        row_indices = arrays.concat_ranges(
            self._first_holders[excerpt_ids[first]], row_counts
        )
        first = first.repeat(row_counts)
        counts = counts.repeat(row_counts)
        starts = (
            self._starts[row_indices]
            + positions[first]
            - self._begins[excerpt_ids[first]]
        )
        ends = starts + counts + self._window - 1

        is_duplicate = self._doc_ids[row_indices] > min_doc_ids[first]
        yield arrays.pack_by_destination(
            "block",
            self._blocks[row_indices[is_duplicate]],
            starts=starts[is_duplicate],
            ends=ends[is_duplicate],
        )
        pending = np.stack([row_indices, starts, positions[first], counts])[
            :, ~is_duplicate & self._is_split[row_indices]
        ]
        for chunk in cuts(pending[-1], _WINDOWS_PER_MERGE_GROUP):
            yield from self._ballot(*pending[:, chunk], num_buckets)

    def _earliest_ids(self, positions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the minimum document id of each window, over identical windows adjacent in the suffix array."""
        window_indices = np.full(len(self._data), -1)
        window_indices[positions] = np.arange(len(positions))
        order = window_indices[self._suffixes]
        order = order[order >= 0]
        suffixes = positions[order]
        matches = np.arange(1, len(suffixes))
        for offset in self._word_offsets:
            matches = matches[
                self._words[suffixes[matches] + offset]
                == self._words[suffixes[matches - 1] + offset]
            ]
        is_group_start = np.ones(len(suffixes), bool)
        is_group_start[matches] = False
        starts, sizes = arrays.find_runs(is_group_start)
        min_doc_ids = np.empty_like(doc_ids)
        min_doc_ids[order] = np.minimum.reduceat(doc_ids[order], starts).repeat(sizes)
        return min_doc_ids

    def _ballot(
        self,
        row_indices: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
        counts: np.ndarray,
        num_buckets: int,
    ) -> Iterator[Columns]:
        """Yield a merge group's pending runs with their window ids, followed by its bucket entries.

        The group id is derived from the block and start of the first run.
        """
        blocks = self._blocks[row_indices]
        doc_ids = self._doc_ids[row_indices]
        windows = sliding_window_view(self._data, self._window)[
            arrays.concat_ranges(positions, counts)
        ]
        group_id = blocks[0] << 32 | starts[0]
        window_ids = _factorize_windows(windows)
        pending = {
            "kinds": window_ids,
            "doc_ids": doc_ids,
            "blocks": blocks,
            "starts": starts,
            "ends": starts + counts,
        }
        yield {"ballot": [group_id]} | {
            name: [values] for name, values in pending.items()
        }

        distinct_ids, first = np.unique(window_ids, return_index=True)
        hashes = np.zeros(len(distinct_ids), np.uint64)
        for offset in self._word_offsets:
            hashes = arrays.mix64(
                hashes ^ windows[first, offset : offset + 8].view("<u8").ravel()
            )
        entries = {
            "kinds": distinct_ids,
            "doc_ids": _min_doc_id_per_group(window_ids, doc_ids.repeat(counts)),
            "windows": windows[first],
        }
        bucket_rows = arrays.pack_by_destination(
            "bucket", (hashes % np.uint64(num_buckets)).astype(np.int64), **entries
        )
        yield bucket_rows | {"ballot": np.full(len(bucket_rows["bucket"]), group_id)}


def _factorize_windows(windows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows of bytes as zero-based ids, so that identical rows share an id."""
    binaries = arrays.to_binaries(
        windows, np.arange(len(windows) + 1) * windows.shape[1]
    )
    return binaries.dictionary_encode().indices.to_numpy()


def _min_doc_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_ids.max() + 1, MAX_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids


def _content_change_mask(excerpts: pa.Table) -> np.ndarray:
    return arrays.change_mask(
        arrays.whole(excerpts["content"]).dictionary_encode().indices.to_numpy()
    )
