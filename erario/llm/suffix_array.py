"""Suffix array construction by grouping (Baier 2016), vectorized across many small texts.

The longest Lyndon prefix of a suffix extends to the next smaller suffix. Phase 1 groups suffixes
by that prefix. It starts with one group per first byte and repeatedly processes the highest
remaining group, whose prefixes are complete. Each member's parent is its previous smaller suffix.
The parent's prefix is extended by the member's, and the parent moves to a new group just above its
old one. Phase 2 visits the groups in ascending order and sorts each by the ranks of the suffixes
that follow its prefixes, which are smaller and thus already ranked. No relabelling or recursion is needed.
Each suffix is finalized once and moves at most one parent, and all sorts are radix sorts, so the time is linear.

Both phases are sequential over the groups of one text, and most groups are tiny. Each vectorized step
therefore processes one group from every *lane*, a text that is sorted independently of the others.
"""

from typing import NamedTuple

import numpy as np

from erario.llm import arrays


class _Groups(NamedTuple):
    """One finalized group per lane, with one entry per member. ``slots`` holds the first slot of the member's group.

    Each suffix consists of its Lyndon prefix, ``repeats`` more copies of that prefix, and the suffix at ``rests``.
    """

    members: np.ndarray
    slots: np.ndarray
    repeats: np.ndarray
    rests: np.ndarray


def sort_suffixes(
    data: np.ndarray, separators: np.ndarray, lane_offsets: np.ndarray
) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as positions in the byte array ``data``.

    ``separators`` holds the ascending positions of sentinels, which sort below all bytes and earlier sentinels.
    Every lane must begin and end with a sentinel.
    """
    rank = np.empty(len(data), np.int64)
    grouping = _GroupingState(data, separators, lane_offsets)
    rank[separators] = grouping.group[separators]
    for members, slots, repeats, tail_starts in reversed(grouping.descend()):
        # A tail sorts before another copy of the prefix. Repeat counts are below the group size, so groups never mix.
        order = arrays.radix_argsort(
            (slots + repeats) * len(data) + rank[tail_starts], len(data) ** 2
        )
        group_starts, sizes = arrays.runs(slots)
        rank[members[order]] = arrays.concat_ranges(slots[group_starts], sizes)
    positions = np.empty_like(rank)
    positions[rank] = np.arange(len(rank))
    return positions


class _GroupingState:
    """State for phase 1. A group's id is the first slot it will occupy in the suffix array.

    Member lists are stored in an append-only pool with lazy deletion: a member that changes group
    stays in its old list and is skipped when that list is read.
    """

    def __init__(
        self, data: np.ndarray, separators: np.ndarray, lane_offsets: np.ndarray
    ):
        length = len(data)
        symbols = data.astype(np.int64) + len(separators)
        symbols[separators] = np.arange(len(separators))[::-1]
        alphabet_size = len(separators) + 256
        symbols += arrays.offsets_to_segment_ids(lane_offsets) * alphabet_size
        order = arrays.radix_argsort(symbols, len(lane_offsets) * alphabet_size)

        self.group = np.empty(length, np.int64)
        self._size, self._group_ending, self._list_start, self._list_length = np.zeros(
            (4, length), np.int32
        )
        self._pool = np.empty(2 * length, np.int32)
        self._pooled = 0
        starts, sizes = arrays.runs(symbols[order])
        self._found(order, starts, starts, sizes)
        # The prefixes of the unprocessed suffixes cover the text without gaps or overlaps.
        self._prefix_end = np.arange(1, length + 1)
        self._previous_smaller = np.arange(-1, length)
        self._tops = lane_offsets[1:]
        self._floors = lane_offsets[:-1] + np.diff(
            separators.searchsorted(lane_offsets)
        )

    def descend(self) -> list[_Groups]:
        """Finalize the groups of all lanes in descending order, stopping at the separators."""
        finalized = []
        upper_bounds = self._tops
        lower_bounds = self._floors
        while (active := upper_bounds > lower_bounds).any():
            upper_bounds = self._group_ending[upper_bounds[active] - 1].astype(np.int64)
            lower_bounds = lower_bounds[active]
            finalized.append(self._finish(upper_bounds))
        return finalized

    def _finish(self, groups: np.ndarray) -> _Groups:
        list_lengths = self._list_length[groups]
        members = self._pool[
            arrays.concat_ranges(self._list_start[groups], list_lengths)
        ].astype(np.int64)
        slots = groups.repeat(list_lengths)
        is_current = self.group[members] == slots
        members = members[is_current]
        slots = slots[is_current]

        # Members with contiguous prefixes share the same previous smaller suffix.
        ends = self._prefix_end[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = members[1:] != ends[:-1]
        first, counts = arrays.find_runs(is_run_start)
        last = first + counts - 1
        parents = self._previous_smaller[members[first]]
        tail_starts = ends[last]
        self._prefix_end[parents] = tail_starts
        self._previous_smaller[tail_starts] = parents
        self._promote(parents, counts)
        return _Groups(
            members,
            slots,
            last.repeat(counts) - np.arange(len(members)),
            tail_starts.repeat(counts),
        )

    def _promote(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Split ``parents`` into new groups at the top of their old ones, one per child count in ascending order."""
        groups = self.group[parents]
        base = int(child_counts.max()) + 1
        keys = groups * base + child_counts
        order = arrays.radix_argsort(keys, len(self.group) * base)
        parents = parents[order]
        groups = groups[order]
        keys = keys[order]
        group_starts, moved_counts = arrays.runs(groups)
        old_groups = groups[group_starts]
        remaining = self._size[old_groups] - moved_counts
        self._size[old_groups] = remaining
        self._group_ending[old_groups + np.maximum(remaining - 1, 0)] = old_groups
        slots = arrays.concat_ranges(old_groups + remaining, moved_counts)
        starts, sizes = arrays.runs(keys)
        self._found(parents, slots[starts], starts, sizes)

    def _found(
        self,
        members: np.ndarray,
        groups: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Create ``groups`` from the runs of ``members`` given by ``starts`` and ``sizes``."""
        self.group[members] = groups.repeat(sizes)
        self._size[groups] = self._list_length[groups] = sizes
        self._group_ending[groups + sizes - 1] = groups
        self._list_start[groups] = starts + self._pooled
        self._pool[self._pooled : self._pooled + len(members)] = members
        self._pooled += len(members)
