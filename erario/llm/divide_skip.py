"""T-occurrence search: find the ids that occur in at least T sorted posting lists (Li, Lu and Lu 2008).

Both algorithms take a ``next_wanted`` callback, which returns the smallest candidate id greater than
or equal to its argument, or ``None``. It is called again after each result, so the caller can prune
candidates during iteration and the search will skip them.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

Postings = Sequence[int]
NextCandidate = Callable[[int], int | None]

# Cost of a binary search step relative to merging, as measured in the paper.
_PROBE_COST = 0.0085


def divide_skip(
    lists: Sequence[Postings], threshold: int, next_wanted: NextCandidate
) -> Iterator[tuple[int, int]]:
    """Yield the ids in at least ``threshold`` of the non-empty ``lists``, in ascending order with exact counts.

    Fewer than ``threshold`` of the longest lists are set aside, so every result must also occur in a
    short list. Only the short lists are merged; the long ones are probed by binary search for each candidate.
    """
    if len(lists) < threshold:
        return
    lists = sorted(lists, key=len, reverse=True)
    n_long = min(
        threshold - 1, int(threshold / (_PROBE_COST * log2(len(lists[0])) + 1))
    )
    long_lists_by_selectivity = lists[:n_long][::-1]
    for candidate, count in merge_skip(lists[n_long:], threshold - n_long, next_wanted):
        count += n_long
        for postings in long_lists_by_selectivity:
            if (
                postings[-1] < candidate
                or postings[bisect_left(postings, candidate)] != candidate
            ):
                count -= 1
                if count < threshold:
                    break
        else:
            yield candidate, count


def merge_skip(
    lists: Sequence[Postings], threshold: int, next_wanted: NextCandidate
) -> Iterator[tuple[int, int]]:
    """Yield the same results as :func:`divide_skip` with a heap merge that skips ids unable to reach ``threshold``."""
    heap = [(postings[0], list_index) for list_index, postings in enumerate(lists)]
    heapify(heap)
    while len(heap) >= threshold and (target := next_wanted(heap[0][0])) is not None:
        popped = []
        if target == heap[0][0]:
            while heap and heap[0][0] == target:
                popped.append(heappop(heap)[1])
            if len(popped) >= threshold:
                yield target, len(popped)
                target += 1
            else:
                # After popping ``threshold - 1`` lists, any id below the new heap minimum can only occur in those lists.
                popped += [heappop(heap)[1] for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_index in popped:
            postings = lists[list_index]
            if postings[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], list_index))
