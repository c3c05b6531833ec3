"""Minimum bin slack packing (Gupta and Ho, 1999) on a histogram of lengths.

Bins are filled one pattern at a time, using the multiset of remaining lengths that comes closest
to the capacity. Runtime depends only on the capacity, not on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` bins, each holding ``counts[length]`` items per length."""

    counts: Mapping[int, int]
    repeats: int

    @property
    def fill(self) -> int:
        return sum(length * count for length, count in self.counts.items())


def solve_subset_sum(items: Iterable[tuple[int, int]], capacity: int) -> Counter:
    """Select counts from ``(length, available)`` pairs to maximize the sum within ``capacity``.

    Bit ``s`` of ``reachable`` is set if a subset of the items seen so far sums to ``s``. Equal
    items are split into groups of 1, 2, 4, ..., which can combine into any count. The search stops
    at the first exact fit, so earlier lengths are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in _binary_split_counts(items, capacity):
        history.append((length, count, reachable))
        reachable |= reachable << length * count & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += count
            target -= length * count
    return selected


def _binary_split_counts(
    items: Iterable[tuple[int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    for length, available in items:
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining -= group_size
            group_size *= 2


def pack_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns that cover a histogram of lengths from 1 to ``capacity``.

    Each pattern starts with the longest remaining item, which would be hardest to place later, and
    repeats as often as the remaining counts allow. Afterwards, some length has too few items for
    another repeat and at most half its previous count, giving O(capacity * log capacity) patterns.
    """
    remaining = {length: count for length, count in histogram.items() if count}
    lengths, patterns = sorted(remaining), []
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        candidates = reversed(lengths[: bisect_right(lengths, slack)])
        counts = solve_subset_sum(
            ((size, remaining[size] - (size == longest)) for size in candidates), slack
        )
        counts[longest] += 1
        repeats = min(remaining[length] // count for length, count in counts.items())
        patterns.append(PackingPattern(counts, repeats))
        for length, count in counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
    return patterns
