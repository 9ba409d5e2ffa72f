"""Best-fit-decreasing bin packing, refined by a local search that exchanges items between non-full bins.

A bin is a list of item lengths. Every exchange moves load from an emptier bin to a fuller one. This
increases the sum of squared loads and consolidates free space until a bin becomes empty.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

# Further passes give negligible improvement, and stopping early still leaves a valid packing.
MAX_PASSES = 8


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin with the least free space that fits it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        # Bit n of free_space_mask is set while some bin has exactly n units free.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def improve_packing(
    bins: list[list[int]], capacity: int, max_passes: int = MAX_PASSES
) -> list[list[int]]:
    """Exchange items until convergence, the bin count's lower bound or ``max_passes``; return the non-empty bins."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    for _ in range(max_passes):
        if len(bins) == min_bins or not _run_exchange_pass(
            [items for items in bins if sum(items) < capacity], capacity
        ):
            break
        bins = [items for items in bins if items]
    return bins


class _DonorIndex:
    """Index of the one- and two-item subsets that pending bins can donate, keyed by item count and total length."""

    def __init__(self) -> None:
        self._stacks = defaultdict(list)
        self._totals = {1: 0, 2: 0}
        self._loads: dict[int, int] = {}

    def enter(self, bin_id: int, lengths: list[int]) -> None:
        """Index a bin. A pending bin's load only decreases, so it acts as a version for detecting stale entries."""
        load = self._loads[bin_id] = sum(lengths)
        for subset in _candidate_subsets(lengths):
            self._stacks[len(subset), sum(subset)].append((bin_id, load, subset))
            self._totals[len(subset)] |= 1 << sum(subset)

    def withdraw(self, bin_id: int, load: int) -> bool:
        """Remove a bin from the index unless ``load`` is stale. Return whether a non-empty bin was removed."""
        return self._loads.get(bin_id) == load and self._loads.pop(bin_id) > 0

    def largest(
        self, item_count: int, lower: int, upper: int
    ) -> tuple[int, tuple[int, ...]] | None:
        """Return the bin id and subset of ``item_count`` items with the largest total in ``(lower, upper]``, if any."""
        while (
            total := (self._totals[item_count] & (2 << upper) - 1).bit_length() - 1
        ) > lower:
            stack = self._stacks[item_count, total]
            while stack:
                bin_id, load, subset = stack[-1]
                if self._loads.get(bin_id) == load:
                    return bin_id, subset
                stack.pop()
            self._totals[item_count] ^= 1 << total
        return None


def _run_exchange_pass(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin, fullest first, with items from emptier bins. Return whether any item moved."""
    heap = sorted((-sum(items), bin_id) for bin_id, items in enumerate(bins))
    donor_index = _DonorIndex()
    has_moved = False
    for _, bin_id in heap:
        donor_index.enter(bin_id, bins[bin_id])
    while heap:
        negative_load, bin_id = heapq.heappop(heap)
        if not donor_index.withdraw(bin_id, -negative_load):
            continue
        while exchange := _find_best_exchange(bins[bin_id], capacity, donor_index):
            donor_id, outgoing, incoming = exchange
            for source, target, subset in (
                (bins[bin_id], bins[donor_id], outgoing),
                (bins[donor_id], bins[bin_id], incoming),
            ):
                for length in subset:
                    source.remove(length)
                    target.append(length)
            donor_index.enter(donor_id, bins[donor_id])
            heapq.heappush(heap, (-sum(bins[donor_id]), donor_id))
            has_moved = True
    return has_moved


def _find_best_exchange(
    items: list[int], capacity: int, donor_index: _DonorIndex
) -> tuple[int, tuple, tuple] | None:
    """Return ``(donor_id, outgoing, incoming)`` for the move, 1-for-1 or 2-for-1 swap that adds the most load."""
    free_space = capacity - sum(items)
    best_gain = 0
    best_exchange = None
    for outgoing in ((), *_candidate_subsets(items)):
        for item_count in (1, 2) if len(outgoing) == 1 else (1,):
            if best_gain == free_space:
                return best_exchange
            if candidate := donor_index.largest(
                item_count, sum(outgoing) + best_gain, sum(outgoing) + free_space
            ):
                best_gain = sum(candidate[1]) - sum(outgoing)
                best_exchange = (candidate[0], outgoing, candidate[1])
    return best_exchange


def _candidate_subsets(lengths: list[int]) -> list[tuple[int, ...]]:
    distinct = sorted(set(lengths))
    duplicate_pairs = [
        (length, length) for length in distinct if lengths.count(length) > 1
    ]
    return [*combinations(distinct, 1), *combinations(distinct, 2), *duplicate_pairs]
