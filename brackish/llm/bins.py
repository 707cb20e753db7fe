"""Bin packing for a single pool of lengths: best-fit decreasing, followed by swap-based local search.

A bin is a list of lengths. Items of equal length are interchangeable, so the search does not track item identity.
"""

import bisect
import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

Bin = list[int]
ItemSubset = tuple[int, ...]

# Maps the number of outgoing items in a swap to the allowed numbers of incoming items.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each length, longest first, into the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect.bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    return bins


def _candidate_subsets(items: Bin) -> dict[tuple[int, int], ItemSubset]:
    """Return a bin's one- and two-item subsets, keyed by `(item count, total length)`."""
    counts = Counter(items)
    pairs = (
        pair
        for pair in combinations_with_replacement(counts, 2)
        if pair[0] != pair[1] or counts[pair[0]] > 1
    )
    return {(1, length): (length,) for length in counts} | {
        (2, sum(pair)): pair for pair in pairs
    }


class _SwapIndex:
    """Swap candidates from underfull bins, indexed by `(item count, total length)` with the least-loaded bin first."""

    def __init__(self, n_bins: int) -> None:
        self._offers: dict[tuple[int, int], list[tuple[int, int, int, ItemSubset]]] = (
            defaultdict(list)
        )
        self._versions = [0] * n_bins

    def offer(self, bin_id: int, items: Bin) -> None:
        load = sum(items)
        for key, subset in _candidate_subsets(items).items():
            heapq.heappush(
                self._offers[key], (load, bin_id, self._versions[bin_id], subset)
            )

    def withdraw(self, bin_id: int) -> None:
        self._versions[bin_id] += 1

    def best_swap(
        self, items: Bin, capacity: int
    ) -> tuple[ItemSubset, int, ItemSubset] | None:
        """Return `(outgoing, other bin id, incoming)` for the improving swap that fills this bin most, or None.

        A swap is improving if it increases the sum of squared loads, which holds exactly when this bin ends up fuller
        than the other bin was before the swap.
        """
        load = sum(items)
        subsets = {(0, 0): (), **_candidate_subsets(items)}
        swaps = [
            (n_in, total, outgoing)
            for (n_out, total), outgoing in subsets.items()
            for n_in in _SWAP_SIZES[n_out]
        ]
        for gain in range(capacity - load, 0, -1):
            for n_in, total, outgoing in swaps:
                candidates = self._offers.get((n_in, total + gain))
                while (
                    candidates and candidates[0][2] != self._versions[candidates[0][1]]
                ):
                    heapq.heappop(candidates)
                if candidates and candidates[0][0] < load + gain:
                    return outgoing, candidates[0][1], candidates[0][3]
        return None


def improve_by_swaps(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Apply moves and one-for-one or two-for-one swaps between underfull bins, and return the non-empty bins.

    Every step increases the sum of squared loads, which concentrates the free space in fewer bins until they are empty.
    The search stops when no improving step remains or the total free space is less than one bin's capacity.
    """
    bins = [list(items) for items in bins]
    excess_bins = len(bins) + sum(map(sum, bins)) // -capacity
    improved = True
    while improved and excess_bins:
        improved = False
        underfull = [
            bin_id for bin_id, items in enumerate(bins) if 0 < sum(items) < capacity
        ]
        swap_index = _SwapIndex(len(bins))
        for bin_id in underfull:
            swap_index.offer(bin_id, bins[bin_id])
        for bin_id in sorted(underfull, key=lambda bin_id: -sum(bins[bin_id])):
            items = bins[bin_id]
            swap_index.withdraw(bin_id)
            while (
                items
                and excess_bins
                and (swap := swap_index.best_swap(items, capacity))
            ):
                outgoing, other_id, incoming = swap
                _move_items(outgoing, items, bins[other_id])
                _move_items(incoming, bins[other_id], items)
                swap_index.withdraw(other_id)
                swap_index.offer(other_id, bins[other_id])
                excess_bins -= not bins[other_id]
                improved = True
            if sum(items) < capacity:
                swap_index.offer(bin_id, items)
    return [items for items in bins if items]


def _move_items(subset: ItemSubset, source: Bin, target: Bin) -> None:
    for length in subset:
        source.remove(length)
        target.append(length)
