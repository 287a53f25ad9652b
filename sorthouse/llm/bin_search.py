"""Bin packing for a single shard: best-fit decreasing followed by local search.

The search shifts load from emptier to fuller bins by moving an item or making a one-for-one,
one-for-two or two-for-one swap. Each move increases the sum of squared bin loads, which guarantees
termination and concentrates free capacity in a few bins until they are empty.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        pos = bisect.bisect_left(open_bins, (lengths[item], 0))
        slack, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if slack > lengths[item]:
            bisect.insort(open_bins, (slack - lengths[item], bin_id))
    return bins


def improve_by_swaps(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Run local search until no load can move to a fuller bin, and return the non-empty bins."""
    bins = [list(items) for items in bins]
    while _Sweep(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _Sweep:
    """One search pass: each underfull bin, emptiest first, moves all the load it can to later bins.

    Later bins offer bundles of up to two items to swap. Offers are indexed by the bin's free space
    without the bundle, kept in min-heaps by bundle size, and invalidated when the bin changes.
    """

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int) -> None:
        self._bins = bins
        self._lengths = lengths
        self._capacity = capacity
        self._versions = [0] * len(bins)
        self._offers: dict[int, list[tuple[int, int, int, Bundle]]] = defaultdict(list)
        self._smallest_offer = np.full(capacity + 1, capacity)

    def run(self) -> bool:
        """Run the pass and return whether any item moved."""
        underfull = [bin_id for bin_id in range(len(self._bins)) if self._gap(bin_id)]
        for bin_id in underfull:
            self._post_offers(bin_id)
        moved = False
        for source in sorted(underfull, key=self._gap, reverse=True):
            self._versions[source] += 1
            while self._gap(source) and self._give(source):
                moved = True
        return moved

    def _gap(self, bin_id: int) -> int:
        return self._capacity - sum(map(self._lengths.__getitem__, self._bins[bin_id]))

    def _bundles(self, bin_id: int) -> dict[int, Bundle]:
        """Map each distinct total length to one bundle of one or two of the bin's items."""
        by_length: dict[int, list[int]] = defaultdict(list)
        for item in self._bins[bin_id]:
            by_length[self._lengths[item]].append(item)
        items = [item for same_length in by_length.values() for item in same_length[:2]]
        pairs = itertools.combinations(items, 2)
        pairs_by_size = {self._lengths[a] + self._lengths[b]: (a, b) for a, b in pairs}
        return pairs_by_size | {
            length: (same_length[0],) for length, same_length in by_length.items()
        }

    def _post_offers(self, bin_id: int) -> None:
        self._versions[bin_id] += 1
        if slack := self._gap(bin_id):
            for size, bundle in [(0, ()), *self._bundles(bin_id).items()]:
                space = size + slack
                heapq.heappush(
                    self._offers[space], (size, bin_id, self._versions[bin_id], bundle)
                )
                self._smallest_offer[space] = self._offers[space][0][0]

    def _tightest_offer(self, size: int) -> tuple[int, int, Bundle] | None:
        """Return (size, bin, items) of the smaller bundle whose removal best fits ``size``."""
        while (feasible := self._smallest_offer[size:] < size).any():
            space = size + int(feasible.argmax())
            heap = self._offers[space]
            offer_size, bin_id, version, bundle = heap[0]
            if version == self._versions[bin_id]:
                return offer_size, bin_id, bundle
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heapq.heappop(heap)
            self._smallest_offer[space] = heap[0][0] if heap else self._capacity
        return None

    def _give(self, source: int) -> bool:
        """Apply the source bin's swap that most increases the sum of squared loads, if any."""
        best_gain = 0
        best_swap = None
        source_slack = self._gap(source)
        for size, outgoing in self._bundles(source).items():
            if offer := self._tightest_offer(size):
                offer_size, target, incoming = offer
                delta = size - offer_size
                gain = delta * (delta + source_slack - self._gap(target))
                if gain > best_gain:
                    best_gain = gain
                    best_swap = (target, outgoing, incoming)
        if best_swap is None:
            return False
        target, outgoing, incoming = best_swap
        for bin_id, removed, added in (
            (source, outgoing, incoming),
            (target, incoming, outgoing),
        ):
            self._bins[bin_id] = [
                *(i for i in self._bins[bin_id] if i not in removed),
                *added,
            ]
        self._post_offers(target)
        return True
