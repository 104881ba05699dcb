"""Bin packing within one partition: best-fit decreasing, then local search over swaps between underfull bins.

Moving d tokens from a bin of fill a to one of fill b changes the sum of squared fills by
2d(b + d - a). The search applies swaps for which that is positive, concentrating free space in
fewer bins until some are empty. At a local optimum, underfull bins swap single pieces for pairs of
the same total length from full bins: no fill changes, but shorter pieces allow more swaps. The sum is
a bounded integer, and those neutral swaps reduce the piece count of full bins, so the search terminates.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx == len(open_bins):
            bins.append([])
            free_space, bin_idx = capacity, len(bins) - 1
        else:
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Return the non-empty bins once no move, one-for-one or two-for-one swap increases the sum of squared fills."""
    search = _LocalSearch(bins, capacity)
    while search.sweep() or search.loosen():
        pass
    return [lengths for lengths in search.bins if lengths]


def _bundles(lengths: Bin) -> list[Bundle]:
    """Return the distinct combinations of one or two piece lengths in a bin."""
    return [(length,) for length in dict.fromkeys(lengths)] + _pairs(lengths)


def _pairs(lengths: Bin) -> list[Bundle]:
    counts = Counter(lengths)
    return [
        *combinations(counts, 2),
        *((length, length) for length, count in counts.items() if count > 1),
    ]


class _LocalSearch:
    """Local search state: the bins and an index of swap candidates (offers) from underfull bins.

    An offer is a bundle of one or two pieces. Offers are indexed by total length and piece count in
    min-heaps ordered by bin fill, so a bin's best swap can be found without scanning all other bins.
    """

    def __init__(self, bins: Iterable[Bin], capacity: int) -> None:
        self.bins = [list(lengths) for lengths in bins]
        self._capacity = capacity
        self._fills = [sum(lengths) for lengths in self.bins]
        self._versions = [0] * len(self.bins)
        self._offers: dict[int, tuple[list, list]] = {}
        self._totals: list[int] = []

    def sweep(self) -> bool:
        """Apply improving swaps to each underfull bin, fullest first. Return whether any bin changed."""
        underfull = list(filter(self._is_underfull, range(len(self.bins))))
        self._offers, self._totals = {}, []
        for bin_idx in underfull:
            self._file_offers(bin_idx)
        changed, exhausted = False, set()
        for bin_idx in sorted(underfull, key=lambda bin_idx: -self._fills[bin_idx]):
            while (
                self._is_underfull(bin_idx)
                and (signature := tuple(sorted(self.bins[bin_idx]))) not in exhausted
            ):
                if self._top_up(bin_idx):
                    changed = True
                else:
                    exhausted.add(signature)
        return changed

    def loosen(self) -> bool:
        """Swap pieces in underfull bins, emptiest first, for pairs from full bins. Return whether any bin changed."""
        underfull = list(filter(self._is_underfull, range(len(self.bins))))
        pairs_by_total = defaultdict(list)
        if len(underfull) < 2:
            return False
        for bin_idx in (
            bin_idx
            for bin_idx, fill in enumerate(self._fills)
            if fill == self._capacity
        ):
            for pair in _pairs(self.bins[bin_idx]):
                pairs_by_total[sum(pair)].append(
                    (bin_idx, self._versions[bin_idx], pair)
                )
        changed = False
        for target_idx in sorted(underfull, key=self._fills.__getitem__):
            for length in list(self.bins[target_idx]):
                while pairs_by_total[length]:
                    source_idx, version, pair = pairs_by_total[length].pop()
                    if version == self._versions[source_idx]:
                        self._trade(target_idx, (length,), pair)
                        self._trade(source_idx, pair, (length,))
                        changed = True
                        break
        return changed

    def _is_underfull(self, bin_idx: int) -> bool:
        return 0 < self._fills[bin_idx] < self._capacity

    def _top_up(self, target_idx: int) -> bool:
        """Among swaps that increase the sum of squared fills, apply the one that fills the target bin most."""
        fill, best_swap, best_gain = self._fills[target_idx], None, 0
        for outgoing in [(), *_bundles(self.bins[target_idx])]:
            outgoing_total = sum(outgoing)
            low, high = (
                bisect_right(self._totals, outgoing_total + gain)
                for gain in (best_gain, self._capacity - fill)
            )
            for i in range(high - 1, low - 1, -1):
                total = self._totals[i]
                if offer := self._emptiest_offer(
                    total, len(outgoing) == 1, target_idx, fill + total - outgoing_total
                ):
                    best_swap, best_gain = (outgoing, *offer), total - outgoing_total
                    break
        if best_swap:
            outgoing, source_idx, incoming = best_swap
            self._trade(target_idx, outgoing, incoming)
            self._trade(source_idx, incoming, outgoing)
        return best_swap is not None

    def _emptiest_offer(
        self, total: int, with_pairs: bool, target_idx: int, fill_limit: int
    ) -> tuple[int, Bundle] | None:
        """Find the emptiest other bin below ``fill_limit`` offering ``total`` tokens; return its index and bundle."""
        best_offer = None
        for heap in self._offers[total][: 1 + with_pairs]:
            skipped_offers = []
            while heap and heap[0][0] < fill_limit:
                fill, bin_idx, version, bundle = heap[0]
                if version != self._versions[bin_idx]:
                    heapq.heappop(heap)
                elif bin_idx == target_idx:
                    skipped_offers.append(heapq.heappop(heap))
                else:
                    best_offer, fill_limit = (bin_idx, bundle), fill
            for offer in skipped_offers:
                heapq.heappush(heap, offer)
        return best_offer

    def _trade(self, bin_idx: int, outgoing: Bundle, incoming: Bundle) -> None:
        for length in outgoing:
            self.bins[bin_idx].remove(length)
        self.bins[bin_idx] += incoming
        self._fills[bin_idx] += sum(incoming) - sum(outgoing)
        self._versions[bin_idx] += 1
        if self._is_underfull(bin_idx):
            self._file_offers(bin_idx)

    def _file_offers(self, bin_idx: int) -> None:
        for bundle in _bundles(self.bins[bin_idx]):
            total = sum(bundle)
            if total not in self._offers:
                self._offers[total] = ([], [])
                insort(self._totals, total)
            offer = (self._fills[bin_idx], bin_idx, self._versions[bin_idx], bundle)
            heapq.heappush(self._offers[total][len(bundle) - 1], offer)
