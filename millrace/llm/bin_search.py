"""Bin packing with best-fit decreasing, followed by a swap-based local search.

Moving load from an emptier bin to a fuller one always increases the sum of squared loads. The
search makes only such moves, so it terminates, and it drains the emptiest bins until they can be
removed. Sets of sizes are stored as integer bitsets, so the best fit is found without a scan.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_bitset = 0
    for size in sorted(sizes, reverse=True):
        if fit_bitset := free_space_bitset >> size:
            free_space = size + (fit_bitset & -fit_bitset).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitset ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_bitset |= 1 << free_space - size
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no swap helps or total free space is under a bin."""
    bins = [list(sizes) for sizes in bins]
    while True:
        underfull = sorted(
            (b for b in bins if sum(b) < capacity), key=sum, reverse=True
        )
        total_free_space = sum(capacity - sum(sizes) for sizes in underfull)
        if total_free_space < capacity or not _run_swap_pass(underfull, capacity):
            return bins
        bins = [sizes for sizes in bins if sizes]


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply each bin's best swaps with later bins, fullest first. Return whether any were made."""
    candidates, swapped = _SwapCandidates(), False
    for bin_idx, sizes in enumerate(bins):
        candidates.add(bin_idx, sizes)
    for bin_idx, target in enumerate(bins):
        candidates.withdraw(bin_idx, target)
        while target and (swap := candidates.best_for(target, capacity - sum(target))):
            outgoing, incoming, other_idx = swap
            candidates.withdraw(other_idx, bins[other_idx])
            _move_items(outgoing, target, bins[other_idx])
            _move_items(incoming, bins[other_idx], target)
            candidates.add(other_idx, bins[other_idx])
            swapped = True
    return swapped


class _SwapCandidates:
    """Item subsets that can be swapped out of each bin, indexed by total size."""

    def __init__(self):
        self._by_total: dict[int, dict[int, tuple[int, ...]]] = defaultdict(dict)
        self._totals = 0

    def add(self, bin_idx: int, sizes: Bin) -> None:
        for total, subset in _subsets_by_total(sizes).items():
            self._by_total[total][bin_idx] = subset
            self._totals |= 1 << total

    def withdraw(self, bin_idx: int, sizes: Bin) -> None:
        for total in _subsets_by_total(sizes):
            del self._by_total[total][bin_idx]
            if not self._by_total[total]:
                self._totals ^= 1 << total

    def best_for(self, sizes: Bin, free_space: int) -> tuple[tuple, tuple, int] | None:
        """Return the swap that fills the most free space, or None if no swap helps.

        A swap is ``(outgoing items, incoming items, other bin index)``. With no outgoing items it
        is a plain move. Otherwise one or two items are exchanged for one or two.
        """
        best_swap, best_gain = None, 0
        for total, outgoing in {0: (), **_subsets_by_total(sizes)}.items():
            gain = (self._totals >> total & (2 << free_space) - 1).bit_length() - 1
            if gain > best_gain:
                other_idx, incoming = next(
                    reversed(self._by_total[total + gain].items())
                )
                best_swap = (outgoing, incoming, other_idx)
                best_gain = gain
        return best_swap


def _subsets_by_total(sizes: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total reachable with one or two items to a subset with that total."""
    counts = Counter(sizes)
    equal_pairs = ((size, size) for size, n in counts.items() if n > 1)
    return {
        sum(items): items
        for items in (*combinations(counts, 2), *equal_pairs, *zip(counts))
    }


def _move_items(items: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
    target.extend(items)
