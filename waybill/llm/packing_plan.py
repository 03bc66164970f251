"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Pieces of equal length are interchangeable, so plan size and planning time depend on the sequence
capacity rather than the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """The ordered piece lengths in a sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    copies: int


class _SubsetSumIndex:
    """A hash index from a target sum to combinations of one, two or three available lengths.

    Each sum is indexed lazily on first lookup, and exhausted lengths are pruned from its entry.
    """

    def __init__(self, remaining: Counter):
        self._stock = remaining
        self._pairs: dict[int, list[tuple[int, int]]] = {}

    def _pairs_of(self, total: int) -> list[tuple[int, int]]:
        """Return the pairs that sum to total. The last is the most balanced one still available."""
        remaining = self._stock
        if total not in self._pairs:
            shorter = (
                n
                for n in range(1, total // 2 + 1)
                if remaining[n] and remaining[total - n]
            )
            self._pairs[total] = [(total - n, n) for n in shorter]
        pairs = self._pairs[total]
        while pairs and not all(remaining[length] for length in pairs[-1]):
            pairs.pop()
        return pairs

    def singles(self, total: int) -> Iterator[tuple[int, ...]]:
        yield (total,) if total else ()

    def pairs(self, total: int) -> Iterator[tuple[int, ...]]:
        """Return the most balanced pairs first, saving short pieces for gaps that need them."""
        return reversed(self._pairs_of(total))

    def triples(self, total: int) -> Iterator[tuple[int, ...]]:
        for shortest in range(total // 3, 0, -1):
            for pair in self.pairs(total - shortest) if self._stock[shortest] else ():
                if pair[1] < shortest or not self._stock[shortest]:
                    break
                yield *pair, shortest


def _find_exact_fit_patterns(
    remaining: Counter, capacity: int, find_complements: Callable
) -> Iterator[Pattern]:
    """Yield exact-fit patterns, longest piece first, subtracting their pieces from remaining."""
    for longest in sorted(+remaining, reverse=True):
        for complement in find_complements(capacity - longest):
            if not remaining[longest]:
                break
            required = Counter((longest, *complement))
            if copies := min(
                remaining[length] // count for length, count in required.items()
            ):
                remaining.subtract(
                    {length: count * copies for length, count in required.items()}
                )
                yield Pattern((longest, *complement), copies)


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Run best-fit decreasing bin packing, updating sequences with the same pattern in bulk."""
    bins: list[tuple[int, Pattern]] = []
    for length, unplaced in sorted(length_counts.items(), reverse=True):
        while unplaced:
            best_fit = bisect_left(bins, (length,))
            is_new = best_fit == len(bins)
            space, pattern = (
                (capacity, Pattern((), unplaced)) if is_new else bins.pop(best_fit)
            )
            per_bin = min(space // length, unplaced)
            bins_used = min(pattern.copies, unplaced // per_bin)
            extended = Pattern(pattern.lengths + (length,) * per_bin, bins_used)
            insort(bins, (space - per_bin * length, extended))
            if not is_new and bins_used < pattern.copies:
                insort(
                    bins, (space, Pattern(pattern.lengths, pattern.copies - bins_used))
                )
            unplaced -= bins_used * per_bin
    return [pattern for _, pattern in bins]


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns covering all pieces, using exact fits first and best fit for the rest.

    Gaps are filled with one piece, then two, then three. The first pass never increases the
    sequence count. Later passes may consume short pieces needed elsewhere, so they are discarded
    if they result in more sequences.
    """
    remaining = Counter(length_counts)
    exact_fits = []
    plans = []
    index = _SubsetSumIndex(remaining)
    for find_complements in (index.singles, index.pairs, index.triples):
        exact_fits += _find_exact_fit_patterns(remaining, capacity, find_complements)
        plans.append(exact_fits + best_fit_decreasing(remaining, capacity))
    return min(
        reversed(plans), key=lambda plan: sum(pattern.copies for pattern in plan)
    )
