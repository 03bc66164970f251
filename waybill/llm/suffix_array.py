"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Only
suffixes whose position modulo PERIOD is in DIFFERENCE_COVER are ranked in advance. For any two
positions, some offset below PERIOD shifts both onto sampled positions, so suffixes that match up to
that offset can be compared by two precomputed ranks, regardless of their common prefix length. The
suffix array can then be generated one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from waybill.llm.arrays import run_start_mask, duplicate_run_mask, runs, stable_argsort

# A perfect difference cover: every residue modulo 13 is the difference of two of its members.
PERIOD = 13
DIFFERENCE_COVER = (0, 1, 3, 9)
BUCKET_SUFFIXES = 1 << 15

_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SAMPLED_AFTER = np.array([np.roll(_IS_SAMPLED, -residue) for residue in range(PERIOD)])
# For each pair of residues, the smallest offset that shifts both into the cover.
_STEPS = np.argmax(_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :], axis=2)
_DIGIT_BYTES = 5


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte block."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        padded = np.concatenate([data, np.zeros(PERIOD + 8, np.uint8)])
        # Read eight bytes at each position as a big-endian integer, preserving lexicographic order.
        self._words = np.ndarray(self._size + PERIOD, ">u8", padded, strides=1).astype(
            np.uint64
        )
        self._ranks = self._rank_sample()

    def sorted_buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the positions in suffix order, one bucket at a time.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefixes = self._words[positions]
        splitters = np.sort(prefixes)[BUCKET_SUFFIXES::BUCKET_SUFFIXES]
        bucket_ids = np.searchsorted(splitters, prefixes, "right")
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._break_ties(
                *self._sort_by_period(positions[bucket_ids == bucket_id])
            )

    def prefix_changes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes that differ from the previous one within ``length`` bytes (minimum 8)."""
        offsets = [*range(0, length - 8, 8), length - 8]
        return run_start_mask(*[self._words[offset:][suffixes] for offset in offsets])

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Radix sort on the first PERIOD bytes and flag the start of each group of ties."""
        for offset in reversed(range(0, PERIOD, _DIGIT_BYTES)):
            unused_bits = 8 * (8 - min(_DIGIT_BYTES, PERIOD - offset))
            positions = positions[
                stable_argsort(self._words[offset:][positions] >> unused_bits)
            ]
        return positions, self.prefix_changes(positions, PERIOD)

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only needs sampled positions."""
        size = self._size
        sample, is_run_start = self._sort_by_period(
            np.flatnonzero(_IS_SAMPLED[np.arange(size) % PERIOD])
        )
        # Ranks decrease past the end of the data, so the shorter of two tied suffixes sorts first.
        ranks = size - 1 - np.arange(size + PERIOD, dtype=np.int32)
        indices = np.arange(len(sample))
        prefix_length = PERIOD
        while len(sample):
            run_starts, run_lengths = runs(is_run_start)
            ranks[sample] = np.repeat(indices[run_starts], run_lengths)
            is_tied = duplicate_run_mask(is_run_start)
            sample = sample[is_tied]
            indices = indices[is_tied]
            shifted = sample + prefix_length
            next_ranks = np.where(
                shifted < size,
                size + ranks[np.minimum(shifted, size)],
                size - 1 - sample,
            )
            keys = ranks[sample].astype(np.int64) * 2 * size + next_ranks
            order = stable_argsort(keys)
            sample = sample[order]
            is_run_start = run_start_mask(keys[order])
            prefix_length = 2 * prefix_length
        return ranks

    def _break_ties(self, suffixes: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Quicksort all groups of ties at once, comparing by the sampled suffix ranks."""
        indices = np.arange(len(suffixes))
        while (is_tied := duplicate_run_mask(is_run_start)).any():
            indices = indices[is_tied]
            tied_suffixes = suffixes[indices]
            run_starts, run_lengths = runs(is_run_start[is_tied])
            pivots = np.repeat(
                tied_suffixes[run_starts + run_lengths // 2], run_lengths
            )
            offsets = _STEPS[tied_suffixes % PERIOD, pivots % PERIOD]
            signs = np.sign(
                self._ranks[tied_suffixes + offsets] - self._ranks[pivots + offsets]
            )
            keys = np.repeat(3 * run_starts + 1, run_lengths) + signs
            order = stable_argsort(keys)
            suffixes[indices], is_run_start = tied_suffixes[order], run_start_mask(
                keys[order]
            )
        return suffixes
