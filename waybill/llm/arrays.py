"""Array idioms shared by the code that runs inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 over the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which each begins and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of text_bytes. The values share the memory of data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_into_words(
    data: np.ndarray, offsets: np.ndarray, cuts
) -> tuple[pa.Array, np.ndarray]:
    """Cut texts further, between characters. Also returns the offsets of each text's words."""
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[offsets] = is_bound[cuts] = True
    bounds = np.flatnonzero(is_bound)
    return split_bytes(data, bounds).view(pa.large_string()), bounds.searchsorted(
        offsets
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and at each that differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs that begin wherever heads is true."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def duplicate_run_mask(heads: np.ndarray) -> np.ndarray:
    """True for the members of every run that is longer than one."""
    return ~(heads & np.append(heads[1:], True))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers.

    Where a key and its index fit one word together, sorting those words is several times faster.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (64 - bits):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((1 << bits) - 1)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit words: the finalizer of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class WordCache:
    """Applies a costly function of an array of words only to the words that it has not seen.

    It stops remembering at max_bytes. Frequent words come early, so little speed is lost by that.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: tuple[pa.Array, pa.Array] | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        seen, values = self._known or (distinct[:0], self._compute(distinct[:0]))
        places = pc.index_in(seen, distinct).fill_null(-1).to_numpy()
        slots = np.full(len(distinct), -1, np.int32)
        slots[places[places >= 0]] = np.flatnonzero(places >= 0)
        unseen = distinct.filter(slots < 0)
        slots[slots < 0] = len(seen) + np.arange(len(unseen))
        values = pa.concat_arrays([values, self._compute(unseen)])
        if seen.nbytes + unseen.nbytes + values.nbytes <= self._max_bytes:
            self._known = pa.concat_arrays([seen, unseen]), values
        return values.take(slots).take(coded.indices)
