"""Word shingles, as hashes for candidate search and as text for exact verification.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words
than the shingle width produces a single shingle, and a text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from waybill.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5
# Maximum probability that a hash-based search misses a given pair at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-9


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of a text."""
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*[words[shift:] for shift in range(min(width, len(words)))]))
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle in order, and the offsets of each text's hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    is_word = vocabulary.astype(bool)[codes]
    rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
    word_counts = np.bincount(rows, minlength=len(texts))
    # Zero-pad each text so that no shingle extends into the next one.
    starts = sizes_to_offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_hashes[np.arange(len(rows)) + rows * width] = word_hashes[codes[is_word]]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + padded_hashes[
            shift : shift - width
        ]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(starts[:-1], sizes)]), sizes_to_offsets(sizes)


def shingle_hash_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    hashes, offsets = shingle_hashes(texts, width)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]
