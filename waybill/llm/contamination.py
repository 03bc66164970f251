"""Detect benchmark contamination in documents with MinHash containment search.

The Jaccard similarity of a short item and a long document is near 0 even if the document contains
the whole item, so plain MinHash cannot find it. As in LSH Ensemble (Zhu et al., 2016), sets are
partitioned by size, and each partition converts the containment threshold into its own Jaccard
threshold. Here the items are partitioned, and for each partition a document is split into windows
of about the items' size.

If a document contains a fraction t of an item's q shingles, contiguous or not, one hash function
gives the item and some window of w shingles the same MinHash value with probability at least
t * q / (q + w - 1). Each partition uses enough hash functions to make false negatives negligible.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from waybill.llm.arrays import (
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    runs,
)
from waybill.llm.corpus import select_document_texts
from waybill.llm.shingles import (
    FALSE_NEGATIVE_RATE,
    SHINGLE_WORDS,
    shingle_hash_sets,
    shingle_hashes,
    shingle_set,
)
from waybill.llm.tasks import Columns, map_slices, to_record_batch
from waybill.scratch import materialize

# The benchmark is indexed and broadcast in blocks of this size, with one document scan per block.
BLOCK_BYTES = 16 << 20
_INDEX_BYTES_PER_ITEM = 400


class _SizePartition:
    """The MinHash signatures of items that differ in size by less than a factor of two."""

    def __init__(self, items: np.ndarray, sets: Sequence[np.ndarray], min_percent: int):
        sizes = [len(sets[item]) for item in items]
        self._window = min(sizes)
        collision_prob = min(
            min_percent / 100 * self._window / (2 * self._window - 1), 0.5
        )
        num_hashes = math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob)
        )
        seeds = np.arange(1, num_hashes + 1, dtype=np.uint64)
        self._multipliers = mix64(seeds).astype(np.uint32) | 1
        hashes = np.concatenate([sets[item] for item in items]).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1]
        minhashes = np.array(
            [np.minimum.reduceat(hashes * m, starts) for m in self._multipliers]
        )
        self._items = items[np.argsort(minhashes)]
        self._minima = np.sort(minhashes)
        # Prefilter on the low bits of each function's MinHash values to skip most binary searches.
        self._occurs = np.zeros(
            (num_hashes, 1 << max(16, len(items).bit_length() + 2)), bool
        )
        np.put_along_axis(self._occurs, minhashes % self._occurs.shape[1], True, axis=1)

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item indices) for items that share a MinHash with a text's window."""
        window_counts = -(-np.diff(offsets) // self._window)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[rows] + self._window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        positions = np.minimum(
            starts + np.arange(self._window)[:, None], offsets[rows + 1] - 1
        )
        windows = hashes.astype(np.uint32)[positions]
        hits = []
        for hash_index, (multiplier, prefilter) in enumerate(
            zip(self._multipliers, self._occurs)
        ):
            minhashes = (windows * multiplier).min(axis=0)
            candidate_windows = np.flatnonzero(
                prefilter.take(minhashes & len(prefilter) - 1)
            )
            item_minhashes = self._minima[hash_index]
            lo, hi = (
                item_minhashes.searchsorted(minhashes[candidate_windows], side)
                for side in ("left", "right")
            )
            hit = np.stack(
                [
                    rows[candidate_windows],
                    lo + hash_index * len(item_minhashes),
                    hi - lo,
                ]
            )
            hits.append(hit[:, hi > lo])
        rows, lo, sizes = np.unique(np.hstack(hits), axis=1)
        for start, count in zip(*runs(run_start_mask(rows))):
            group = slice(start, start + count)
            yield rows[start], np.unique(
                self._items.ravel()[concat_ranges(lo[group], sizes[group])]
            )


class ContainmentIndex:
    """An index for finding the items whose containment in a text is at least ``min_percent``."""

    def __init__(self, texts: pa.Array, min_percent: int, shingle_words: int):
        self._texts = texts.cast(pa.binary()).to_pylist()
        self._percent = min_percent
        self._width = shingle_words
        sets = shingle_hash_sets(texts, shingle_words)
        size_classes = np.array([len(hashes).bit_length() for hashes in sets], int)
        self._partitions = [
            _SizePartition(
                np.flatnonzero(size_classes == size_class), sets, min_percent
            )
            for size_class in np.unique(size_classes[size_classes > 0])
        ]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield verified matches: text index, item index, and the shared and item shingle counts."""
        hashes, offsets = shingle_hashes(texts, self._width)
        for partition in self._partitions:
            for row, items in partition.candidates(hashes, offsets):
                doc_shingles = shingle_set(
                    texts[row].as_buffer().to_pybytes(), self._width
                )
                for item in items:
                    item_shingles = shingle_set(self._texts[item], self._width)
                    if 100 * (
                        overlap := len(item_shingles & doc_shingles)
                    ) >= self._percent * len(item_shingles):
                        yield row, item, overlap, len(item_shingles)


def _search_benchmark_block(
    texts: DataFrame, items: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    block = to_record_batch(items.toArrow())
    index = ContainmentIndex(block["text"], min_percent, shingle_words)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, block["item_id"])
    )

    def search_items(batch: pa.RecordBatch) -> Columns:
        index, item_ids = broadcast_index.value
        doc_indices, item_indices, *counts = (
            np.array([*index.search(batch["text"])], int).reshape(-1, 4).T
        )
        return batch["doc_id"].take(doc_indices), item_ids.take(item_indices), *counts

    schema = "doc_id long, item_id long, n_shared long, n_item_shingles long"
    matches = materialize(map_slices(texts, search_items, schema))
    broadcast_index.destroy()
    return matches


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 75,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match documents to benchmark items with a shingle containment of at least ``min_percent``.

    ``benchmark`` has an integer item_id and a text column. Returns doc_id, item_id, n_shared,
    n_item_shingles and their ratio, containment. Document text is never shuffled.

    Texts that are null or have no words match nothing, and long texts are never truncated. An item
    shorter than a shingle matches only documents consisting of exactly its words. Items are
    deduplicated, and an item without an id is reported with a null item_id. Documents with a null
    doc_id are dropped, and for duplicate doc_ids the text that sorts last is used. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    texts = select_document_texts(docs)
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _INDEX_BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    matches = [
        _search_benchmark_block(
            texts, items.filter(block_id == i), min_percent, shingle_words
        )
        for i in range(num_blocks)
    ]
    containment = col("n_shared") / col("n_item_shingles")
    return reduce(DataFrame.union, matches).withColumn("containment", containment)
