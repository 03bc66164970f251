"""Near-duplicate document detection using bottom-k MinHash.

A document's sketch is its k smallest shingle hashes under a single hash function. The k smallest
values across two sketches form the sketch of the union, which is a uniform sample of that union.
The fraction of those values present in both documents estimates their Jaccard similarity.

1. Deduplicate documents with identical shingle sets, keeping the lowest doc_id.
2. Build an inverted index on sketch values. Similar documents share enough values that each can
   skip its most frequent ones (prefix filtering), which keeps boilerplate out of the posting lists.
3. Merge posting lists with the same minimum doc_id into a *candidate group*, and split each group
   into *tiles* of bounded size. Within a tile, count overlaps, filter by estimated similarity and
   verify against the actual shingles. Each tile emits only the edges of a spanning forest.
4. Step 3 connects a large cluster of near duplicates in linear time. Compare any documents left
   outside a group's largest component with the rest of the group, so that no edge is missed.
"""

import math
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from waybill.llm.arrays import concat_ranges
from waybill.llm.corpus import join_results, select_document_texts, join_sparse_results
from waybill.llm.shingles import (
    FALSE_NEGATIVE_RATE,
    SHINGLE_WORDS,
    shingle_hash_sets,
    shingle_set,
)
from waybill.llm.tasks import Columns, map_groups, map_slices
from waybill.operators.components import connected_components
from waybill.operators.joins import lookup_join
from waybill.scratch import materialize, stores_result

# Target number of shingles per block of a candidate group. A tile contains one or two blocks.
BLOCK_SHINGLES = 200_000
# Minimum document weight, in shingles. This also bounds the number of documents per block.
_MIN_WEIGHT = 1_000
_PADDING = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle width and sketch size for near-duplicate matching."""

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    sketch_size: int = 128

    @cached_property
    def _likely_overlap(self) -> int:
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return max(
            1, sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum number of union sketch values a match must share.

        The bound always holds for small sets. For large sets it fails with probability at most
        FALSE_NEGATIVE_RATE.
        """
        max_unshared = sizes * (100 - self.percent) // self.percent
        sketch_bound = np.maximum(self.sketch_size - max_unshared, self._likely_overlap)
        return np.minimum(-(-sizes * self.percent // 100), sketch_bound)

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        hash_sets = shingle_hash_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(hashes) for hashes in hash_sets])
        return (
            batch["doc_id"],
            sizes,
            similarity.least_overlap(sizes),
            [xxh3_128_digest(hashes) if len(hashes) else None for hashes in hash_sets],
            [hashes[: similarity.sketch_size].view(np.int64) for hashes in hash_sets],
        )

    schema = (
        "doc_id long, n_shingles long, needed int, digest binary, sketch array<long>"
    )
    return map_slices(texts, sketch_batch, schema)


@stores_result
def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return the ``head`` (minimum doc_id) of every posting list that each document must probe."""
    postings = sketches.select("doc_id", explode("sketch").alias("value"))
    stats = postings.groupBy("value").agg(
        count("*").alias("size"), F.min("doc_id").alias("head")
    )
    shared_postings = lookup_join(
        postings, materialize(stats.filter("size > 1")), "value", "inner"
    )
    rarest_first = sort_array(collect_list(struct("size", "value", "head")))
    lists_by_doc = shared_postings.groupBy("doc_id").agg(rarest_first.alias("lists"))
    prefix = F.slice(
        "lists.head", 1, greatest(size("lists") - col("needed") + 1, lit(0))
    )
    return lists_by_doc.join(sketches, "doc_id").select(
        "doc_id",
        greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight"),
        explode(array_distinct(prefix)).alias("head"),
    )


def _count_shared_in_union(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count the union sketch values that each candidate sketch shares with ``sketch``."""
    merged = np.sort(np.hstack([candidates, np.broadcast_to(sketch, candidates.shape)]))
    is_duplicate = merged[:, 1:] == merged[:, :-1]
    in_union = np.cumsum(~is_duplicate, axis=1) < len(sketch)
    return (is_duplicate & in_union & (merged[:, 1:] != _PADDING)).sum(axis=1)


def _merge_labels(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    """Match a tile's probes to its targets and return each document's minimum connected label."""
    hash_sets = shingle_hash_sets(tile["text"], similarity.shingle_words)
    min_overlaps = similarity.least_overlap(
        np.array([len(hashes) for hashes in hash_sets])
    )
    k = similarity.sketch_size
    sketches = np.full((len(tile), k), _PADDING)
    for sketch, hashes in zip(sketches, hash_sets):
        sketch[: len(hashes)] = hashes[:k]
    order = np.argsort(sketches, axis=None)
    index_keys = sketches.ravel()[order]
    index_rows = order // k

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return shingle_set(
            tile["text"][row].as_buffer().to_pybytes(), similarity.shingle_words
        )

    labels = tile["label"].to_numpy().copy()
    is_target = tile["is_target"].to_numpy(zero_copy_only=False)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy(zero_copy_only=False)):
        is_target[probe] = False
        is_candidate = is_target & (labels != labels[probe])
        if not is_candidate.any():
            continue
        starts, ends = (
            index_keys.searchsorted(hash_sets[probe][:k], s) for s in ("left", "right")
        )
        overlaps = np.bincount(
            index_rows[concat_ranges(starts, ends - starts)], minlength=len(tile)
        )
        required = np.maximum(min_overlaps, min_overlaps[probe])
        rows = np.flatnonzero(is_candidate & (overlaps >= required))
        for row in rows[
            _count_shared_in_union(sketches[probe], sketches[rows]) >= required[rows]
        ]:
            low, high = sorted((labels[probe], labels[row]))
            if low != high and similarity.links(get_shingles(probe), get_shingles(row)):
                labels[labels == high] = low
    return labels


def _find_connected_components(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match documents within each tile and map each label to the minimum in its component."""

    def find_edges(tile: pa.RecordBatch) -> Columns:
        old_labels = tile["label"].to_numpy()
        new_labels = _merge_labels(tile, similarity)
        return (
            old_labels[old_labels != new_labels],
            new_labels[old_labels != new_labels],
        )

    tiles = join_results(texts, assignments).groupBy("head", "tile")
    return connected_components(
        map_groups(tiles, find_edges, "label long, linked long")
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "label"), "label")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _hash_to_block(num_blocks: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("head", "doc_id", lit(seed)), num_blocks)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to two blocks, so that matches can connect across a group's blocks."""
    return members.select(
        "head",
        explode(
            array_distinct(array(_hash_to_block("blocks"), _hash_to_block("blocks", 1)))
        ).alias("tile"),
        "doc_id",
        col("doc_id").alias("label"),
        lit(True).alias("is_probe"),
        lit(True).alias("is_target"),
    )


def _assign_remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each residual block (members outside the largest component) with all group blocks."""
    weights = members.groupBy("head", "label").agg(F.sum("weight").alias("weight"))
    layout = weights.groupBy("head").agg(
        max_by("label", struct("weight", "label")).alias("main"),
        ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    num_residual = col("stray_blocks")
    own = col("own")
    other = col("other")
    is_residual = col("label") != col("main")
    num_blocks = num_residual + col("main_blocks")
    # Residual blocks are numbered before the blocks of the largest component.
    own_block = when(is_residual, _hash_to_block(num_residual)).otherwise(
        num_residual + _hash_to_block("main_blocks")
    )
    other_blocks = sequence(
        lit(0), when(is_residual, num_blocks).otherwise(num_residual) - 1
    )
    paired = lookup_join(members, layout.filter(num_residual > 0), "head", "inner")
    paired = paired.withColumn("own", own_block).withColumn(
        "other", explode(other_blocks)
    )
    return paired.select(
        "head",
        (least(own, other) * num_blocks + greatest(own, other)).alias("tile"),
        "doc_id",
        "label",
        (own <= other).alias("is_probe"),
        (own >= other).alias("is_target"),
    )


@stores_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Returns one row per document with doc_id, n_shingles, component_id (the minimum doc_id in its
    cluster) and ``kept``, which is true when doc_id equals component_id. The similarity threshold
    is inclusive.

    Texts that are null or have no words never match, and long texts are not truncated. Rows with a
    null doc_id are dropped, and duplicate doc_ids resolve to the maximum text. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = select_document_texts(docs)
    sketches = materialize(_compute_sketches(texts, similarity))
    canonical = (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("label"))
    )
    members = _find_candidate_groups(
        join_results(sketches, canonical.select(col("label").alias("doc_id")))
    )
    group_sizes = members.groupBy("head").agg(
        count("*").alias("size"), ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    members = materialize(
        lookup_join(members, group_sizes.filter("size > 1"), "head", "inner")
    )
    texts = materialize(join_sparse_results(texts, members.select("doc_id").distinct()))

    label_mappings = [
        _find_connected_components(_assign_initial_tiles(members), texts, similarity)
    ]
    multi_block = members.filter("blocks > 1").withColumn("label", col("doc_id"))
    if not multi_block.isEmpty():
        assignments = _assign_remaining_tiles(
            materialize(_relabel(multi_block, label_mappings[0])), block_shingles
        )
        label_mappings.append(
            _find_connected_components(assignments, texts, similarity)
        )

    clusters = lookup_join(
        sketches.select("doc_id", "n_shingles", "digest"), canonical, "digest"
    )
    clusters = clusters.withColumn("label", coalesce("label", "doc_id"))
    for components in label_mappings:
        clusters = _relabel(clusters, components)
    return clusters.selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id = label AS kept"
    )
