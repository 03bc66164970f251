"""Bloom filter cascade for exact set membership using a few bits per key.

Based on Larisch et al., "CRLite" (2017). The first Bloom filter contains the member keys. The
second contains the first's false positives, the third contains the members that are false positives
of the second, and so on until none remain. Lookups are exact for every key in the universe that the
cascade was built for. Keys outside it may be false positives.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or
from xxhash import xxh3_64_intdigest

from waybill.llm.arrays import mix64
from waybill.llm.tasks import Batches, Columns, reduce_slices, map_slices
from waybill.scratch import materialize, scratch_scope

# Hash probes per level after the first, for a false positive rate of 0.5 ** LEVEL_PROBES.
LEVEL_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, seeded per level so that hash collisions are independent across levels."""

    words: np.ndarray
    probes: int
    seed: int

    def _places(self, keys: pa.Array):
        key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(partial(xxh3_64_intdigest, seed=self.seed), key_bytes), np.uint64
        )
        for probe in range(self.probes):
            bits = mix64(hashes + np.uint64(probe))
            yield (bits >> 6) % len(self.words), np.uint64(1) << (bits & 63)

    def accepts(self, keys: pa.Array) -> np.ndarray:
        return np.all(
            [self.words[index] & mask != 0 for index, mask in self._places(keys)],
            axis=0,
        )

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, probes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter sized for ``num_keys``. Per-task bitsets are ORed together in a shuffle."""
        num_words = math.ceil(num_keys * probes / math.log(2) / 64)

        def set_bits(batches: Batches) -> Columns:
            local_filter = cls(np.zeros(num_words, np.uint64), probes, seed)
            for batch in batches:
                for index, mask in local_filter._places(batch["key"]):
                    np.bitwise_or.at(local_filter.words, index, mask)
            indices = np.flatnonzero(local_filter.words)
            return indices, local_filter.words[indices].view(np.int64)

        partial_bitsets = reduce_slices(keys, set_bits, "word long, bits long")
        indices, bits = (
            partial_bitsets.groupBy("word").agg(bit_or("bits")).toArrow().columns
        )
        words = np.zeros(num_words, np.uint64)
        words[indices.to_numpy()] = bits.to_numpy().view(np.uint64)
        return cls(words, probes, seed)

    def accepted(self, keys: DataFrame) -> DataFrame:
        broadcast_filter = keys.sparkSession.sparkContext.broadcast(self)

        def probe(batch: pa.RecordBatch) -> Columns:
            return [batch["key"].filter(broadcast_filter.value.accepts(batch["key"]))]

        return map_slices(keys, probe, "key string")


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters: the member keys, then each previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames that each have a single non-null ``key`` column.

        Only ``universe`` may contain duplicates. The first level is sized to yield fewer false
        positives than there are members, so the cascade grows linearly with the member count and
        only logarithmically with the universe size.
        """
        levels, included, excluded = [], members, universe
        with scratch_scope():
            while num_keys := included.count():
                probes = (
                    LEVEL_PROBES
                    if levels
                    else (universe_size // num_keys).bit_length() + 1
                )
                level = BloomFilter.of(included, num_keys, probes, seed=len(levels))
                accepted = level.accepted(excluded)
                false_positives = accepted if levels else accepted.subtract(members)
                included, excluded = materialize(false_positives), included
                levels.append(level)
        return cls(tuple(levels))

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. Members pass an odd number of levels before any rejection."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.accepts(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member
