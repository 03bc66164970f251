"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.texts import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    random_text,
    apply_word_edits,
    shingles,
)
from waybill.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from waybill.llm.shingles import shingle_hash_sets, shingle_set


def brute_force(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if not set_a.isdisjoint(set_b) and 100 * len(set_a & set_b) >= 75 * len(
            set_a | set_b
        ):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


def test_hashed_and_raw_shingles_match_reference():
    texts = ["", " \t", "A b", "a  B\n", "É é", "a b c d e", "a b a b a b a b"]
    texts += ["a\xa0b\x1cc\x0bd", None]
    hash_sets = shingle_hash_sets(pa.array(texts), 5)
    assert [len(hashes) for hashes in hash_sets] == [
        len(shingles(text or "")) for text in texts
    ]
    assert list(hash_sets[2]) == list(hash_sets[3])
    for text in texts[:-1]:
        assert shingle_set(text.encode(), 5) == {
            " ".join(s).encode() for s in shingles(text)
        }


def test_min_overlap_is_exact_for_small_sets_and_about_half_for_large_sets():
    assert list(
        SimilarityConfig().least_overlap(np.array([1, 4, 96, 128, 10**6]))
    ) == [1, 3, 72, 86, 64]


@pytest.mark.parametrize("block_shingles", [10**7, 8_000])
def test_clusters_match_brute_force(spark, block_shingles):
    rng = random.Random(3)
    template, passage, long_text, chain_text = (
        random_text(rng, size) for size in (150, 60, 30_000, 200)
    )
    # Copies near the similarity threshold produce outliers that match few or no cluster members.
    texts = [apply_word_edits(rng, template, rng.randint(1, 5)) for _ in range(90)]
    texts += [f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(50)]
    texts += [chain_text := apply_word_edits(rng, chain_text, 4) for _ in range(25)]
    texts += [
        long_text,
        apply_word_edits(rng, long_text, 700),
        apply_word_edits(rng, long_text, 1200),
    ]
    texts += ["Same words"] * 20 + ["same\tWORDS ", "same words too", "", ""]
    # A Jaccard similarity of 3/4 exactly meets the threshold; 5/7 falls below it.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10 11",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -3), *make_edge_case_rows(1000)]
    clusters_df = near_duplicate_classes(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_rows_equal(clusters_df, brute_force(rows))


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
