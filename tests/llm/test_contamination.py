"""Test benchmark contamination detection against a brute-force shingle containment check."""

import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.texts import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    random_text,
    apply_word_edits,
    shingles,
    table,
)
from waybill.llm.contamination import find_benchmark_items


def search(spark, rows, items, **options):
    benchmark_df = table(spark, items, "item_id long, text string")
    return find_benchmark_items(documents(spark, rows), benchmark_df, **options)


def brute_force(rows, items):
    for doc_id, text in get_texts_by_id(rows).items():
        doc_shingles = shingles(text)
        for item_id, item in set(items):
            item_shingles = shingles(item or "")
            if item_shingles and 100 * (
                overlap := len(item_shingles & doc_shingles)
            ) >= 75 * len(item_shingles):
                yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                    item_shingles
                )


@pytest.mark.parametrize("block_bytes", [1 << 20, 9_000])
def test_search_matches_brute_force(spark, block_bytes):
    rng = random.Random(4)
    items = [
        (n, random_text(rng, size))
        for n, size in enumerate([5, 6, 8, 12, 20, 40, 70, 300] * 4)
    ]
    texts = [
        f"{random_text(rng, rng.randrange(400))} {apply_word_edits(rng, item, num_edits)} {random_text(rng, 30)}"
        for _, item in items
        for num_edits in range(4)
    ]
    texts.append(
        f"{random_text(rng, 50_000)} {items[0][1].title()}\n{items[9][1]} {random_text(rng, 50_000)}"
    )
    # Cover an item split into two distant halves, and another with 3 of its 4 shingles present.
    words = items[7][1].split()
    texts.append(" ".join([*words[:150], random_text(rng, 5_000), *words[150:]]))
    texts += [
        items[2][1].rsplit(" ", 1)[0],
        "Two words",
        "more than just two words here",
    ]
    items += [items[3], (None, items[4][1]), (50, None), (51, " "), (52, "two words")]
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    expected = list(brute_force(rows, items))
    assert len(expected) > 60
    assert_rows_equal(search(spark, rows, items, block_bytes=block_bytes), expected)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "one two three four five")]).isEmpty()
    assert search(spark, [(1, None)], [(1, "one two three four five")]).isEmpty()
    assert search(spark, [(1, "one two three four five")], []).isEmpty()
