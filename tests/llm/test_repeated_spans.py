"""Test suffix sorting and substring deduplication against pure Python reference implementations."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.texts import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    random_text,
    apply_word_edits,
)
from waybill.llm import queries, suffix_array
from waybill.llm.repeated_spans import remove_repeated_spans
from waybill.llm.suffix_array import SuffixSorter


def sorted_suffixes(text: bytes) -> list[np.ndarray]:
    return list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(np.arange(len(text)))
    )


def brute_force(rows, length=50):
    seen = set()
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        duplicate_mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                duplicate_mask[pos : pos + length] = b"\1" * length
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 30, b"a", b"ab" * 20, b"\xff"]), max_size=25
    )
)
def test_sorts_suffixes_with_long_common_prefixes(parts):
    text = b"".join(parts)
    order = [pos for bucket in sorted_suffixes(text) for pos in bucket]
    assert order == sorted(range(len(text)), key=lambda pos: text[pos:])


def test_sorts_suffixes_in_bounded_buckets(monkeypatch):
    monkeypatch.setattr(suffix_array, "BUCKET_SUFFIXES", 100)
    text = random_text(random.Random(1), 100).encode() * 3
    buckets = sorted_suffixes(text)
    assert max(map(len, buckets)) < 120
    assert list(np.concatenate(buckets)) == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    "length, block_bytes", [(50, 1 << 20), (50, 2000), (9, 20_000)]
)
def test_removed_spans_match_brute_force(spark, length, block_bytes):
    rng = random.Random(2)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 30_000)
    rows = [
        (i, f"{random_text(rng, i % 9)}{passage}{random_text(rng, i % 7)}")
        for i in range(10, 130)
    ]
    rows += [
        (-5, long_text),
        (3, apply_word_edits(rng, long_text, 20)),
        (4, passage * 2),
    ]
    rows += [
        (200, "x" * 70_000),
        (201, "x" * 49),
        (202, "x" * 50),
        (203, "y" + "x" * 80_000),
    ]
    rows += [(204, "again " * 20_000), (205, "and " + "again " * 12_000 + "no more")]
    # A window must not match across the boundary between consecutive documents.
    halves = "0123456789" * 3, "ABCDEFGHIJ" * 3
    rows += [(210, halves[0]), (211, halves[1]), (212, "".join(halves))]
    rows += [
        (220, "é" * 30 + "è"),
        (221, "é" * 30 + "ê"),
        (222, "\0" * 60),
        (2**62, "\0" * 55),
    ]
    rows += make_edge_case_rows(300)
    result_df = remove_repeated_spans(documents(spark, rows), length, block_bytes)
    assert_rows_equal(result_df, brute_force(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert_rows_equal(remove_repeated_spans(documents(spark, rows)), brute_force(rows))


def test_query_reports_sizes_and_digests(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(docs.collect())
    ]
    assert_rows_equal(
        queries.suffix_array_dedup(spark, data_root / "sf0.001"), expected
    )
