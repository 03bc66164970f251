"""Test token IDs against the reference tokenizer, and packing with invariants and a round trip."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.texts import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from waybill.llm.corpus import resolve_tokenizer_path
from waybill.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from waybill.llm.packing_plan import Pattern, best_fit_decreasing, plan_sequences
from waybill.llm.token_ids import Encoder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WHITESPACE = [*" \n\t\r\x1c\x85\xa0\u2003\u3000", "  ", "\n\n"]
EDGE_CASE_STRINGS = [*WHITESPACE, *".,'aZéíß×中😀1", "'s", "the", "<|endoftext|>"]


def count_sequences(patterns) -> int:
    return sum(pattern.copies for pattern in patterns)


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(resolve_tokenizer_path(name))
    for batch_size in (1, 3000, 3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                list(ids[start:end])
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_uses_each_piece_once_and_best_fit_matches_reference(counts):
    patterns = plan_sequences(counts, 40)
    assert all(sum(lengths) <= 40 for lengths, _ in patterns)
    assert (
        Counter(n for lengths, copies in patterns for n in lengths * copies) == counts
    )
    expected_free_space = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if (
            space := min(
                (space for space in expected_free_space if space >= length), default=40
            )
        ) < 40:
            expected_free_space.remove(space)
        expected_free_space.append(space - length)
    free_space = [
        40 - sum(lengths)
        for lengths, copies in best_fit_decreasing(counts, 40)
        for _ in range(copies)
    ]
    assert sorted(free_space) == sorted(expected_free_space)


@pytest.mark.parametrize("lengths", [(40, 31, 29), (41, 29, 17, 13)])
def test_exact_fit_uses_fewer_sequences_than_best_fit(lengths):
    counts = dict.fromkeys(lengths, 10**12)
    assert plan_sequences(counts, 100) == [Pattern(lengths, 10**12)]
    assert count_sequences(best_fit_decreasing(counts, 100)) > 10**12


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(7)
    rows = [
        (n, random_text(rng, rng.randrange(60))) for n in range(300)
    ] + make_edge_case_rows(400)
    rows += [
        (300, random_text(rng, 20_000)),
        (301, " a" * 63),
        (302, " a" * 64),
        (303, " a" * 127),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), 64
        ),
        64,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    tokens_by_doc = {}
    for piece in sorted(packed_df.collect()):
        ids = tokens_by_doc.setdefault(piece.doc_id, [])
        assert piece.start == len(ids) and (piece.piece == 0 or piece.length == 64)
        ids += list(sequences[piece.sequence_id][piece.offset :][: piece.length])
    encode = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)).encode
    assert tokens_by_doc == {
        doc_id: encode(text).ids + [2] for doc_id, text in get_texts_by_id(rows).items()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.005 * sum(map(len, tokens_by_doc.values())) / 64


def test_edge_case_pieces_and_empty_tables(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, piece int, length long")
    )
    packed_df = pack_pieces(pieces_df, 10).select(
        "doc_id", "sequence_id", "offset", "row"
    )
    expected = [
        (1, 1, 0),
        (1, 1, 5),
        (None, 0, 0),
        *[(n, None, None) for n in (2, 3, 4)],
    ]
    assert_rows_equal(packed_df, [(*row, "extra") for row in expected])
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
        )
    ).isEmpty()
