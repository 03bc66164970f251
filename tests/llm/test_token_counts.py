"""Test token counts against the Hugging Face Tokenizers and SentencePiece unigram models."""

import random
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.compare import assert_rows_equal, get_query_plan
from tests.llm.texts import documents, make_edge_case_rows, random_text
from waybill.llm.corpus import resolve_tokenizer_path
from waybill.llm.token_counts import UnigramCounter, with_token_counts

MODEL = "piece_bpe_32k.model"
PIECES = st.text("abé▁", min_size=1, max_size=4)


def unigram_tokenizer(scores: dict, byte_fallback: bool) -> Tokenizer:
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    vocabulary = [*((piece, 0.0) for piece in special_tokens), *scores.items()]
    return Tokenizer(Unigram(vocabulary, 0, byte_fallback))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(PIECES, st.sampled_from([-1.0, -2.0, -3.0, -25.0]), min_size=1),
    st.lists(st.text("abé▁x中", max_size=25), min_size=1, max_size=8),
    st.booleans(),
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    tokenizer = unigram_tokenizer(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
    assert list(counts) == [len(tokenizer.encode(text)) for text in texts]


def test_counts_match_both_libraries_on_real_vocabulary():
    # Appending these four bytes sets the SentencePiece model type to unigram.
    unigram_proto = (
        Path(resolve_tokenizer_path(MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    model = SentencePieceProcessor(model_proto=unigram_proto)
    scores = {model.id_to_piece(n): model.get_score(n) for n in range(259, len(model))}
    rng = random.Random(8)
    tokenizer = unigram_tokenizer(scores, True)
    texts = [random_text(rng, size) for size in range(100)] + [
        "Tokens,  counted.\nTwice\tover 2🦩"
    ]
    counts = UnigramCounter.from_sentencepiece(resolve_tokenizer_path(MODEL)).count(
        pa.array(texts)
    )
    best_paths = [tokenizer.encode(model.normalize(text)).tokens for text in texts]
    assert list(counts) == [len(pieces) for pieces in best_paths]

    def score_path(pieces) -> float:
        return sum(scores.get(piece, 0) for piece in pieces)

    # SentencePiece sums scores in single precision, so it occasionally misses the best path.
    results = zip(model.encode(texts, out_type=str), best_paths, counts)
    matches = [
        len(sp_path) == count
        for sp_path, best_path, count in results
        if score_path(sp_path) == score_path(best_path)
    ]
    assert len(matches) > 60 and all(matches)


def test_counts_tokens_for_every_row_without_shuffle(spark):
    scores = {"a": -2.0, "aa": -4.0, "e": -1.0, "▁": -1.0, "▁t": -1.5, "ext": -3.0}
    rows = [*make_edge_case_rows(0), (9, "a" * 200_001), (10, "a text " * 50_000)]
    counter = UnigramCounter(scores, False)
    tokenizer = unigram_tokenizer(scores, False)
    counts_df = with_token_counts(documents(spark, rows), counter, "count")
    expected = [
        (doc_id, len(tokenizer.encode((text or "").replace(" ", "▁"))))
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "count"), expected)
    assert "Exchange" not in get_query_plan(counts_df)
    assert with_token_counts(documents(spark, []), counter).collect() == []
