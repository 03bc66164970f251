"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character, and the Viterbi recurrence
tracks only the best score and that path's token count. The rules follow the unigram models of
SentencePiece and ``tokenizers``, with scores accumulated in double precision as in the latter:

* Ties between paths are broken in favor of the longest final piece.
* A character with no single-character piece may be treated as unknown, scoring the vocabulary's
  minimum score minus 10.
* A run of unknown characters counts as one token, or as one token per byte with byte fallback.
"""

import math
from collections import deque
from collections.abc import Callable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from waybill.llm.arrays import (
    WordCache,
    split_into_words,
    sizes_to_offsets,
    flatten_text_bytes,
)
from waybill.llm.corpus import sanitize_utf8
from waybill.llm.tasks import map_values

UNKNOWN_PENALTY = 10.0
# Represents a space in the vocabulary.
_WORD_BOUNDARY_MARKER = "▁"


class UnigramCounter:
    """Normalizes text and counts its tokens using a vocabulary of scored pieces."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        self._scores = {
            piece.replace(_WORD_BOUNDARY_MARKER, " "): score
            for piece, score in scores.items()
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._byte_fallback = byte_fallback
        self._normalize = normalize

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramCounter":
        """Load the non-special pieces, scores and normalizer of a SentencePiece model."""
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(len(model))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)), model.normalize)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs always split by a token boundary, indexed by ``left << 8 | right``."""
        is_piece = np.array(
            [byte < 0x80 and chr(byte) in self._scores for byte in range(256)]
        )
        separable = is_piece[:, None] | is_piece[None, :]
        for piece in self._scores:
            piece_bytes = np.frombuffer(piece.encode(), np.uint8)
            separable[piece_bytes[:-1], piece_bytes[1:]] = False
        return separable.ravel()

    @cached_property
    def _counts_of(self) -> WordCache:
        def count_word_tokens(words: pa.Array) -> pa.Array:
            return pa.array(
                map(self._viterbi, words.to_numpy(zero_copy_only=False)), pa.int32()
            )

        return WordCache(count_word_tokens)

    def _viterbi(self, word: str) -> int:
        scores = deque([0.0], self._longest)
        counts = deque([0], self._longest)
        prev_unknown = False
        matches = self._automaton.iter(word)
        sentinel = (-1, (0, 0.0))
        end, (length, score) = next(matches, sentinel)
        for position, character in enumerate(word):
            best_score, is_known = -math.inf, False
            # Matches with the same end position are returned longest first.
            while end == position:
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
                is_known = length == 1
                end, (length, score) = next(matches, sentinel)
            is_unknown = not is_known and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                char_bytes = character.replace(" ", _WORD_BOUNDARY_MARKER).encode()
                increment = len(char_bytes) if self._byte_fallback else not prev_unknown
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + increment
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count each text's tokens, splitting it into words at boundaries no piece can span."""
        normalized = [
            self._normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_text_bytes(pa.array(normalized, pa.large_string()))
        split_points = (
            np.flatnonzero(self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]])
            + 1
        )
        words, word_offsets = split_into_words(data, offsets, split_points)
        return np.diff(
            sizes_to_offsets(self._counts_of(words).to_numpy())[word_offsets]
        )


def with_token_counts(
    docs: DataFrame, counter: UnigramCounter, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each row's text, without a shuffle.

    Null or empty text has zero tokens, and long text is never truncated. Rows are processed
    independently, so duplicates and nulls in other columns have no effect. An existing
    ``output_col`` is replaced and other columns are preserved. Empty input gives empty output.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        return broadcast_counter.value.count(texts)

    counts = map_values(docs.sparkSession, sanitize_utf8("text"), count_tokens, "long")
    return docs.withColumn(output_col, counts)
