"""Token id encoding with a ``tokenizers`` file, cached so each distinct word is encoded once."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.arrays import (
    WordCache,
    split_into_words,
    sizes_to_offsets,
    flatten_text_bytes,
)

_WORDS_PER_CALL = 256
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]*$"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)
]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer splits regardless of context.

    These are spaces or line feeds after a non-whitespace character, and commas or periods after
    an ASCII letter.
    """
    positions = np.flatnonzero(np.any([data == byte for byte in b" \n,."], axis=0))
    prev1, prev2 = (data.take(positions - lag, mode="wrap") for lag in (1, 2))
    # Characters with a UTF-8 lead byte from C3 to DF are never whitespace.
    after_non_whitespace = (prev1 > 0x20) & (prev1 < 0x7F) | (prev2 >= 0xC3) & (
        prev2 <= 0xDF
    )
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    return positions[
        np.where(data[positions] <= ord(" "), after_non_whitespace, after_letter)
    ]


def _supports_word_splitting(config: dict) -> bool:
    """Check whether splitting the input at safe split points leaves the token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel":
        return False
    for token in config["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        has_conflict = len(_find_safe_split_points(token_bytes)) or re.match(
            _SIMPLE_WORD_PATTERN, token["content"]
        )
        if has_conflict or token["lstrip"] or token["rstrip"]:
            return False
    return (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )


def _encode_simple(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    """Encode simple words by calling the model directly, which is twice as fast."""
    tokenize = tokenizer.model.tokenize
    ids, offsets = [], [0]
    for word in words:
        byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        ids += [token.id for token in tokenize(byte_level_word)]
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))


def _encode_general(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    ids = []
    token_counts = np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        np.add.at(token_counts[start:], encoding.word_ids, 1)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(token_counts), np.array(ids, np.uint32)
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read at construction time, so executors do not need access to it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _supports_word_splitting(json.loads(self._definition))

    @cached_property
    def _ids_of(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_words(words: pa.Array) -> pa.Array:
            matches = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
            is_simple = matches.to_numpy(zero_copy_only=False) & self._by_words
            texts = words.to_numpy(zero_copy_only=False)
            general_ids = _encode_general(tokenizer, texts[~is_simple].tolist())
            ids = pa.concat_arrays(
                [general_ids, _encode_simple(tokenizer, texts[is_simple])]
            )
            positions = np.where(
                is_simple,
                len(general_ids) + np.cumsum(is_simple),
                np.cumsum(~is_simple),
            )
            return ids.take(positions - 1)

        return WordCache(encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_text_bytes(texts)
        words, word_offsets = split_into_words(
            data, offsets, _find_safe_split_points(data) if self._by_words else []
        )
        ids = self._ids_of(words)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )
