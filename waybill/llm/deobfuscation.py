"""Deobfuscate words such as "1d10t", "i d i o t" or "idiooot" with a noisy-channel model.

Each character of a token has several candidate replacements: itself, a look-alike letter, or the
empty string if it is a separator or a repeat. The candidates form a lattice in which each edge has
a channel cost. A character language model trained on the corpus adds the cost of the words along a
path, and the Viterbi algorithm finds the lowest-cost path. Costs are negative natural logarithms.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.arrays import (
    WordCache,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    runs,
    flatten_text_bytes,
)
from waybill.llm.corpus import sanitize_utf8
from waybill.llm.tasks import Batches, Columns, reduce_slices

# Maps leetspeak, masking characters and Cyrillic homoglyphs to the letters they may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
}
LOOKALIKE_COST = 2.5
DIGIT_COST = 3.0
SPACING_COST = 1.0
# Costs of deleting the second character of a run (common in real words) and any later one.
REPEAT_COSTS = (6.0, 0.5)
# Beam search limits: the maximum paths per token, and the maximum cost above the best path.
BEAM_PATHS, BEAM_COST = 16, 20.0

NGRAM_ORDER = 5
# N-grams are hashed into a fixed-size table, so the model can be broadcast for any corpus size.
TABLE_BITS = 22

_SYMBOL_BITS = 12
_BOUNDARY, _SILENT = 0, (1 << _SYMBOL_BITS) - 1
_SMOOTHING, _LEAST_CHANCE = 5.0, 1e-7
_SENTENCE_PUNCTUATION = ".,;:?\"'"
_CHUNK, _GROUP = 48, 8192


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase tokens, joining consecutive single characters with spaces."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(split.flatten(), _SENTENCE_PUNCTUATION)
    offsets = split.offsets.to_numpy()
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    is_token_start = np.ones(len(words) + 1, bool)
    is_token_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_token_start[offsets] = True
    starts = np.flatnonzero(is_token_start)
    tokens = pc.binary_join(pa.ListArray.from_arrays(starts, words), " ")
    return pa.ListArray.from_arrays(starts.searchsorted(offsets), tokens)


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Flag letters: a-z and all code points from U+00C0 up, except General Punctuation."""
    is_punctuation = (codes >= 0x2000) & (codes < 0x2070)
    return (codes >= ord("a")) & (codes <= ord("z")) | (codes >= 0xC0) & ~is_punctuation


def _encode_symbols(codes: np.ndarray) -> np.ndarray:
    """Encode code points as language model symbols, mapping non-letters to a word boundary."""
    return np.where(_is_letter(codes), codes % (_SILENT - 1) + 1, _BOUNDARY).astype(
        np.uint64
    )


class _CharacterBuffer:
    """A flat buffer of the code points in an array of tokens."""

    def __init__(self, tokens: pa.Array):
        joined = flatten_text_bytes(tokens)[0].tobytes().decode()
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.sizes = pc.utf8_length(tokens).to_numpy()
        self.tokens = np.repeat(np.arange(len(tokens)), self.sizes)
        is_repeat = ~run_start_mask(self.codes, self.tokens)
        # Number of identical characters immediately before each character, capped at two.
        self.repeats = is_repeat.astype(np.uint8) + (is_repeat & np.roll(is_repeat, 1))

    def any_in_token(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.tokens[mask], minlength=len(self.sizes)) > 0


def _last_symbols(ngrams: np.ndarray, count: int) -> np.ndarray:
    """Return the last ``count`` symbols, which occupy the lowest bits of each packed n-gram."""
    return ngrams & ((1 << (count * _SYMBOL_BITS)) - 1)


def _ngram_table_indices(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the count table indices of the n-grams and their contexts for each order from 1."""
    for order in range(1, NGRAM_ORDER + 1):
        keys = _last_symbols(ngrams, order) | (order << (NGRAM_ORDER * _SYMBOL_BITS))
        hashes = mix64(keys), mix64(keys | _SILENT)
        yield tuple((bits >> (64 - TABLE_BITS)).view(np.int64) for bits in hashes)


def _count_ngrams(batches: Batches) -> Columns:
    table = np.zeros(1 << TABLE_BITS)
    for batch in batches:
        tokens, counts = _tokenize(batch["text"]).flatten().value_counts().flatten()
        text = _CharacterBuffer(tokens)
        # Exclude obfuscated tokens from the language model, regardless of their frequency.
        is_plain = ~text.any_in_token(~_is_letter(text.codes) | (text.repeats > 1))
        symbols = np.insert(
            _encode_symbols(text.codes), sizes_to_offsets(text.sizes)[1:], _BOUNDARY
        )
        ngrams = symbols.copy()
        for _ in range(NGRAM_ORDER - 1):
            history = np.where(symbols[:-1] == _BOUNDARY, 0, ngrams[:-1])
            ngrams[1:] = (history << _SYMBOL_BITS) | symbols[1:]
        encoded = pa.array(ngrams).dictionary_encode()
        frequencies = np.repeat(counts.to_numpy() * is_plain, text.sizes + 1)
        weights = np.bincount(encoded.indices, frequencies)
        for ngram_indices, context_indices in _ngram_table_indices(
            encoded.dictionary.to_numpy()
        ):
            np.add.at(table, ngram_indices, weights)
            np.add.at(table, context_indices, weights)
    nonzero_indices = np.flatnonzero(table)
    return nonzero_indices, table[nonzero_indices]


def _candidate_replacements(character: str, repeats: int) -> list[tuple[str, float]]:
    if _is_letter(np.array(ord(character))):
        candidates = [(character, 0.0)]
    elif character.isdigit():
        candidates = [(character, DIGIT_COST)]
    else:
        candidates = [(" ", 0.0), ("", SPACING_COST)]
    candidates += [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")]
    return candidates + [("", REPEAT_COSTS[repeats - 1])] * bool(repeats)


class _Lattice:
    """Candidate replacements, stored as one range of edges per (character, repeat count) pair."""

    def __init__(self, text: _CharacterBuffer):
        keys, inverse = np.unique(text.codes * 3 + text.repeats, return_inverse=True)
        candidates = [
            _candidate_replacements(chr(key // 3), key % 3) for key in keys.tolist()
        ]
        counts = np.array([len(edges) for edges in candidates], int)
        self.first_edge = sizes_to_offsets(counts)[inverse]
        self.edge_count = counts[inverse]
        self.shown = np.array(
            [char for edges in candidates for char, _ in edges], "<U1"
        )
        self.costs = np.array([cost for edges in candidates for _, cost in edges])
        self.symbols = np.where(
            self.shown == "", _SILENT, _encode_symbols(self.shown.view("<u4"))
        )


class Restorer:
    """Decodes texts using a character language model with interpolated n-gram counts."""

    def __init__(self, table: np.ndarray):
        self._table = table

    @classmethod
    def fit(cls, docs: DataFrame) -> "Restorer":
        """Fit the model by counting the n-grams in every text. No labels are required."""
        texts = docs.select(sanitize_utf8("text").alias("text"))
        counts = (
            reduce_slices(texts, _count_ngrams, "cell int, n double")
            .groupBy("cell")
            .sum("n")
        )
        indices, totals = (column.to_numpy() for column in counts.toArrow().columns)
        table = np.zeros(1 << TABLE_BITS, np.float32)
        table[indices] = totals
        return cls(table)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscation of each text as lowercase, space-separated words."""
        tokens = _tokenize(texts)
        restored = pa.ListArray.from_arrays(
            tokens.offsets, self._restored(tokens.flatten())
        )
        return pc.binary_join(restored, " ")

    @cached_property
    def _restored(self) -> WordCache:
        return WordCache(self._decode)

    def _decode(self, tokens: pa.Array) -> pa.Array:
        text = _CharacterBuffer(tokens)
        is_letter = _is_letter(text.codes)
        is_ambiguous = (
            ~is_letter
            | (text.repeats > 0)
            | np.isin(text.codes, [*map(ord, LOOKALIKES)])
        )
        needs_decoding = text.any_in_token(is_ambiguous) & text.any_in_token(is_letter)
        text = _CharacterBuffer(tokens.filter(needs_decoding))
        lattice = _Lattice(text)
        offsets = sizes_to_offsets(text.sizes)
        # Chunking limits the search steps for very long tokens; batching the chunks limits memory.
        starts, sizes = runs(
            (np.arange(offsets[-1]) - offsets[text.tokens]) % _CHUNK == 0
        )
        batches = (slice(i, i + _GROUP) for i in range(0, len(starts), _GROUP))
        paths = (
            self._best_edges(lattice, starts[batch], sizes[batch]) for batch in batches
        )
        decoded = b"".join(lattice.shown[edges].tobytes() for edges in paths).decode(
            "utf-32-le"
        )
        words = [
            decoded[start:end].replace("\0", "").strip()
            for start, end in pairwise(offsets)
        ]
        return pc.replace_with_mask(
            tokens, pa.array(needs_decoding), pa.array(words, tokens.type)
        )

    def _advance(self, states: np.ndarray, symbols) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states (each word's most recent letters) and the transition costs."""
        ngrams = states << _SYMBOL_BITS | symbols
        probs = 1 / 256
        ngram_counts = np.inf
        context_counts = np.inf
        for ngram_indices, context_indices in _ngram_table_indices(ngrams):
            # An n-gram is never more frequent than its parts; this cap fixes most hash collisions.
            context_counts = np.minimum(self._table[context_indices], context_counts)
            ngram_counts = np.minimum(
                self._table[ngram_indices], np.minimum(ngram_counts, context_counts)
            )
            probs = (ngram_counts + _SMOOTHING * probs) / (context_counts + _SMOOTHING)
        is_noop = (symbols == _SILENT) | (ngrams == _BOUNDARY)
        next_states = np.where(
            symbols == _BOUNDARY, 0, _last_symbols(ngrams, NGRAM_ORDER - 1)
        )
        costs = -np.log(np.maximum(probs, _LEAST_CHANCE))
        return np.where(is_noop, states, next_states), np.where(is_noop, 0, costs)

    def _best_edges(
        self, lattice: _Lattice, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Beam-search contiguous chunks in lockstep and return each character's best-path edge."""
        chunks, backpointers = np.arange(len(starts)), []
        states = np.zeros(len(starts), np.uint64)
        path_costs = np.zeros(len(starts))
        for step in range(sizes.max(initial=0)):
            active = np.flatnonzero(sizes[chunks] > step)
            pos = starts[chunks[active]] + step
            parents = np.repeat(active, lattice.edge_count[pos])
            edges = concat_ranges(lattice.first_edge[pos], lattice.edge_count[pos])
            chunks = chunks[parents]
            states, costs = self._advance(states[parents], lattice.symbols[edges])
            path_costs = path_costs[parents] + costs + lattice.costs[edges]
            is_last = sizes[chunks] == step + 1
            states[is_last], costs = self._advance(states[is_last], _BOUNDARY)
            path_costs[is_last] += costs
            beam = _prune_beam(chunks, states, path_costs)
            chunks = chunks[beam]
            states = states[beam]
            path_costs = path_costs[beam]
            backpointers.append(
                (starts[chunks] + step, edges[beam], parents[beam], is_last[beam])
            )
        best_edges = np.zeros(sizes.sum(), int)
        paths = np.zeros(0, int)
        for pos, edges, parents, is_last in reversed(backpointers):
            paths = np.concatenate([paths, np.flatnonzero(is_last)])
            best_edges[pos[paths] - starts[0]], paths = edges[paths], parents[paths]
        return best_edges


def _prune_beam(
    chunks: np.ndarray, states: np.ndarray, path_costs: np.ndarray
) -> np.ndarray:
    """Return the index of the lowest-cost path per (chunk, state), subject to the beam limits."""
    starts, sizes = runs(run_start_mask(chunks))
    min_costs = np.repeat(np.minimum.reduceat(path_costs, starts), sizes)
    paths = np.flatnonzero(path_costs <= min_costs + BEAM_COST)
    paths = paths[np.lexsort((path_costs[paths], states[paths], chunks[paths]))]
    paths = paths[run_start_mask(chunks[paths], states[paths])]
    paths = paths[np.lexsort((path_costs[paths], chunks[paths]))]
    starts, sizes = runs(run_start_mask(chunks[paths]))
    return paths[concat_ranges(starts, np.minimum(sizes, BEAM_PATHS))]
