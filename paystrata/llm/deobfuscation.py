"""Deobfuscate spellings such as `1d10t`, `i d i o t` and `idiooot` with a noisy-channel model.

Each character has a few candidates: itself, a letter that it resembles, or deletion if it only repeats or separates
letters. The channel model assigns a cost to each candidate, a character language model scores the output, and the
Viterbi algorithm finds the minimum-cost path through the resulting lattice.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paystrata.llm.batches import lengths_to_offsets, slice_by_bytes
from paystrata.llm.columns import text_or_empty

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Characters that separate the letters of a spaced-out word.
SEPARATORS = " .-_*"

# Channel costs, as negative natural log-probabilities.
LOOKALIKE_COST = 2.0
SYMBOL_IN_WORD_COST = 6.0
SEPARATOR_KEPT_COST = 2.0
DOUBLING_COST = 4.0
ELONGATION_COST = 0.5

# The language model has 32 symbols: a word boundary, a to z, one digit class, and four buckets for all other letters.
_GAP, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_BITS, _CONTEXT = 5, 3
_SYMBOLS = 1 << _BITS
_STATES = 1 << _BITS * _CONTEXT
_EMPTY_SYMBOL = -1
_CHUNK_LENGTH = 128
_POSITIONS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model: each symbol's cost given its context, and the symbol of each code point below 2 ** 16."""

    costs: np.ndarray
    alphabet: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each full text, in lower case.

        Three unambiguous characters determine the model's state, so only the spans between such points are decoded,
        vectorised across spans. Spans longer than 128 characters are decoded in chunks of that length.
        """
        code_points, offsets = _to_code_points(texts)
        symbols = self.alphabet.take(code_points, mode="clip")
        positions, candidates, costs = _build_lattice(code_points, symbols)
        states = _encode_ngrams(symbols)[positions - _CONTEXT] >> _BITS
        restored = code_points.copy()
        starts = _chunk_starts(positions, offsets)
        batches = (
            np.split(
                starts, np.flatnonzero(np.diff(starts // _POSITIONS_PER_BATCH)) + 1
            )
            if len(starts)
            else []
        )
        for batch, next_batch in zip(batches, [*batches[1:], [len(positions)]]):
            span = slice(batch[0], next_batch[0])
            restored[positions[span]] = self._viterbi(
                candidates[span], costs[span], batch - batch[0], states[batch]
            )
        keep_mask = restored != _EMPTY_SYMBOL
        text = restored[keep_mask].tobytes().decode("utf-32-le")
        boundaries = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        return pa.array(
            [
                text[start : end - _CONTEXT]
                for start, end in pairwise(boundaries.tolist())
            ],
            pa.string(),
        )

    def _viterbi(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates on each chunk's minimum-cost path. Chunks are contiguous and begin at `starts`."""
        is_last = np.zeros(len(candidates), bool)
        is_last[starts - 1] = True
        positions = starts
        path_costs = np.zeros(len(starts), np.float32)
        active = np.arange(len(starts))
        history = []
        while len(positions):
            path_idx, candidate_idx = np.nonzero(np.isfinite(costs[positions]))
            positions = positions[path_idx]
            states = states[path_idx]
            candidate = candidates[positions, candidate_idx]
            ngrams = states << _BITS | self.alphabet.take(candidate, mode="clip")
            emits = candidate != _EMPTY_SYMBOL
            path_costs = (
                path_costs[path_idx]
                + costs[positions, candidate_idx]
                + emits * self.costs[ngrams]
            )
            # Paths merge when they reach the same state or the end of their chunk. Keep only the lowest-cost one.
            states = np.where(emits, ngrams & _STATES - 1, states) * ~is_last[positions]
            best = _argmin_by_key(positions * _STATES + states, path_costs)
            history.append((positions[best], candidate[best], active[path_idx[best]]))
            active = np.flatnonzero(~is_last[positions[best]])
            positions = positions[best[active]] + 1
            states = states[best[active]]
            path_costs = path_costs[best[active]]
        decoded = np.empty(len(candidates), np.int32)
        best_paths = np.empty(0, np.int64)
        for positions, candidate, backpointers in reversed(history):
            best_paths = np.concatenate(
                [best_paths, np.flatnonzero(is_last[positions])]
            )
            decoded[positions[best_paths]], best_paths = (
                candidate[best_paths],
                backpointers[best_paths],
            )
        return decoded


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model on all texts, smoothed with Witten-Bell interpolation.

    There are only 2 ** 20 possible 4-grams, which bounds each task's output and the data collected to the driver.
    """
    alphabet = _build_symbol_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(_STATES * _SYMBOLS, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                symbols = alphabet.take(
                    _to_code_points(batch["text"][chunk])[0], mode="clip"
                )
                partition_counts += np.bincount(
                    _encode_ngrams(symbols), minlength=len(partition_counts)
                )
        yield pa.record_batch(
            [np.flatnonzero(partition_counts), partition_counts[partition_counts > 0]],
            ["gram", "uses"],
        )

    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_ngrams, "gram long, uses long"
    )
    ngrams, frequencies = (
        column.to_numpy()
        for column in counts_df.groupBy("gram").sum("uses").toArrow().columns
    )
    counts = np.bincount(ngrams, frequencies, _STATES * _SYMBOLS)
    probabilities = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_CONTEXT + 1):
        ngram_counts = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(
            axis=0
        )
        num_types = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
        backoff_probs = np.tile(
            probabilities, (len(ngram_counts) // len(probabilities), 1)
        )
        probabilities = (ngram_counts + num_types * backoff_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_types
        )
    return CharacterModel(-np.log(probabilities).ravel().astype(np.float16), alphabet)


def _build_symbol_table() -> np.ndarray:
    symbols = np.array(
        [
            _OTHER_LETTERS + cp % 4 if chr(cp).isalpha() else _GAP
            for cp in range(1 << 16)
        ],
        np.uint8,
    )
    symbols[list(string.ascii_lowercase.encode())] = range(1, _DIGIT)
    symbols[list(string.digits.encode())] = _DIGIT
    return symbols


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as flat code points and offsets. Newline padding keeps their contexts separate."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    padding = "\n" * _CONTEXT
    code_points = np.frombuffer(
        padding.join(["", *lowercased, ""]).encode("utf-32-le"), np.int32
    )
    return (
        code_points,
        lengths_to_offsets([len(text) + _CONTEXT for text in lowercased]) + _CONTEXT,
    )


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each 4-gram of symbols into a single integer."""
    bigrams = symbols[:-1].astype(np.int32) << _BITS | symbols[1:]
    return bigrams[:-2] << 2 * _BITS | bigrams[2:]


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(np.arange(128), list(charset.encode())).take(
        code_points, mode="clip"
    )


def _build_lattice(
    code_points: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions at or just after an ambiguous character, with four candidates each and their channel costs.

    The candidates are the original character, deletion, and two lookalikes. Inapplicable candidates have infinite cost.
    """
    is_lookalike = _is_in_charset(code_points, "".join(LOOKALIKES))
    is_word_char = (symbols != _GAP) | is_lookalike
    is_isolated = (
        is_word_char & ~np.roll(is_word_char, 1) & (np.roll(symbols, -1) == _GAP)
    )
    between_isolated = (
        _is_in_charset(code_points, SEPARATORS)
        & np.roll(is_isolated, 1)
        & np.roll(is_isolated, -1)
    )
    is_separator = between_isolated & (
        np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
    )
    # Only substitute lookalikes in words that contain a real letter, so numbers and prices are left unchanged.
    in_word = _marked_run_mask(
        is_word_char | is_separator, (symbols != _GAP) & (symbols != _DIGIT)
    )
    is_repeat = in_word & (code_points == np.roll(code_points, 1))
    is_ambiguous = in_word & (is_lookalike | is_separator | is_repeat)
    positions = np.flatnonzero(
        np.logical_or.reduce(
            [np.roll(is_ambiguous, shift) for shift in range(_CONTEXT + 1)]
        )
    )

    lookalike_table = np.zeros((128, 2), np.int32)
    for char, letters in LOOKALIKES.items():
        lookalike_table[ord(char), : len(letters)] = list(letters.encode())
    lookalikes = (
        lookalike_table.take(code_points[positions], axis=0, mode="clip")
        * is_ambiguous[positions, None]
    )
    is_interior = (symbols[positions - 1] != _GAP) & (
        symbols.take(positions + 1, mode="clip") != _GAP
    )
    is_elongated = is_repeat[positions - 1] | is_repeat.take(positions + 1, mode="clip")
    is_spacing = is_separator[positions] & in_word[positions]
    keep_costs = (
        SYMBOL_IN_WORD_COST * ((lookalikes[:, 0] > 0) & is_interior)
        + SEPARATOR_KEPT_COST * is_spacing
    )
    deletion_costs = np.select(
        [is_spacing, is_repeat[positions] & is_elongated, is_repeat[positions]],
        [0, ELONGATION_COST, DOUBLING_COST],
        np.inf,
    )
    candidates = np.column_stack(
        [
            code_points[positions],
            np.full(len(positions), _EMPTY_SYMBOL, np.int32),
            lookalikes,
        ]
    )
    costs = np.column_stack(
        [keep_costs, deletion_costs, np.where(lookalikes > 0, LOOKALIKE_COST, np.inf)]
    )
    return positions, candidates, costs.astype(np.float32)


def _marked_run_mask(in_run: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return a mask of the runs in `in_run` that contain a marked element. `is_marked` must be a subset of `in_run`."""
    starts = np.append(0, np.flatnonzero(in_run[1:] != in_run[:-1]) + 1)
    return np.repeat(
        np.logical_or.reduceat(is_marked, starts), np.diff(starts, append=len(in_run))
    )


def _chunk_starts(positions: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    is_span_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, text_starts
    )
    return np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_span_start)) % _CHUNK_LENGTH
        == 0
    )


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost per key. Relies on non-negative floats sorting like their bit patterns."""
    order = np.argsort(
        keys.astype(np.uint64) << np.uint64(31) | costs.view(np.uint32), kind="stable"
    )
    return order[np.diff(keys[order], prepend=-1) > 0]
