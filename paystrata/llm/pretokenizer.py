"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

A word is an English contraction, a run of letters, digits or other symbols with an optional leading space, or any
remaining whitespace. This rule is usually written as a regular expression. Here it is vectorized over a batch of
code points, which avoids creating a Python string for every word.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from paystrata.llm.batches import lengths_to_offsets, concat_ranges

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
# Unicode planes at or above this code point contain no letters, digits or whitespace.
_SCRIPT_CODE_POINT_LIMIT = 0x40000


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Which characters count as letters depends on the Unicode version, so this uses the regex engine of `tokenizers`,
    the library whose files we load.
    """
    all_chars = "".join(
        "?" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(_SCRIPT_CODE_POINT_LIMIT)
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE_SPACE, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


def pretokenize(
    texts: pa.Array, classes: np.ndarray, special_tokens: Sequence[str]
) -> tuple[np.ndarray, pa.Array]:
    """Split texts into a flat word array and return (offsets, words). A special token is always its own word."""
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_texts = list(
        map(re.compile(f"({special_pattern or '(?!)'})").split, texts.to_pylist())
    )
    segments = [segment for parts in split_texts for segment in parts]
    is_special = np.array(
        [i % 2 for parts in split_texts for i in range(len(parts))], bool
    )
    joined = "".join(segments)
    boundaries = lengths_to_offsets([len(segment) for segment in segments])

    is_word_start = _word_starts(
        np.frombuffer(joined.encode("utf-32-le"), np.int32), classes, boundaries
    )
    is_word_start[
        concat_ranges(
            boundaries[:-1][is_special] + 1, np.diff(boundaries)[is_special] - 1
        )
    ] = False
    starts = np.flatnonzero(is_word_start)
    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[starts].astype(np.int32)),
        pa.py_buffer(data),
    ]
    text_starts = boundaries[lengths_to_offsets([len(parts) for parts in split_texts])]
    return np.searchsorted(starts, text_starts), pa.Array.from_buffers(
        pa.string(), len(starts) - 1, buffers
    )


def _word_starts(
    code_points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts, with a trailing True sentinel. No rule crosses a segment boundary."""
    char_classes = classes.take(code_points)
    is_whitespace = char_classes == _WHITE_SPACE
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    # The last whitespace character before a word is split from its run, and prefixes the word if it is a plain space.
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )
    is_word_start[:-2] |= is_last_whitespace
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
