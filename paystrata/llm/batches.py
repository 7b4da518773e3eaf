"""Helpers for processing Arrow text batches on executors, in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices, each weighing at most `limit` excluding its last element."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(weights)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of non-null texts into slices of about `limit` bytes. Individual texts are never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy().astype(np.int64), limit)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF. Its first argument is the text array, with nulls replaced by empty strings."""

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        extra_args = columns[1:]
        results = [
            func(texts[chunk], *(arg[chunk] for arg in extra_args))
            for chunk in slice_by_bytes(texts, limit)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flat values of a list array, treating null lists as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy()),
        list_array.flatten(),
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text i are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the per-text offsets and flattened words."""
    offsets, tokens = flatten_list_array(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return lengths_to_offsets(is_word)[offsets], tokens.filter(is_word)


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode the output of `split_words`, so that each distinct word is processed only once."""
    offsets, words = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
