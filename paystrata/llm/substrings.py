"""Substring deduplication: remove passages that occur in an earlier document, using level-wise window doubling.

A long window can only be a duplicate if its sub-windows are. The search therefore starts with short windows, and
doubles the window length only around those found in at least two documents.

Below the full length, each candidate window is represented by its minimizer: the sub-window with the smallest
fingerprint. Equal windows have the same minimizer, so there are no false negatives, and adjacent windows usually share
one, so the first level shuffles about one row per twenty words. Full windows are compared by 96-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import (
    dictionary_encode_words,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
    make_text_udf,
    flatten_list_array,
)
from paystrata.llm.columns import text_or_empty
from paystrata.operators.joins import lookup_join
from paystrata.operators.stacking import union_all
from paystrata.scratch import materialize

# Rows are keyed by id and text hash, to distinguish different texts that share an id.
_ROW_KEYS = ["doc_id", "text_hash"]
_WINDOW_KEYS = ["fingerprint", "check"]
# `first` and `count` encode a run of consecutive full-window start positions, as zero-based word offsets.
_RUN_FIELDS_DDL = "first: int, count: int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, `removed` (spans [`start`, `end`) as zero-based
    word offsets) and `text` (the remaining words, joined by single spaces). Other input columns are ignored.

    Windows are matched against the original input, and repeats within one document are kept. Null text is treated as
    empty. Rows with equal ids are not deduplicated against each other. Rows with a null id are excluded from matching.
    The search starts at `window` halved `doublings` times, which affects its cost but not its result.
    """
    texts = _prepare_keyed_docs(docs)
    null_id_docs = docs.filter("doc_id IS NULL").select("doc_id", "text")
    exact_duplicates, windows = _find_duplicates(texts, window, doublings)
    passage_runs = (
        _filter_shared_keys(windows)
        .filter("doc_id > earliest")
        .select(*_ROW_KEYS, "first", "count")
    )
    full_text_runs = exact_duplicates.filter("doc_id > earliest").select(
        *_ROW_KEYS, F.lit(0).alias("first"), "count"
    )
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, window=window),
        "struct<n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>, text: string>",
    )
    with_runs = _join_window_runs(
        texts, passage_runs.unionByName(full_text_runs), "left"
    ).unionByName(null_id_docs, allowMissingColumns=True)
    return with_runs.select(
        "doc_id", remove_spans_udf("text", "runs").alias("result")
    ).select("doc_id", "result.*")


def find_longest_shared_windows(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Keep doubling past `window` until no matches remain, to distinguish boilerplate from large-scale copying.

    Returns `doc_id` and `length`, the largest `window` * 2**k at which the document shares a passage with another.
    Documents with no shared passage are omitted. Deduplication does not need these extra levels, because a longer
    passage is already covered by its windows.
    """
    exact_duplicates, windows = _find_duplicates(
        _prepare_keyed_docs(docs), window, doublings
    )
    duplicate_length = window * F.pow(
        2, F.length(F.bin(F.expr(f"(count + {window - 1}) div {window}"))) - 1
    )
    match_lengths = [
        exact_duplicates.select("doc_id", duplicate_length.cast("long").alias("length"))
    ]
    starts = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias(
        "start"
    )
    matches = materialize(
        _filter_shared_keys(windows).select(*_ROW_KEYS, *_WINDOW_KEYS, starts)
    )
    length = window
    while not matches.isEmpty():
        match_lengths.append(
            matches.select("doc_id", F.lit(length).cast("long").alias("length"))
        )
        second_halves = matches.select(
            *_ROW_KEYS,
            (F.col("start") - length).alias("start"),
            F.struct(*_WINDOW_KEYS).alias("next"),
        )
        doubled = matches.join(second_halves, [*_ROW_KEYS, "start"]).select(
            *_ROW_KEYS,
            "start",
            *[F.xxhash64(name, f"next.{name}").alias(name) for name in _WINDOW_KEYS],
        )
        matches = materialize(_filter_shared_keys(doubled).drop("earliest"))
        length = 2 * length
    return (
        union_all(match_lengths).groupBy("doc_id").agg(F.max("length").alias("length"))
    )


def _prepare_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select rows with an id and add `text_hash`. Every join must use this exact plan for Spark to reuse the shuffle."""
    text = text_or_empty()
    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.hash(text).alias("text_hash"), text.alias("text")
    )


def _find_duplicates(
    texts: DataFrame, window: int, doublings: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose full text is duplicated, and the candidate full windows that match at all shorter levels.

    Only the earliest copy of each text is searched. All levels after the first share one query plan, so Spark
    shuffles the texts once and reuses that shuffle at each level.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive and doublings must not be negative")
    min_length, *longer_lengths = sorted(
        {-(-window // 2**halvings) for halvings in range(doublings + 1)}
    )
    sketches = materialize(
        texts.select(
            *_ROW_KEYS,
            F.unhex(F.md5("text")).alias("digest"),
            _candidate_windows(min_length, window).alias("windows"),
        ).withColumn(
            "count",
            F.expr(
                "try_element_at(windows, -1).first + try_element_at(windows, -1).count"
            ),
        )
    ).filter("count > 0")
    exact_duplicates = materialize(
        _filter_shared_keys(sketches.drop("windows"), ["digest"]).drop("digest")
    )
    originals = sketches.join(
        exact_duplicates.filter("doc_id > earliest").select(*_ROW_KEYS),
        _ROW_KEYS,
        "left_anti",
    )
    windows = originals.select(*_ROW_KEYS, F.inline("windows"))
    for length in longer_lengths:
        candidates = _join_window_runs(texts, _filter_shared_keys(windows), "inner")
        windows = candidates.select(
            *_ROW_KEYS, F.inline(_candidate_windows(length, window, "runs"))
        )
    return exact_duplicates, windows


def _filter_shared_keys(df: DataFrame, keys: list[str] = _WINDOW_KEYS) -> DataFrame:
    """Keep rows whose keys occur under multiple ids, adding the `earliest` id. A hot key's rows are never collected."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    return lookup_join(
        df, id_ranges.filter("earliest < latest").drop("latest"), keys, "inner"
    )


def _join_window_runs(texts: DataFrame, windows: DataFrame, how: str) -> DataFrame:
    """Join each text to its packed window `runs`. The array size is bounded by the text's word count."""
    runs = windows.groupBy(*_ROW_KEYS).agg(
        F.collect_set(
            F.shiftleft(F.col("first").cast("long"), 32) + F.col("count")
        ).alias("runs")
    )
    return lookup_join(texts, runs, _ROW_KEYS, how, match_nulls=True)


def _candidate_windows(length: int, window: int, *runs: str) -> Column:
    select_windows = partial(
        _select_representative_windows, length=length, window=window
    )
    return make_text_udf(
        select_windows,
        f"array<struct<fingerprint: long, check: int, {_RUN_FIELDS_DDL}>>",
    )("text", *runs)


def _select_representative_windows(
    texts: pa.Array, runs: pa.Array | None = None, *, length: int, window: int
) -> pa.Array:
    """Return the `length`-word minimizers of each text's full windows, restricted to those in `runs` if given."""
    words = dictionary_encode_words(texts)
    if runs is None:
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
        )
    else:
        starts = _window_starts(runs, words.offsets)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.vocabulary.cast(pa.binary()).to_pylist())
    )
    digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    minimizers = _sliding_reduce(
        _sliding_reduce(digest_halves[0][words.codes], length, _combine_hashes),
        window - length + 1,
        np.minimum,
    )[starts]
    checksums = (
        _sliding_reduce(digest_halves[1][words.codes], length, _combine_hashes)[starts]
        if length == window
        else np.zeros_like(minimizers)
    )
    text_boundaries = np.searchsorted(starts, words.offsets)
    is_run_start = np.ones(len(starts) + 1, bool)
    is_run_start[1:-1] = (
        (minimizers[1:] != minimizers[:-1])
        | (checksums[1:] != checksums[:-1])
        | (np.diff(starts) > 1)
    )
    is_run_start[text_boundaries] = True
    run_boundaries = np.flatnonzero(is_run_start)
    run_starts = run_boundaries[:-1]
    offsets = np.searchsorted(run_boundaries, text_boundaries)
    first_positions = (
        starts[run_starts] - words.offsets[offsets_to_parent_indices(offsets)]
    )
    fields = [
        minimizers[run_starts].view(np.int64),
        checksums[run_starts].astype(np.int32),
        first_positions.astype(np.int32),
        np.diff(run_boundaries).astype(np.int32),
    ]
    return to_list_array(
        offsets, pa.StructArray.from_arrays(fields, [*_WINDOW_KEYS, "first", "count"])
    )


def _window_starts(runs: pa.Array, word_offsets: np.ndarray) -> np.ndarray:
    """Expand packed runs into sorted window start positions in the batch's flat word array."""
    offsets, packed = flatten_list_array(runs)
    first_positions, counts = np.divmod(packed.to_numpy(), 1 << 32)
    first_positions += word_offsets[offsets_to_parent_indices(offsets)]
    order = np.argsort(first_positions)
    return concat_ranges(first_positions[order], counts[order])


def _sliding_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of `length` values by combining spans pairwise. The last two spans may overlap."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-sensitive hash. The odd multipliers come from SplitMix64."""
    mixed = left * np.uint64(0xBF58476D1CE4E5B9) + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(29)


def _remove_spans(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    offsets, words = split_words(texts)
    starts = _window_starts(runs, offsets)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_span_boundary = np.ones(len(starts) + 1, bool)
    is_span_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(text_indices) > 0)
    span_starts = starts[is_span_boundary[:-1]]
    span_ends = starts[is_span_boundary[1:]] + window
    text_indices = text_indices[is_span_boundary[:-1]]
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(span_starts, span_ends - span_starts)] = False
    output_offsets = lengths_to_offsets(keep_mask)[offsets]
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[text_indices], span_ends - offsets[text_indices]],
        ["start", "end"],
    )
    fields = {
        "n_words": np.diff(offsets),
        "n_removed": np.diff(offsets - output_offsets),
        "removed": to_list_array(np.searchsorted(span_starts, offsets), spans),
        "text": pc.binary_join(
            to_list_array(output_offsets, words.filter(keep_mask)), " "
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
