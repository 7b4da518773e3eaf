"""Byte-level BPE encoding and decoding, with merges vectorised across words in NumPy."""

import json
import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    make_text_udf,
    flatten_list_array,
)
from paystrata.llm.columns import with_struct_fields
from paystrata.llm.pretokenizer import character_classes, pretokenize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max
_ENCODE_BATCH_BYTES = 4 << 20
# Small enough for the arrays of a merge round to fit in the CPU cache.
_MERGE_BATCH_SYMBOLS = 1 << 16
_DECODE_BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class BytePairCodec:
    """Tokenizer lookup tables stored as flat arrays. `pair_keys` is sorted, and `merged` is indexed by merge rank."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    token_offsets: np.ndarray
    token_bytes: np.ndarray
    special: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tokenizer JSON file, by default from `TOKENIZER_DIR`. The file is only read on the driver.

        Truncation and padding are ignored. Any other feature beyond plain byte-level BPE raises an error.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if token not in special
        }
        id_to_bytes |= {i: token.encode() for token, i in special.items()}
        tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        order = np.argsort(keys)
        return cls(
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            # Append a maximal sentinel key so that the binary search needs no bounds check.
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged=np.array([vocab[left + right] for left, right in pairs], np.int32),
            token_offsets=lengths_to_offsets([len(token) for token in tokens]),
            token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
            special=special,
            classes=character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct word in the batch is encoded only once."""
        text_offsets, words = pretokenize(texts, self.classes, list(self.special))
        dict_encoded = words.dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        ids, counts = self._encode_words(dict_encoded.dictionary)
        return to_list_array(
            lengths_to_offsets(counts[codes])[text_offsets],
            ids[concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        texts = []
        token_lengths = np.diff(self.token_offsets)
        for chunk in slice_by_weight(
            np.diff(flatten_list_array(id_lists)[0]), _DECODE_BATCH_TOKENS
        ):
            offsets, flat_ids = flatten_list_array(id_lists[chunk])
            raw_ids = flat_ids.fill_null(-1).to_numpy()
            ids = raw_ids.clip(0, len(token_lengths) - 1)
            lengths = np.where(ids == raw_ids, token_lengths[ids], 0)
            data = self.token_bytes[
                concat_ranges(self.token_offsets[ids], lengths)
            ].tobytes()
            boundaries = lengths_to_offsets(lengths)[offsets].tolist()
            texts += [
                data[start:end].decode(errors="replace")
                for start, end in zip(boundaries, boundaries[1:])
            ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        symbols = self.byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        for chunk in slice_by_weight(lengths, _MERGE_BATCH_SYMBOLS):
            span = slice(offsets[chunk.start], offsets[chunk.stop])
            symbols[span] = self._merge(symbols[span], lengths[chunk])
        for token, token_id in self.special.items():
            if (word_idx := pc.index(words, token).as_py()) >= 0:
                symbols[offsets[word_idx] : offsets[word_idx + 1]] = -1
                symbols[offsets[word_idx]] = token_id
        return symbols[symbols >= 0], np.diff(lengths_to_offsets(symbols >= 0)[offsets])

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words. The result has each token's id at its first byte and -1 elsewhere.

        Each round merges all occurrences of each word's lowest-ranked pair. Finished words are removed from the working
        arrays, and only pairs adjacent to a merge are looked up again. A word's last symbol never has a rank.
        """
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        symbols = symbols.copy()
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = np.where(is_last, _NO_MERGE, self._ranks(symbols, np.roll(symbols, -1)))
        while len(symbols):
            word_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left], is_last[left], is_active[left + 1] = (
                self.merged[ranks[left]],
                is_last[left + 1],
                False,
            )
            ranks[left] = ranks[left - 1] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            is_last = is_last[active]
            positions = positions[active]
            ranks[is_last] = _NO_MERGE
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, output_col: str = "token_ids"
) -> DataFrame:
    """Encode `text` as token ids in `output_col` without truncation, replacing any existing column of that name.

    Null or empty text yields no tokens. Special tokens are not added, but any that appear in the text get their own id.
    Rows are encoded independently and without a shuffle, so document ids may be null or duplicated.
    """
    return with_struct_fields(
        docs,
        F.struct(
            make_text_udf(codec.encode, "array<int>", _ENCODE_BATCH_BYTES)(
                "text"
            ).alias(output_col)
        ),
    )


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    input_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace `output_col` with the text decoded from `input_col`. A null list decodes to an empty string."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn(output_col, F.arrow_udf(decode, "string")(input_col))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_features)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
