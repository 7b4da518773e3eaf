"""Semi-joins and Bloom filters for looking up a batch of keys in a much larger table without a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import common_key_types, lookup_join
from paystrata.scratch import materialize

# Below roughly this many keys, Spark uses a broadcast join, which outperforms a Bloom filter.
BLOOM_FILTER_MIN_KEYS = 1_000_000

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6
# Cap the filter at 32 MB. Above roughly 12 million keys, the false positive rate increases.
_MAX_WORDS = 1 << 22
_WORDS_PER_PAGE = 1 << 12


def semi_join(
    rows: DataFrame,
    keys: DataFrame,
    few: int = BLOOM_FILTER_MIN_KEYS,
    many: float = math.inf,
) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`, using null-safe equality. `keys` is read more than once.

    With at least `few` keys, a Bloom filter drops most non-matching rows during the scan, so the shuffle scales with
    the key count rather than the table size. With `many` keys or more, the filter is not worth its cost and is skipped.
    """
    if few <= (num_keys := keys.count()) < many:
        key_hash = _digest(rows, keys)
        rows = rows.filter(
            _might_contain(
                _build_bitmap(keys.select(key_hash), num_keys), key_hash, num_keys
            )
        )
    return lookup_join(rows, keys, keys.columns, "left_semi", match_nulls=True)


def rows_possibly_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximate `semi_join` without a join, allowing false positive keys. `keys` may contain duplicates."""
    return rows.filter(might_match_keys(rows, keys))


def might_match_keys(rows: DataFrame, keys: DataFrame) -> Column:
    """The condition of `rows_possibly_among`, which is never null. `keys` is read twice now, and not again."""
    key_hash = _digest(rows, keys)
    return _build_bloom_predicate(keys.select(key_hash), key_hash)


def might_be_repeated(
    rows: DataFrame, keys: Sequence[str], min_count: int = 2
) -> Column:
    """Build a non-null predicate matching keys that occur at least `min_count` times, plus a few false positives.

    `rows` is read once eagerly, and only the key hashes are shuffled.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") >= min_count)
    )
    return _build_bloom_predicate(
        materialize(duplicate_hashes.select("digest")), key_hash
    )


def _digest(rows: DataFrame, keys: DataFrame) -> Column:
    return F.xxhash64(
        *[
            F.col(name).cast(dtype)
            for name, dtype in common_key_types(rows, keys, keys.columns).items()
        ]
    )


def _build_bloom_predicate(hashes_df: DataFrame, key_hash: Column) -> Column:
    num_keys = hashes_df.count()
    return (
        _might_contain(
            materialize(_build_bitmap(hashes_df, num_keys)), key_hash, num_keys
        )
        if num_keys
        else F.lit(False)
    )


def _bloom_word_count(num_keys: int) -> int:
    return min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)


def _word_index_and_mask(key_hash: Column, num_keys: int) -> tuple[Column, Column]:
    """Locate a key in the blocked Bloom filter. Its bits share one 64-bit word, so a probe is a single lookup."""
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return F.pmod(F.xxhash64(key_hash), F.lit(_bloom_word_count(num_keys))), mask


def _build_bitmap(hashes_df: DataFrame, num_keys: int) -> DataFrame:
    """Build the bitmap as a single row. Words are sorted per page, so the final task only concatenates pages in order."""
    word_masks = (
        hashes_df.toDF("digest")
        .select(*_word_index_and_mask(F.col("digest"), num_keys))
        .toDF("id", "word")
    )
    return (
        word_masks.union(
            hashes_df.sparkSession.range(_bloom_word_count(num_keys)).selectExpr(
                "id", "0L"
            )
        )
        .groupBy("id")
        .agg(F.bit_or("word").alias("word"))
        .groupBy(F.expr(f"id div {_WORDS_PER_PAGE}").alias("page"))
        .agg(F.expr("sort_array(collect_list(struct(id, word))).word AS words"))
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(page, words))).words) AS words"
            )
        )
    )


def _might_contain(bitmap: DataFrame, key_hash: Column, num_keys: int) -> Column:
    word_index, mask = _word_index_and_mask(key_hash, num_keys)
    return F.get(bitmap.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
