"""Skew handling: detect hot keys that are too large for one task and process them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS_PER_KEY = 100_000

Transform = Callable[[DataFrame], DataFrame]


def apply_skew_aware(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: Transform,
    skew_transform: Transform,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply the more expensive `skew_transform` to hot keys and `default_transform` to the rest.

    `default_transform` may process all of a key's rows in one task. Keys are counted eagerly; pass `counted` to count
    them from a cheaper source than `df`. Only hot key hashes are collected, at most one per `MOST_ROWS_PER_KEY` rows.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = (df if counted is None else counted).groupBy(key_hash).count()
    if not (
        hot_hashes := [
            hash_value
            for hash_value, _ in key_counts.filter(
                F.col("count") > MOST_ROWS_PER_KEY
            ).collect()
        ]
    ):
        return default_transform(df)
    return default_transform(df.filter(~key_hash.isin(hot_hashes))).unionByName(
        skew_transform(df.filter(key_hash.isin(hot_hashes)))
    )
