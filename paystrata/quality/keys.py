"""Key uniqueness and referential integrity checks. Neither constraint is enforced at ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present


def find_duplicate_keys(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null `key_value` that occurs more than once per `within` group, with its `occurrences`."""
    return (
        df.filter(present(key))
        .groupBy(*within, F.col(key).alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return non-null foreign keys missing from `parent_df`, with row counts and first and last ingestion times.

    Both sides are reduced to one row per key before the anti join.
    """
    return (
        child_df.filter(present(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .join(parent_df.select(key).distinct(), key, "left_anti")
        .withColumnRenamed(key, "missing_id")
    )
