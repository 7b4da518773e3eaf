"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, with the keys first, then a 1-based `rank_col` and the other columns.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so each task shuffles only a
    few rows per group regardless of group size.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).alias(rank_col)
    )
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, row_number, *non_key_cols).filter(F.col(rank_col) <= limit)
