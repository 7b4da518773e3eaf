"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.membership import might_be_repeated
from paystrata.operators.ranking import top_per_group


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "ingested_at",
    columns: Sequence[str] | None = None,
    sift: bool = False,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by`. Null is treated as a regular key value.

    Ties are broken by the remaining columns in schema order, descending with nulls last, so the result never
    depends on partitioning. Each task deduplicates locally before the shuffle, which reduces a hot key to
    one row per task.

    `columns` selects the output columns. Columns after the last selected one cannot affect the result and are pruned.

    `sift` eagerly scans for duplicate keys, so that rows with unique keys can skip the sort and shuffle. Use it for
    stored events, which are cheap to rescan, but not for snapshots, in which every key is duplicated.
    """
    output_cols = list(columns or df.columns)
    if sift:
        maybe_duplicate = might_be_repeated(df, keys)
        return (
            df.filter(~maybe_duplicate)
            .select(*output_cols)
            .union(latest(df.filter(maybe_duplicate), keys, order_by, columns))
        )
    tiebreak_cols = [name for name in df.columns if name not in (*keys, order_by)]
    while tiebreak_cols and tiebreak_cols[-1] not in output_cols:
        tiebreak_cols.pop()
    sort_order = [F.desc(name) for name in (order_by, *tiebreak_cols)]
    return top_per_group(df, keys, sort_order, 1, "_rank").select(*output_cols)
