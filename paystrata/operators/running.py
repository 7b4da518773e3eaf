"""Running aggregates over ordered groups of any size.

A window function processes an entire group in one task. This module range-partitions rows by the group and sort
keys together, which splits a large group into consecutive chunks. Each chunk is scanned in its own task, and the
result is combined with the aggregate carried over from the preceding chunks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import any_of, null_as_zero, present
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize

SortKeys = Sequence[Column | str]


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the group's preceding rows (0 for the first row). `order` must have no ties."""
    return sums_before(rows, keys, order, {output_col: value})


def sums_before(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, values: Mapping[str, Column]
) -> DataFrame:
    """Compute `sum_before` for several named values in one pass."""
    return _scan(
        rows,
        keys,
        order,
        values,
        F.sum,
        lambda carry, local_sum: null_as_zero(carry) + null_as_zero(local_sum),
    )


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows (null for the first row). `order` must have no ties."""
    return _scan(rows, keys, order, {output_col: value}, F.max, F.greatest)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. With no keys, rows are numbered globally."""
    return sum_before(rows, keys, order, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col) + 1
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the chunk IDs to keep them consistent across both uses.
    chunked_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_chunk", F.spark_partition_id()
        )
    )
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a chunk's first group can continue from an earlier chunk, so there is at most one carry row per partition.
    carry_cols = {name: f"_carried_{name}" for name in values}
    carry_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(
            *[
                aggregate(value).alias(carry_cols[name])
                for name, value in values.items()
            ]
        )
        .withColumns(
            {
                carry_col: aggregate(F.col(carry_col)).over(preceding_chunks)
                for carry_col in carry_cols.values()
            }
        )
        .filter(any_of(map(present, carry_cols.values())))
    )
    scanned_df = chunked_df.withColumns(
        {name: aggregate(value).over(preceding_rows) for name, value in values.items()}
    )
    return (
        lookup_join(
            scanned_df, F.broadcast(carry_df), [*keys, "_chunk"], match_nulls=True
        )
        .withColumns(
            {name: combine(F.col(carry_cols[name]), F.col(name)) for name in values}
        )
        .drop("_chunk", *carry_cols.values())
    )
