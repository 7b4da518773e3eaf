"""Rolling sums per key over lookback and lookahead time windows.

The input has one row per key and distinct timestamp. Windows are partitioned into time blocks, so each window
partition holds at most a few blocks' worth of a key's rows, even for hot keys.
"""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero
from paystrata.functions.times import to_micros


class RangeSum(NamedTuple):
    """A column to sum between the inclusive offsets `start` and `end`, relative to each row's timestamp."""

    column: str
    start: timedelta
    end: timedelta


def with_range_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    range_sums: Mapping[str, RangeSum],
    previous: str | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Add one column per range sum (0 for an empty range) and optionally a `previous` column with the prior timestamp.

    The block size is the longest lookback or lookahead, and each row is replicated to the adjacent blocks that need it.
    Each sum is the difference of two running totals, because a sliding frame would re-sum the range for every row.
    The previous timestamp can be any number of blocks back, so each block also receives the last timestamp before it.
    If given, the unaggregated `events` behind `df` supply those timestamps, which avoids aggregating them twice.
    """
    max_lookback = max(-to_micros(spec.start) for spec in range_sums.values())
    max_lookahead = max(to_micros(spec.end) for spec in range_sums.values())
    shifts = [0] + [
        shift
        for shift, extent in ((1, max_lookback), (-1, max_lookahead))
        if extent > 0
    ]
    block_size = max(max_lookback, max_lookahead, 1)
    epoch_micros = F.col("_tick")
    block_start = epoch_micros - F.pmod(epoch_micros, F.lit(block_size))
    block_window = Window.partitionBy(key, "_block").orderBy("_tick")

    def sum_to_offset(column: str, offset: int) -> Column:
        return null_as_zero(
            F.sum(column).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    output_cols = {
        name: sum_to_offset(spec.column, to_micros(spec.end))
        - sum_to_offset(spec.column, to_micros(spec.start) - 1)
        for name, spec in range_sums.items()
    }
    micros_df = df.withColumn("_tick", F.unix_micros(time_col))
    blocks_df = micros_df.withColumn("_shift", F.explode(F.lit(shifts)))
    blocks_df = blocks_df.withColumn(
        "_block", block_start + F.col("_shift").cast("long") * block_size
    )
    if previous is not None:
        previous_block_max = F.lag("_tick").over(
            Window.partitionBy(key).orderBy("_block")
        )
        timestamps_df = (
            micros_df
            if events is None
            else events.withColumn("_tick", F.unix_micros(time_col))
        )
        carry_df = timestamps_df.groupBy(key, block_start.alias("_block")).agg(
            F.max(epoch_micros).alias("_tick")
        )
        carry_df = carry_df.withColumn("_tick", previous_block_max).filter(
            epoch_micros.isNotNull()
        )
        blocks_df = blocks_df.unionByName(carry_df, allowMissingColumns=True)
        output_cols[previous] = F.timestamp_micros(
            F.lag(epoch_micros).over(block_window)
        )
    return (
        blocks_df.withColumns(output_cols)
        .filter(F.col("_shift") == 0)
        .drop("_tick", "_shift", "_block")
    )
