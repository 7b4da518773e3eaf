"""Exact medians and percentiles per key, without collecting a key's values in a single task.

Spark's exact `median` holds all of a group's distinct values in memory. This module first builds a histogram with
narrow logarithmic buckets (`_band`), finds the bucket containing each target rank, and sorts only that bucket's
distinct values. A bucket is 9% wide, so around 50.00 it holds about 450 distinct amounts regardless of row count.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import any_of
from paystrata.operators.joins import lookup_join
from paystrata.operators.skew import apply_skew_aware
from paystrata.scratch import materialize

_BANDS_PER_DOUBLING = 8


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    sift: bool = False,
) -> DataFrame:
    """Return the keys, `value_count` and the median of non-null values, averaging the middle two for even counts.

    With `sift`, keys are counted eagerly and only hot keys are bucketed. Use it when `rows` is cheap to re-read.
    """
    select_in_memory, select_bucketed = (
        partial(selector, keys=keys, value=value, ranks=_middle_ranks())
        for selector in (_collect_values_at_ranks, _values_at_ranks)
    )
    return _average_middle_values(
        (
            apply_skew_aware(rows, keys, select_in_memory, select_bucketed)
            if sift
            else select_bucketed(rows)
        ),
        output_col,
    )


def exact_median_before(
    rows: DataFrame, key: str, period_col: str, value: Column, output_col: str
) -> DataFrame:
    """Compute `exact_median` per key and period over all earlier periods. The key and period must not be null.

    Each key's histogram by bucket and period is small regardless of row count. Cumulative counts locate each
    period's median buckets, and only the distinct values in those buckets are joined back.
    """
    value_counts = materialize(
        rows.groupBy(key, period_col, value.alias("_value"))
        .count()
        .withColumn("_band", _band("_value"))
    )
    histogram = F.col("_cells")
    initial_state = F.expr("struct(0L AS reached, double(null) AS band)")

    def sum_counts(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
        )

    def find_bucket(rank: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_acc = F.struct(
                (acc.reached + entry["count"]).alias("reached"),
                entry["_band"].alias("band"),
            )
            return F.when(acc.reached < rank, next_acc).otherwise(acc)

        return F.aggregate(histogram, initial_state, accumulate)["band"]

    target_buckets = (
        value_counts.groupBy(key, "_band", period_col)
        .agg(F.sum("count").alias("count"))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("_band", period_col, "count"))).alias(
                "_cells"
            )
        )
        .withColumn(period_col, F.explode(F.array_distinct(histogram[period_col])))
        .withColumn(
            "_cells",
            F.filter(
                histogram,
                lambda entry: entry["_band"].isNotNull()
                & (entry[period_col] < F.col(period_col)),
            ),
        )
        .withColumn("value_count", sum_counts(histogram))
        .withColumn(
            "_band",
            F.explode(
                F.array_distinct(F.array(*map(find_bucket, _middle_ranks().values())))
            ),
        )
        .withColumn(
            "_below",
            sum_counts(
                F.filter(histogram, lambda entry: entry["_band"] < F.col("_band"))
            ),
        )
        .drop("_cells")
    )
    is_earlier = F.col("_seen_in") < F.col(period_col)
    candidates = lookup_join(
        value_counts.withColumnRenamed(period_col, "_seen_in"),
        target_buckets,
        [key, "_band"],
        "inner",
        where=is_earlier,
    )
    return _average_middle_values(
        _select_ranks_from_bands(
            candidates, [key, period_col], F.sum("count"), _middle_ranks()
        ),
        output_col,
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the keys, `value_count` and one column per named percentile (0-100), using the nearest-rank method."""
    ranks = {
        name: F.expr(f"greatest(1, (value_count * {percent} + 99) div 100)")
        for name, percent in percentiles.items()
    }
    return _values_at_ranks(rows, keys, value, ranks)


def _middle_ranks() -> dict[str, Column]:
    return {
        "_lower": F.expr("(value_count + 1) div 2"),
        "_upper": F.expr("value_count div 2 + 1"),
    }


def _average_middle_values(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(output_col, F.col("_lower") / 2 + F.col("_upper") / 2).drop(
        "_lower", "_upper"
    )


def _band(value: str) -> Column:
    """Map a value to one of a bounded set of logarithmic buckets. The mapping is monotonically non-decreasing."""
    return F.signum(value) * F.rint(F.log2(1 + F.abs(value)) * _BANDS_PER_DOUBLING)


def _collect_values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, Column]
) -> DataFrame:
    """Compute `_values_at_ranks` in a single shuffle, for keys whose values fit in one row."""
    sorted_values = F.sort_array(F.collect_list(value)).alias("_values")
    collected_df = rows.filter(value.isNotNull()).groupBy(*keys).agg(sorted_values)
    rank_values = {
        name: F.element_at("_values", rank.cast("int")) for name, rank in ranks.items()
    }
    return (
        collected_df.withColumn("value_count", F.size("_values").cast("long"))
        .withColumns(rank_values)
        .drop("_values")
    )


def _values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, Column]
) -> DataFrame:
    """Select each key's values at the given 1-based ranks, which are expressions over `value_count`."""
    bucketed_df = (
        rows.filter(value.isNotNull())
        .select(*keys, value.alias("_value"))
        .withColumn("_band", _band("_value"))
    )
    count_below = F.col("_below")
    bucket_size = F.col("count")
    running_window = Window.partitionBy("_digest", *keys).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_stats = {
        "_below": F.sum("count").over(running_window) - bucket_size,
        "value_count": F.sum("count").over(full_window),
    }
    target_buckets = (
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .withColumn("_digest", F.xxhash64(*keys))
        .withColumns(bucket_stats)
        .filter(
            any_of(
                rank.between(count_below + 1, count_below + bucket_size)
                for rank in ranks.values()
            )
        )
        .drop("count", "_digest")
    )
    return _select_ranks_from_bands(
        lookup_join(
            bucketed_df, target_buckets, [*keys, "_band"], "inner", match_nulls=True
        ),
        keys,
        F.count("*"),
        ranks,
    )


def _select_ranks_from_bands(
    candidates: DataFrame,
    keys: Sequence[str],
    count_expr: Column,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Sort the target buckets' distinct values, weighted by the aggregate `count_expr`, and select those at `ranks`."""
    cumulative_count = F.col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy("_value")
    )
    rank_values = [
        F.min(F.when(F.col("_reached") >= rank, F.col("_value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        candidates.groupBy(*keys, "value_count", "_band", "_below", "_value")
        .agg(count_expr.alias("count"))
        .repartition(*keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "value_count")
        .agg(*rank_values)
    )
