"""Approximate aggregations using sketches whose size is independent of the input volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.text import normalize_text
from paystrata.functions.times import start_of_month

# 2 ** 15 registers: 16 kB per sketch and a standard error of 0.6%.
_REGISTER_BITS = 15

# A frequent-items sketch with m counters has an error below 4 / m of the row count.
_COUNTER_ERROR_FACTOR = 4


def estimate_baselines(payments: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return each account's exact `amount_count` and approximate median (`baseline`), accurate to `rank_error`."""
    median = F.percentile_approx("amount", 0.5, round(1 / rank_error))
    return (
        payments.filter(present("account_id", "amount"))
        .groupBy("account_id")
        .agg(F.count("*").alias("amount_count"), median.alias("baseline"))
    )


def estimate_amount_percentiles(
    fact: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount percentiles per merchant category and channel, each within `rank_error` of its true rank."""
    estimates = F.percentile_approx(
        "amount",
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        fact.filter(present("amount"))
        .groupBy("merchant_category", "channel")
        .agg(
            F.count("*").alias("amount_count"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def daily_account_sketches(raw_transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of active accounts per channel and day. Duplicate rows have no effect."""
    # Hash the ID so that empty IDs are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), _REGISTER_BITS)
    return (
        raw_transactions.filter(present("account_id", "timestamp"))
        .groupBy(
            normalize_text("channel").alias("channel"),
            F.to_date("timestamp").alias("transaction_date"),
        )
        .agg(sketch.alias("sketch"))
    )


def estimate_active_accounts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct accounts over trailing windows ending on each sketch's date."""
    date_window = Window.partitionBy("channel").orderBy(F.unix_date("transaction_date"))
    merged = {
        days: F.hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(f"accounts_{days}d")
        for days, sketch in merged.items()
    ]
    return sketches.select("channel", "transaction_date", *estimates)


def find_heavy_hitter_merchants(
    raw_transactions: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find merchants with at least `min_share` of a month's rows, using one frequent-items sketch per month.

    The estimation error is at most `max_error` of the month's row count. There are no false negatives, and no
    merchant with a share below `min_share - 2 * max_error` is reported.
    """
    share_threshold = min_share - max_error
    top_k = math.ceil(1 / (share_threshold - max_error))
    num_counters = max(math.ceil(_COUNTER_ERROR_FACTOR / max_error), top_k)
    top_merchants = F.expr(f"approx_top_k(merchant_id, {top_k}, {num_counters})")
    return (
        raw_transactions.filter(present("merchant_id", "timestamp"))
        .groupBy(start_of_month("timestamp").alias("transaction_month"))
        .agg(F.count("*").alias("month_rows"), top_merchants.alias("leaders"))
        .select("*", F.inline("leaders").alias("merchant_id", "estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("month_rows") * share_threshold)
        .select("transaction_month", "merchant_id", "month_rows", "estimated_rows")
    )
