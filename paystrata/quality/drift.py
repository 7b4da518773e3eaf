"""Payment feature drift, measured against the first month as the baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.times import start_of_month
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize

AMOUNT_BAND_LIMITS = (10, 50, 250)

# Added to every count to keep the PSI finite when a value appears in only one of the two months.
_SMOOTHING = 0.5


def _build_feature_columns() -> dict[str, Column]:
    return {
        "channel": F.col("channel"),
        "type": F.col("transaction_type"),
        "hour": F.hour("transaction_timestamp"),
        "amount_band": sum(
            (F.col("amount") >= limit).cast("int") for limit in AMOUNT_BAND_LIMITS
        ),
    }


def compute_feature_drift(payments: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of channel, type, hour and amount band per month after the first.

    Null is a separate category. `value_count` is the number of distinct values across the month and the baseline month.
    """
    feature_structs = [
        F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value"))
        for name, value in _build_feature_columns().items()
    ]
    counts_df = materialize(
        payments.filter(present("transaction_timestamp"))
        .select(
            start_of_month("transaction_timestamp").alias("transaction_month"),
            F.inline(F.array(*feature_structs)),
        )
        .groupBy("feature", "transaction_month", "value")
        .count()
    )
    month = F.col("transaction_month")
    keys = ["feature", "transaction_month"]
    is_baseline = month == counts_df.agg(F.min(month)).scalar()
    comparison_df = counts_df.filter(~is_baseline)
    baseline_per_month_df = (
        counts_df.filter(is_baseline)
        .withColumn("months", comparison_df.agg(F.collect_set(month)).scalar())
        .selectExpr(
            "feature",
            "explode(months) AS transaction_month",
            "value",
            "0L AS seen",
            "count AS base_seen",
        )
    )
    smoothed_df = (
        comparison_df.selectExpr(*keys, "value", "count AS seen", "0L AS base_seen")
        .unionByName(baseline_per_month_df)
        .groupBy(*keys, "value")
        .agg(
            (F.sum("seen") + _SMOOTHING).alias("weight"),
            (F.sum("base_seen") + _SMOOTHING).alias("base_weight"),
        )
    )
    totals_df = smoothed_df.groupBy(*keys).agg(
        F.sum("weight").alias("total"), F.sum("base_weight").alias("base_total")
    )
    share = F.col("weight") / F.col("total")
    base_share = F.col("base_weight") / F.col("base_total")
    return (
        lookup_join(smoothed_df, totals_df, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.sum((share - base_share) * F.log(share / base_share)).alias("psi"),
        )
    )
