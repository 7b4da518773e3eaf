"""Velocity features that summarize an account's recent activity before each payment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false, null_as_zero, present
from paystrata.functions.money import round_to_cents, sum_rounded_amounts
from paystrata.functions.times import ONE_MICROSECOND, to_micros, seconds_between
from paystrata.operators.joins import lookup_join
from paystrata.operators.skew import apply_skew_aware
from paystrata.operators.timeline import RangeSum, with_range_sums
from paystrata.scratch import materialize

_TIMESTAMP_COLUMN = "transaction_timestamp"
_HOUR = timedelta(hours=1)
_DAY = timedelta(hours=24)
_RANGE_SUMS = {
    "count_1h": RangeSum("payments", -_HOUR, -ONE_MICROSECOND),
    "count_24h": RangeSum("payments", -_DAY, -ONE_MICROSECOND),
    "amount_24h": RangeSum("spent", -_DAY, -ONE_MICROSECOND),
    "declined_24h": RangeSum("declines", -_DAY, -ONE_MICROSECOND),
}


def compute_velocity_features(payments: DataFrame) -> DataFrame:
    """Compute features from the account's strictly earlier payments, for each payment with an account and timestamp.

    Returns 1-hour and 24-hour payment counts, the 24-hour amount and decline count, seconds since the previous
    payment, and whether the merchant is new to the account. Payments with the same timestamp exclude each other.
    """
    columns = (
        "transaction_id",
        "account_id",
        "merchant_id",
        "amount",
        "status",
        _TIMESTAMP_COLUMN,
    )
    events = materialize(
        payments.filter(present("account_id", _TIMESTAMP_COLUMN)).select(*columns)
    )
    return apply_skew_aware(
        events,
        ["account_id"],
        _compute_features_by_account,
        _compute_features_by_account_day,
    )


def _compute_features_by_account(events: DataFrame) -> DataFrame:
    """Compute the features with a single shuffle, processing each account in one task."""
    account_window = Window.partitionBy("account_id").orderBy("tick")

    def aggregate_up_to(aggregate: Column, offset: timedelta) -> Column:
        return aggregate.over(
            account_window.rangeBetween(Window.unboundedPreceding, to_micros(offset))
        )

    def sum_over_range(spec: RangeSum) -> Column:
        upper, lower = (
            null_as_zero(aggregate_up_to(F.sum(spec.column), offset))
            for offset in (spec.end, spec.start - ONE_MICROSECOND)
        )
        return upper - lower

    measures = {
        "tick": F.unix_micros(_TIMESTAMP_COLUMN),
        "payments": F.lit(1),
        "spent": round_to_cents(F.col("amount")),
        "declines": (F.col("status") == "declined").cast("int"),
    }
    activity_columns = {
        name: sum_over_range(spec) for name, spec in _RANGE_SUMS.items()
    } | {"previous": aggregate_up_to(F.max(_TIMESTAMP_COLUMN), -ONE_MICROSECOND)}
    first_visit = F.when(
        present("merchant_id"),
        F.min(_TIMESTAMP_COLUMN).over(Window.partitionBy("account_id", "merchant_id")),
    )
    with_measures = events.repartition("account_id").withColumns(measures)
    return _select_features(
        with_measures.withColumns(activity_columns).withColumn(
            "first_visit", first_visit
        )
    )


def _compute_features_by_account_day(events: DataFrame) -> DataFrame:
    """Compute the features with each account's payments spread across many tasks to handle skew."""
    timestamp_totals = events.groupBy("account_id", _TIMESTAMP_COLUMN).agg(
        F.count("*").alias("payments"),
        sum_rounded_amounts(F.col("amount")).alias("spent"),
        F.count_if(F.col("status") == "declined").alias("declines"),
    )
    activity = with_range_sums(
        timestamp_totals,
        "account_id",
        _TIMESTAMP_COLUMN,
        _RANGE_SUMS,
        previous="previous",
        events=events,
    )
    first_visits = events.groupBy("account_id", "merchant_id").agg(
        F.min(_TIMESTAMP_COLUMN).alias("first_visit")
    )
    with_first_visit = lookup_join(events, first_visits, ["account_id", "merchant_id"])
    return _select_features(
        lookup_join(with_first_visit, activity, ["account_id", _TIMESTAMP_COLUMN])
    )


def _select_features(activity: DataFrame) -> DataFrame:
    return activity.select(
        "transaction_id",
        "account_id",
        "count_1h",
        "count_24h",
        F.col("amount_24h").cast("double"),
        "declined_24h",
        seconds_between("previous", _TIMESTAMP_COLUMN).alias("seconds_since_previous"),
        null_as_false(F.col("first_visit") == F.col(_TIMESTAMP_COLUMN)).alias(
            "new_merchant"
        ),
    )
