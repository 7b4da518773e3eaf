"""Per-account amount baselines: the exact median over payments of every type and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.money import to_cents
from paystrata.functions.times import start_of_month
from paystrata.operators.joins import lookup_join
from paystrata.operators.quantiles import exact_median


def compute_median_amounts(payments: DataFrame) -> DataFrame:
    """Compute `amount_count` and the unrounded median `baseline` for each account with a non-null amount."""
    medians = exact_median(
        payments.filter(present("account_id")),
        ["account_id"],
        F.col("amount"),
        "baseline",
    )
    return medians.withColumnRenamed("value_count", "amount_count")


def compute_baseline_cents(payments: DataFrame, sift: bool = False) -> DataFrame:
    """Compute each account's median amount as `baseline_cents`, using whole-cent amounts for exact comparisons."""
    cents = to_cents(F.col("amount"))
    account_payments = payments.filter(present("account_id"))
    return exact_median(
        account_payments, ["account_id"], cents, "baseline_cents", sift
    ).drop("value_count")


def with_baseline(payments: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the account's `baseline_cents` from the output of `compute_baseline_cents`, or null if unmatched."""
    return lookup_join(payments, baselines, ["account_id"])


def with_historical_baseline(payments: DataFrame) -> DataFrame:
    """Add `baseline_cents` computed only from the account's prior calendar months, to avoid leaking future data."""
    with_month = payments.withColumn("month", start_of_month("transaction_timestamp"))
    valid_payments = with_month.filter(present("account_id", "month"))
    cents = to_cents(F.col("amount"))
    amounts = valid_payments.select(
        "account_id", F.col("month").alias("spent_in"), cents.alias("cents")
    )
    active_months = valid_payments.select("account_id", "month").distinct()
    prior_amounts = lookup_join(
        amounts,
        active_months,
        ["account_id"],
        "inner",
        where=F.col("spent_in") < F.col("month"),
    )
    baselines = exact_median(
        prior_amounts, ["account_id", "month"], F.col("cents"), "baseline_cents"
    )
    return lookup_join(with_month, baselines, ["account_id", "month"]).drop(
        "month", "value_count"
    )
