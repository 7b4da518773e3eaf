"""Feature engineering for the fraud models. Every feature is non-null and is 0 for a typical payment."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false, present, fraction_where
from paystrata.functions.times import start_of_month
from paystrata.operators.joins import lookup_join
from paystrata.plans.star import with_merchant_attributes
from paystrata.risk.baselines import compute_baseline_cents, with_baseline
from paystrata.risk.scoring import DEFAULT_RULE

# Non-feature columns passed through alongside the features.
PASSTHROUGH_COLUMNS = ("transaction_id", "transaction_timestamp", "is_fraud")

_TINY_AMOUNT = 5

# The subset of `payment_flags` that depends on merchant attributes.
_MERCHANT_FLAGS = ("risky_merchant", "cross_border_web")


def log_amount(amount: Column) -> Column:
    """Return log1p of the absolute amount, or null if the amount is not finite."""
    return F.when(F.abs(amount) < math.inf, F.log1p(F.abs(amount)))


def payment_flags() -> dict[str, Column]:
    """Return the boolean flags computed from a single fact row, without account history."""
    signals = DEFAULT_RULE.signals()
    is_tiny = F.col("amount") < _TINY_AMOUNT
    is_declined = F.col("status") == "declined"
    conditions = {
        **{
            name: signals[name]
            for name in ("risky_merchant", "night", "cross_border_web")
        },
        "web_channel": F.col("channel") == "web",
        "not_a_purchase": F.col("transaction_type") != "purchase",
        "tiny_amount": is_tiny,
        "declined": is_declined,
        "tiny_and_declined": is_tiny & is_declined,
    }
    return {name: null_as_false(condition) for name, condition in conditions.items()}


def account_holders(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each account's type and its customer's risk segment."""
    joined = lookup_join(
        accounts, customers.select("customer_id", "risk_segment"), ["customer_id"]
    )
    return joined.select("account_id", "account_type", "risk_segment")


def build_fraud_features(
    payments: DataFrame,
    history: DataFrame,
    merchants: DataFrame,
    holders: DataFrame | None = None,
    passthrough_cols: Sequence[str] = PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Return each payment's `passthrough_cols`, and its features as doubles.

    All account and merchant statistics come from `history`. Its labels are used only from the month after their
    payment, so a payment's label never leaks into its own features, even if it is part of the history.
    The timestamp is shuffled only if it is in `passthrough_cols`.
    """
    month = start_of_month("transaction_timestamp")
    labelled = history.filter(present("is_fraud", "transaction_timestamp")).withColumn(
        "month", month
    )
    base_rate = labelled.agg(fraction_where(F.col("is_fraud"))).first()[0] or 0.0
    # Payments are shuffled by merchant and by account, so shuffle a bitmask of the flags instead of the source strings.
    row_flags = payment_flags()
    bits = {
        name: flag.cast("int") * (1 << bit)
        for bit, (name, flag) in enumerate(row_flags.items())
    }
    flags = {name: F.getbit("flags", F.lit(bit)) for bit, name in enumerate(row_flags)}
    df = payments.withColumn(
        "flags", sum(bit for name, bit in bits.items() if name not in _MERCHANT_FLAGS)
    )
    df = with_merchant_attributes(df.withColumn("month", month), merchants)
    df = _with_historical_fraud_ratio(df, labelled, "merchant", base_rate)
    # The merchant flags only check whether the channel is web, so rebuild it from the bitmask to avoid shuffling it.
    df = df.withColumn("channel", F.when(flags["web_channel"] == 1, "web"))
    df = df.withColumn(
        "flags", F.col("flags") + sum(bits[name] for name in _MERCHANT_FLAGS)
    )
    df = _with_historical_fraud_ratio(
        with_baseline(df, compute_baseline_cents(history, sift=True)),
        labelled,
        "account",
        base_rate,
    )
    flags |= {
        name: signal
        for name, signal in DEFAULT_RULE.signals().items()
        if name not in row_flags
    }
    if holders is not None:
        df = lookup_join(df, holders, ["account_id"])
        flags |= {
            "credit_account": null_as_false(F.col("account_type") == "credit"),
            "medium_risk_customer": null_as_false(F.col("risk_segment") == "medium"),
            "high_risk_customer": null_as_false(F.col("risk_segment") == "high"),
        }
    numeric_features = {
        "amount_against_baseline": log_amount(F.col("amount"))
        - log_amount(F.col("baseline_cents") / 100),
        "account_fraud_record": F.col("account_fraud_record"),
        "merchant_fraud_record": F.col("merchant_fraud_record"),
    }
    features = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in (flags | numeric_features).items()
    ]
    return df.select(*passthrough_cols, *features)


def _with_historical_fraud_ratio(
    df: DataFrame, labelled: DataFrame, entity: str, base_rate: float
) -> DataFrame:
    """Add the entity's log ratio of observed to expected frauds over all earlier months, with add-one smoothing."""
    key = f"{entity}_id"
    running_window = Window.partitionBy(key).orderBy("month")
    log_ratio = F.log1p(F.sum("frauds").over(running_window)) - F.log1p(
        F.sum("payments").over(running_window) * base_rate
    )
    monthly_ratios = (
        labelled.groupBy(key, "month")
        .agg(F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds"))
        .withColumn("record", log_ratio)
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "record")), asc=False).alias(
                "records"
            )
        )
    )
    earlier_ratios = F.filter("records", lambda entry: entry["month"] < F.col("month"))
    return (
        lookup_join(df, monthly_ratios, [key])
        .withColumn(f"{entity}_fraud_record", F.get(earlier_ratios, 0)["record"])
        .drop("records")
    )
