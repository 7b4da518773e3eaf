"""Customer-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero, present
from paystrata.functions.money import total
from paystrata.operators.joins import lookup_join
from paystrata.reports.fraud import build_fraud_measures

_ZERO_FILL_COLUMNS = (
    "account_count",
    "transaction_count",
    "transaction_volume",
    "fraudulent_transactions",
    "fraud_exposure",
    "merchant_count",
)


def build_risk_profiles(
    fact: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per customer with activity, fraud measures and most frequent category across their accounts."""
    customer_accounts = accounts.filter(present("account_id", "customer_id")).select(
        "account_id", "customer_id"
    )
    customer_payments = lookup_join(fact, customer_accounts, ["account_id"], "inner")
    account_counts = customer_accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_count")
    )
    # Each merchant has one category, so distinct merchant counts are additive across categories.
    by_category = customer_payments.groupBy("customer_id", "merchant_category").agg(
        F.count("*").alias("transaction_count"),
        *build_fraud_measures(),
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.max("transaction_timestamp").alias("last_transaction_at"),
    )
    sort_key = F.when(
        present("merchant_category"),
        F.struct(-F.col("transaction_count"), "merchant_category"),
    )
    activity = by_category.groupBy("customer_id").agg(
        *[
            F.sum(name).alias(name)
            for name in (
                "transaction_count",
                "fraudulent_transactions",
                "merchant_count",
            )
        ],
        *[
            total(F.col(name)).alias(name)
            for name in ("transaction_volume", "fraud_exposure")
        ],
        F.max("last_transaction_at").alias("last_transaction_at"),
        F.min(sort_key)["merchant_category"].alias("top_category"),
    )
    return (
        customers.filter(present("customer_id"))
        .join(account_counts, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            "risk_segment",
            *[null_as_zero(name).alias(name) for name in _ZERO_FILL_COLUMNS],
            "last_transaction_at",
            "top_category",
        )
    )
