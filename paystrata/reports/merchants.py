"""Merchant-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero, present
from paystrata.functions.money import sum_rounded_amounts
from paystrata.functions.times import start_of_month
from paystrata.operators.joins import lookup_join
from paystrata.operators.quantiles import exact_median
from paystrata.operators.ranking import top_per_group
from paystrata.scratch import materialize


def get_top_merchants(
    payments: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top merchants by fraud exposure per month and category, breaking ties by lowest merchant ID."""
    exposures = (
        payments.filter(
            F.col("is_fraud") & present("transaction_timestamp", "merchant_id")
        )
        .groupBy(
            start_of_month("transaction_timestamp").alias("transaction_month"),
            "merchant_id",
        )
        .agg(
            F.count("*").alias("fraudulent_transactions"),
            sum_rounded_amounts(F.col("amount")).alias("fraud_exposure"),
        )
    )
    categories = merchants.select(
        "merchant_id", F.col("category").alias("merchant_category")
    )
    return top_per_group(
        lookup_join(exposures, categories, ["merchant_id"]),
        ["transaction_month", "merchant_category"],
        [F.desc("fraud_exposure"), "merchant_id"],
        top_n,
        "exposure_rank",
    ).withColumn("fraud_exposure", F.col("fraud_exposure").cast("double"))


def build_scorecards(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each known merchant's risk score, decline and fraud rates, and the fraud rate of its category peers."""
    merchant_payments = payments.filter(present("merchant_id"))
    merchant_counts = merchant_payments.groupBy("merchant_id").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("account_id").alias("account_count"),
        F.count_if(F.col("status") == "declined").alias("declines"),
        F.count_if("is_fraud").alias("frauds"),
    )
    medians = exact_median(
        merchant_payments, ["merchant_id"], F.col("amount"), "median_amount"
    )
    scorecards = materialize(
        merchants.filter(present("merchant_id"))
        .select("merchant_id", "category", "risk_score")
        .join(merchant_counts, "merchant_id", "left")
        .join(medians, "merchant_id", "left")
        .withColumns(
            {
                name: null_as_zero(name)
                for name in ("transaction_count", "account_count", "frauds")
            }
        )
    )
    category_totals = scorecards.groupBy("category").agg(
        F.sum("transaction_count").alias("category_count"),
        F.sum("frauds").alias("category_frauds"),
    )
    return lookup_join(
        scorecards, category_totals, ["category"], match_nulls=True
    ).selectExpr(
        "merchant_id",
        "category",
        "risk_score",
        "transaction_count",
        "account_count",
        "median_amount",
        "try_divide(declines, transaction_count) AS decline_rate",
        "try_divide(frauds, transaction_count) AS fraud_rate",
        "try_divide(category_frauds - frauds, category_count - transaction_count) AS peer_fraud_rate",
    )


def find_fraud_spikes(
    payments: DataFrame, min_frauds: int = 5, factor: int = 4, lookback_weeks: int = 4
) -> DataFrame:
    """Find weeks (starting Monday) when a merchant's fraud count reaches `min_frauds` and `factor` times the expected.

    The baseline rate covers the previous `lookback_weeks` weeks, smoothed by adding 1 fraud and 100 payments. A
    merchant with no history therefore defaults to 1%, and one with no prior fraud is not flagged for a single case.
    """
    week_start = F.trunc(F.to_date("transaction_timestamp"), "week").alias("week_start")
    lookback = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    payment_count = F.col("transaction_count")
    fraud_count = F.col("fraudulent_transactions")
    baseline_rate = (null_as_zero(F.sum(fraud_count).over(lookback)) + 1) / (
        null_as_zero(F.sum(payment_count).over(lookback)) + 100
    )
    return (
        payments.filter(present("merchant_id", "transaction_timestamp"))
        .groupBy("merchant_id", week_start)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if("is_fraud").alias("fraudulent_transactions"),
        )
        .withColumn("expected_frauds", payment_count * baseline_rate)
        .filter(
            (fraud_count >= min_frauds)
            & (fraud_count >= factor * F.col("expected_frauds"))
        )
    )
