"""Evaluate rule-based scores against fraud labels and build the review queue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import present, fraction_where
from paystrata.functions.money import sum_or_zero
from paystrata.operators.ranking import top_per_group
from paystrata.risk.scoring import SIGNALS


def compute_signal_lift(scored: DataFrame) -> DataFrame:
    """Compute the fraud rate of each signal combination and its `lift` over the base rate of labelled payments."""
    combinations = (
        scored.filter(present("is_fraud"))
        .groupBy(*SIGNALS, "score")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if("is_fraud").alias("fraudulent_transactions"),
            fraction_where(F.col("is_fraud")).alias("fraud_rate"),
        )
    )
    # An unpartitioned window is safe here: there are at most 16 combinations.
    global_window = Window.partitionBy()
    base_rate = F.sum("fraudulent_transactions").over(global_window) / F.sum(
        "transaction_count"
    ).over(global_window)
    return combinations.withColumn("lift", F.try_divide("fraud_rate", base_rate))


def compute_threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute alert count, precision and recall on labelled payments, using each distinct score as a threshold."""
    totals_by_score = (
        scored.filter(present("is_fraud"))
        .groupBy(F.col("score").cast("decimal(4,3)").alias("threshold"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("frauds"),
            sum_or_zero(F.when(F.col("is_fraud"), F.col("amount"))).alias("exposure"),
        )
    )
    # An unpartitioned window is safe here: there are at most 16 distinct scores.
    cumulative_window = Window.orderBy(F.desc("threshold"))
    total_frauds = F.sum("frauds").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    alert_count = F.sum("payments").over(cumulative_window)
    true_positives = F.sum("frauds").over(cumulative_window)
    return totals_by_score.select(
        "threshold",
        alert_count.alias("alert_count"),
        true_positives.alias("frauds_caught"),
        F.sum("exposure").over(cumulative_window).alias("exposure_caught"),
        (true_positives / alert_count).alias("alert_precision"),
        F.try_divide(true_positives, total_frauds).alias("fraud_recall"),
    )


def build_review_queue(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` highest-scoring approved payments per day, breaking ties by largest amount."""
    reviewable = scored.filter(
        (F.col("status") == "approved")
        & present("transaction_id", "transaction_timestamp")
    )
    candidates = reviewable.select(
        F.to_date("transaction_timestamp").alias("transaction_date"),
        "transaction_id",
        "account_id",
        "amount",
        "score",
    )
    sort_columns = [F.desc("score"), F.desc_nulls_last("amount"), "transaction_id"]
    return top_per_group(
        candidates, ["transaction_date"], sort_columns, top_n, "queue_position"
    )
