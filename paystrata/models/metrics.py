"""Exact ranking metrics for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.running import sum_before


def roc_auc(scored: DataFrame, score_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC per group: the probability that a fraud outscores a legitimate payment, counting ties as half."""
    counts_by_score = scored.groupBy(*keys, score_col).agg(
        F.count_if("is_fraud").cast("double").alias("frauds"),
        F.count_if(~F.col("is_fraud")).alias("legitimate"),
    )
    mann_whitney_u = F.sum(
        F.col("frauds") * (F.col("outscored") + F.col("legitimate") / 2)
    )
    return (
        sum_before(counts_by_score, keys, [score_col], F.col("legitimate"), "outscored")
        .groupBy(*keys)
        .agg(
            F.try_divide(mann_whitney_u, F.sum("frauds") * F.sum("legitimate")).alias(
                "roc_auc"
            )
        )
    )
