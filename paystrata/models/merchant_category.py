"""Naive Bayes classifier that predicts a merchant's category from its payments.

The model is a table of counts, so a merchant's own contribution can be subtracted exactly (leave-one-out). Its
declared category therefore never influences its prediction, and an incorrect one shows up as a mismatch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero, present
from paystrata.models.traits import CATEGORIES, amount_band, channel, hour, kind
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize

# Weights are fixed-point integers with this many units per payment, so subtracting them is exact.
_UNITS_PER_PAYMENT = 1000


def predict_categories(
    payments: DataFrame, merchants: DataFrame, max_influence: float = 100
) -> DataFrame:
    """Return the `declared_category` (null if unrecognized) and `predicted_category` of each merchant with payments.

    A merchant's profile uses all its payments. In training, its weight is capped at `max_influence` payments so that
    one large merchant cannot dominate its category: 1 weights merchants equally, and infinity weights payments equally.
    """
    features = (channel(), kind(), hour(), amount_band())
    num_feature_values = sum(feature.size for feature in features)
    declared_categories = merchants.filter(
        F.col("category").isin(*CATEGORIES)
    ).selectExpr("merchant_id", "category AS declared_category")
    exploded_features = F.posexplode(
        F.array(*[feature.value for feature in features])
    ).alias("trait", "value")
    # A merchant has at most one row per (feature, value) pair.
    merchant_window = Window.partitionBy("merchant_id")
    scale_factor = F.least(
        F.lit(1.0), max_influence * len(features) / F.sum("count").over(merchant_window)
    )
    profiles = materialize(
        payments.filter(present("merchant_id"))
        .select("merchant_id", exploded_features)
        .groupBy("merchant_id", "trait", "value")
        .count()
        .withColumn(
            "weight", F.ceil(F.col("count") * scale_factor * _UNITS_PER_PAYMENT)
        )
        .withColumn("own_total", F.sum("weight").over(merchant_window))
        .join(declared_categories, "merchant_id", "left")
    )
    # One row per (feature, value) pair, so it is small enough to broadcast.
    feature_weights = (
        profiles.groupBy("trait", "value")
        .pivot("declared_category", list(CATEGORIES))
        .sum("weight")
    )
    category_totals = (
        profiles.groupBy("declared_category")
        .agg(F.count_distinct("merchant_id"), F.sum("weight"))
        .collect()
    )
    category_totals = {
        category: (num_merchants, total_weight)
        for category, num_merchants, total_weight in category_totals
    }

    def log_posterior(category: str) -> Column:
        num_merchants, total_weight = category_totals.get(category, (0, 0))
        is_declared = F.col("declared_category").eqNullSafe(category).cast("long")
        smoothed_count = (
            null_as_zero(category) - is_declared * F.col("weight") + _UNITS_PER_PAYMENT
        )
        smoothed_total = (
            total_weight
            - is_declared * F.col("own_total")
            + _UNITS_PER_PAYMENT * num_feature_values
        )
        return F.log(num_merchants + 1 - is_declared) + F.sum(
            F.col("count") * F.log(smoothed_count / smoothed_total)
        )

    scores = [
        F.struct(log_posterior(name).alias("belief"), F.lit(name).alias("category"))
        for name in CATEGORIES
    ]
    return (
        lookup_join(profiles, F.broadcast(feature_weights), ["trait", "value"])
        .groupBy("merchant_id", "declared_category")
        .agg(F.greatest(*scores)["category"].alias("predicted_category"))
    )
