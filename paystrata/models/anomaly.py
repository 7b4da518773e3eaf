"""Unsupervised anomaly scoring of payments relative to their account and merchant.

Each account and merchant gets a fixed-size profile: the moments of its log amounts and the value counts of a few
categorical features. A payment is scored against the leave-one-out profile, smoothed towards the global profile so
that a sparse history has little effect. Surprisals are negative log probabilities, so they are additive.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero, present
from paystrata.models import traits
from paystrata.models.features import log_amount
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize

# The categorical features profiled for each entity type.
_PROFILE_FEATURES = {
    "account": ("channel", "time_of_day", "outcome", "category"),
    "merchant": ("channel", "time_of_day", "kind"),
}

# Prior strength: the global profile counts as this many payments in each entity's profile.
_PRIOR_PAYMENTS = 5

# Amounts are heavy-tailed, so deviations are scored with Student's t distribution.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01


def compute_anomaly_scores(fact: DataFrame) -> DataFrame:
    """Return each payment's account and merchant surprisal, their sum as `anomaly_score`, and the `main_reason`."""
    features = {
        "channel": traits.channel(),
        "time_of_day": traits.hour(hours_per_value=3),
        "outcome": traits.outcome(),
        "category": traits.category(),
        "kind": traits.kind(),
    }
    cardinalities = {name: feature.size for name, feature in features.items()}
    id_cols = ["transaction_id", "account_id", "merchant_id"]
    encoded_cols = [feature.value.alias(name) for name, feature in features.items()]
    payments = materialize(
        fact.select(*id_cols, log_amount(F.col("amount")).alias("size"), *encoded_cols)
    )
    global_profile = payments.agg(_aggregate_profile(cardinalities)).first()[0]

    # Reduce each profile to its surprisals before the next join to avoid shuffling it with every payment.
    scored = payments.withColumn("greatest", F.lit(None))
    for entity, feature_names in _PROFILE_FEATURES.items():
        key = f"{entity}_id"
        profile = _aggregate_profile(
            {name: cardinalities[name] for name in feature_names}
        ).alias(entity)
        scored = lookup_join(
            scored, payments.filter(present(key)).groupBy(key).agg(profile), [key]
        )
        surprisals = {
            f"amount_for_{entity}": _amount_surprisal(F.col(entity), global_profile)
        } | {
            f"{name}_for_{entity}": _categorical_surprisal(
                F.col(entity), global_profile, name
            )
            for name in feature_names
        }
        reasons = [
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("reason"))
            for name in surprisals
        ]
        scored = scored.withColumns(surprisals).withColumns(
            {
                f"{entity}_surprise": sum(map(F.col, surprisals)),
                "greatest": F.greatest("greatest", *reasons),
            }
        )
    totals = [F.col(f"{entity}_surprise") for entity in _PROFILE_FEATURES]
    return scored.select(
        *id_cols,
        *totals,
        sum(totals).alias("anomaly_score"),
        F.col("greatest.reason").alias("main_reason"),
    )


def _aggregate_profile(cardinalities: dict[str, int]) -> Column:
    """Aggregate the payment count, log amount moments and value counts of each feature into a struct."""
    value_counts = [
        F.array(
            *[F.count_if(F.col(name) == value) for value in range(cardinality)]
        ).alias(name)
        for name, cardinality in cardinalities.items()
    ]
    return F.struct(
        F.count("*").alias("payments"),
        F.count("size").alias("sized"),
        null_as_zero(F.sum("size")).alias("sum"),
        null_as_zero(F.sum(F.col("size") ** 2)).alias("squares"),
        *value_counts,
    )


def _amount_surprisal(profile: Column, global_profile: Row) -> Column:
    log_value = F.col("size")

    def smoothed_mean(moment: str, current_value: Column) -> Column:
        prior = _PRIOR_PAYMENTS * global_profile[moment] / max(global_profile.sized, 1)
        return (null_as_zero(profile[moment] - current_value) + prior) / (
            null_as_zero(profile["sized"] - 1) + _PRIOR_PAYMENTS
        )

    mean = smoothed_mean("sum", log_value)
    variance = F.greatest(
        smoothed_mean("squares", log_value**2) - mean**2, F.lit(_MIN_VARIANCE)
    )
    return null_as_zero(
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((log_value - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    )


def _categorical_surprisal(profile: Column, global_profile: Row, name: str) -> Column:
    prior = F.get(
        F.lit(
            [
                _PRIOR_PAYMENTS * count / max(global_profile.payments, 1)
                for count in global_profile[name]
            ]
        ),
        name,
    )
    other_matches = null_as_zero(F.get(profile[name], name) - 1)
    other_payments = null_as_zero(profile["payments"] - 1)
    return -F.log((other_matches + prior) / (other_payments + _PRIOR_PAYMENTS))
