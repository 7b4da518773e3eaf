"""An explainable risk score: a base rate, multiplied by a factor for each of four signals that fires.

The constants are hand-picked, so the score ranks payments but is not a calibrated probability. Use
`paystrata.models.signal_weights` to learn them from labels.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false
from paystrata.functions.money import to_cents
from paystrata.plans.star import with_merchant_attributes
from paystrata.risk.baselines import compute_baseline_cents, with_baseline

# The default score multiplier for each signal.
SIGNAL_FACTORS = {
    "risky_merchant": 6.0,
    "night": 4.0,
    "cross_border_web": 3.0,
    "large_amount": 5.0,
}
SIGNALS = tuple(SIGNAL_FACTORS)

# The prior fraud risk of each merchant category.
CATEGORY_PRIORS = {
    "grocery": 0.02,
    "retail": 0.04,
    "restaurant": 0.03,
    "travel": 0.08,
    "utilities": 0.01,
    "electronics": 0.06,
    "crypto_exchange": 0.55,
    "money_transfer": 0.45,
    "gambling": 0.40,
}
PRIOR_FLOOR, PRIOR_CEILING = 0.01, 0.99


@dataclass(frozen=True)
class RiskRule:
    """Thresholds and multipliers for the risk score. All comparisons are strict."""

    base_rate: float = 0.004
    factors: Mapping[str, float] = field(default_factory=SIGNAL_FACTORS.copy)
    risky_rating: float = 0.20
    night_ends_at_hour: int = 5
    large_multiple: float = 3
    floor: float = 0.0002
    ceiling: float = 0.95

    def signals(self) -> dict[str, Column]:
        """Return the signal expressions for fact rows with `baseline_cents`. Null inputs evaluate to false."""
        conditions = {
            "risky_merchant": F.col("merchant_risk_score") > self.risky_rating,
            "night": F.hour("transaction_timestamp") < self.night_ends_at_hour,
            "cross_border_web": F.col("merchant_is_foreign")
            & (F.col("channel") == "web"),
            "large_amount": to_cents(F.col("amount"))
            > F.col("baseline_cents") * self.large_multiple,
        }
        return {
            name: null_as_false(condition) for name, condition in conditions.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the four signals and `score` to fact rows with `baseline_cents`. Fraud labels are not used."""
        multiplier = math.prod(
            F.when(F.col(name), self.factors[name]).otherwise(1.0) for name in SIGNALS
        )
        score = F.least(
            F.greatest(multiplier * self.base_rate, F.lit(self.floor)),
            F.lit(self.ceiling),
        )
        return df.withColumns(self.signals()).withColumn("score", score)


DEFAULT_RULE = RiskRule()


def score_payments(
    payments: DataFrame,
    merchants: DataFrame,
    baselines: DataFrame | None = None,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Enrich and score payments. `baselines` defaults to the per-account median amounts of the input payments."""
    baselines = compute_baseline_cents(payments) if baselines is None else baselines
    return rule.apply(
        with_merchant_attributes(with_baseline(payments, baselines), merchants)
    )


def with_category_prior(
    merchants: DataFrame, priors: Mapping[str, float] = CATEGORY_PRIORS
) -> DataFrame:
    """Add `prior_risk`: the category's prior, clamped and rounded to three decimals, or null if it has none."""
    clamped_priors = [
        round(min(max(prior, PRIOR_FLOOR), PRIOR_CEILING), 3)
        for prior in priors.values()
    ]
    prior_by_category = F.map_from_arrays(F.lit(list(priors)), F.lit(clamped_priors))
    return merchants.withColumn(
        "prior_risk", F.try_element_at(prior_by_category, "category")
    )
