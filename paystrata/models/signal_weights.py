"""Logistic regression on binary signals.

The payment and fraud counts per combination of signals are sufficient statistics. Spark aggregates the payments
to those counts in one pass, and the exact optimum is computed from at most 2 ** signals rows.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.risk.scoring import SIGNALS

BASE = "base"

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-12


def fit_log_odds(
    counts: Sequence[Row], signals: Sequence[str], prior: Mapping[str, float]
) -> dict[str, float]:
    """Return the MAP log odds of `BASE` and each signal, under a unit normal prior centred on `prior` (0 if absent).

    Each row of `counts` has the signals as booleans, and the `payments` and `frauds` counts for that combination.
    """
    terms = [BASE, *signals]
    if unknown_terms := prior.keys() - terms:
        raise ValueError(
            f"The prior has unknown terms: {', '.join(sorted(unknown_terms))}"
        )
    design = np.array(
        [[True, *(row[name] for name in signals)] for row in counts], float
    ).reshape(-1, len(terms))
    payments, frauds = (
        np.array([row[name] for row in counts], float)
        for name in ("payments", "frauds")
    )
    prior_mean = np.array([prior.get(term, 0.0) for term in terms])

    def predict_probabilities(weights: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -design @ weights))

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            design.T @ (payments * predict_probabilities(weights) - frauds)
            + weights
            - prior_mean
        )

    weights = prior_mean
    for _ in range(_MAX_NEWTON_STEPS):
        probs = predict_probabilities(weights)
        grad = gradient(weights)
        step = np.linalg.solve(
            design.T * (payments * probs * (1 - probs)) @ design + np.eye(len(terms)),
            grad,
        )
        # A full Newton step can overshoot far from the optimum, so halve it until the gradient norm decreases.
        while np.abs(step).max() > _TOLERANCE and np.linalg.norm(
            gradient(weights - step)
        ) >= np.linalg.norm(grad):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            return dict(zip(terms, weights.tolist()))
    raise RuntimeError(f"The weights did not converge in {_MAX_NEWTON_STEPS} steps")


def signal_weights(scored: DataFrame) -> DataFrame:
    """Return the base odds and each signal's multiplier, fitted on the labels, with each term's payment count."""
    counts = (
        scored.filter(present("is_fraud"))
        .groupBy(*SIGNALS)
        .agg(F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds"))
        .collect()
    )
    terms = [
        (
            term,
            sum(row.payments for row in counts if term == BASE or row[term]),
            float(np.exp(log_odds)),
        )
        for term, log_odds in fit_log_odds(sorted(counts), SIGNALS, prior={}).items()
    ]
    return scored.sparkSession.createDataFrame(
        terms, "term string, transaction_count bigint, odds_factor double"
    )
