"""Lightweight classifiers trained on bounded-size samples."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.scratch import materialize

_HASH_RANGE = 1 << 53


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, seed: int = 0
) -> DataFrame:
    """Return up to `max_rows` rows with the lowest key hashes. The sample is independent of partitioning.

    Rows are pre-filtered on the hash, so only about twice `max_rows` rows are sorted regardless of table size.
    """
    key_hash = F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (`text`, `label`) pairs from the labelled documents, dropping nulls."""
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sampled_labels = materialize(
        bounded_sample(valid_labels, ["doc_id", "label"], max_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels.distinct()), "doc_id")
    )
    distinct_examples = materialize(examples.select("text", "label").distinct())
    if distinct_examples.count() <= max_rows:
        return distinct_examples
    # Only reached when a doc_id maps to multiple texts.
    return materialize(bounded_sample(distinct_examples, ["text", "label"], max_rows))


class SoftmaxRegression(NamedTuple):
    """Multinomial logistic regression."""

    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each class for each row."""
        return features @ self.weights + self.intercepts

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of each class for each row."""
        return _softmax(self.logits(features))


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 200
) -> SoftmaxRegression:
    """Minimise cross-entropy against per-row target distributions plus an L2 `penalty`, using Nesterov momentum.

    The features are whitened first, which bounds the curvature and makes a fixed step size safe for any input.
    """
    mean = features.mean(axis=0)
    centred = features - mean
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(features))
    whitening = eigenvectors / np.sqrt(
        np.abs(variances) + (0.01 * variances.max() or 1.0)
    )
    inputs = np.ones((len(features), len(mean) + 1), np.float32)
    inputs[:, :-1] = centred @ whitening
    targets = targets.astype(np.float32)
    weights = lookahead = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for step in range(steps):
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets) / len(inputs)
            + penalty * lookahead
        )
        weights, prev_weights = lookahead - gradient / (0.5 + penalty), weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    coefficients = whitening.astype(np.float64) @ weights[:-1]
    return SoftmaxRegression(coefficients, weights[-1] - mean @ coefficients)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
