"""Resample a corpus to target domain weights, using soft domain assignments.

A classifier trained on labelled documents predicts each document's posterior over the domains. Projected gradient
descent then fits a sampling rate per document so that each domain's expected token count matches its target.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    make_text_udf,
)
from paystrata.llm.columns import unique_column_name, with_struct_fields
from paystrata.llm.learning import SoftmaxRegression, fit_softmax, sample_labelled_texts
from paystrata.scratch import materialize

_FEATURE_BITS = 9
_NUM_FEATURES = 1 << _FEATURE_BITS
_POSTERIOR_DIGITS = 3
_MAX_UTILIZATION = 0.95
_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed byte bigrams. `model` is None if there are no domains."""

    domains: tuple[str, ...]
    model: SoftmaxRegression | None

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitespace-delimited token count and the domain posteriors of each text."""
        token_counts = np.array(
            [len(text.split()) for text in texts.cast(pa.binary()).to_pylist()],
            np.int64,
        )
        if self.model is None:
            return token_counts, np.zeros((len(texts), 0))
        posteriors = self.model.probabilities(_byte_bigram_features(texts)).round(
            _POSTERIOR_DIGITS
        )
        return token_counts, posteriors / posteriors.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Mixture:
    """A fitted data mixture. `targets` and `expected` are tokens per domain; they differ where a target is infeasible.

    A document's gradient is the dot product of its posteriors and the domain `residuals`, so these determine its rate.
    Rates are therefore never stored or joined to the texts: any task can replay gradient descent for its own rows.
    """

    classifier: DomainClassifier
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()
    targets: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def descend(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay the recorded steps and return the rates and the Nesterov lookahead point for the next gradient."""
        rates = lookahead = np.full(len(posteriors), min(1.0, self.max_rate))
        for step, residual in enumerate(self.residuals):
            rates, prev_rates = (
                np.clip(lookahead - posteriors @ residual, 0, self.max_rate),
                rates,
            )
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead


def fit_domain_classifier(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = 8_000
) -> DomainClassifier:
    """Train a classifier on the texts of at most `max_examples` rows of `labels_df` (`doc_id`, `domain`)."""
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(_byte_bigram_features(texts)), "array<float>"
    )
    examples = (
        sample_labelled_texts(docs, labels_df, "domain", max_examples)
        .select(
            "label",
            F.xxhash64("text", "label").alias("order"),
            features_udf("text").alias("features"),
        )
        .toArrow()
        .sort_by("order")
    )
    if not len(examples):
        return DomainClassifier((), None)
    domains, class_ids = np.unique(examples["label"].to_pylist(), return_inverse=True)
    model = fit_softmax(
        list_array_to_matrix(examples["features"], _NUM_FEATURES),
        np.eye(len(domains))[class_ids],
        penalty=1e-4,
    )
    return DomainClassifier(tuple(domains.tolist()), model)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that allocate `total_tokens` to the domains in proportion to `weights`.

    The total defaults to the largest that uses at most 95% of any domain's capacity at `max_rate`. This leaves
    headroom for documents that belong partly to a scarce domain and partly to an abundant one.

    The rates minimise the squared error between expected and target tokens, normalised by each domain's available
    tokens. A domain without a weight has a target of 0. Weights of domains missing from the corpus are redistributed
    to the others; if all are missing, documents keep a rate of 1. Each iteration is one pass over the distinct
    posteriors. Fitting stops once all targets are met within `tolerance` of the total, or the gradient vanishes.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    if any(
        value is not None and value <= 0
        for value in (total_tokens, max_rate, tolerance)
    ):
        raise ValueError("total_tokens, max_rate and tolerance must be positive")
    mixture = Mixture(classifier, max_rate)
    classified_df = docs.select(
        _sampling_rate_column(mixture).alias("document")
    ).select("document.*")
    token_counts_df = materialize(
        classified_df.groupBy("posteriors").agg(F.sum("n_tokens").alias("tokens"))
    )
    available_tokens = _domain_token_totals(
        token_counts_df, replace(mixture, max_rate=1.0)
    )[0]
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    ) * (available_tokens > 0)
    if not domain_weights.any():
        return mixture
    shares = domain_weights / domain_weights.sum()
    targets = shares * (
        total_tokens
        or _MAX_UTILIZATION
        * max_rate
        * (available_tokens[shares > 0] / shares[shares > 0]).min()
    )
    # Normalising by available tokens bounds the objective's curvature by 1, so a step size of 1 is safe.
    scale = np.where(available_tokens > 0, available_tokens, 1)
    lookahead = available_tokens * min(1.0, max_rate)
    while True:
        mixture = replace(
            mixture, residuals=(*mixture.residuals, (lookahead - targets) / scale)
        )
        expected, lookahead, deltas = _domain_token_totals(token_counts_df, mixture)
        if (
            min(np.abs(expected - targets).max(), 10 * deltas.sum())
            <= tolerance * targets.sum()
        ):
            return replace(
                mixture,
                targets=tuple(targets.tolist()),
                expected=tuple(expected.tolist()),
            )


def add_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `posteriors` by domain, `rate` and `copies`, replacing input columns of the same names.

    `copies` is the rate, stochastically rounded using a hash of the id and text, so its expected value is the rate.
    Null text is treated as empty: it has no weight in the fit, but still gets a rate from its posteriors. Ids may be
    null. Duplicate rows are each counted and get identical results.
    """
    rates_df = with_struct_fields(docs, _sampling_rate_column(mixture))
    domains = F.lit(list(mixture.classifier.domains)).cast("array<string>")
    return rates_df.withColumns(
        {
            "posteriors": F.map_from_arrays(domains, "posteriors"),
            "copies": _sample_copy_count(F.col("rate"), seed),
        }
    )


def mix_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample `docs`, emitting each row unchanged `copies` times, as computed by `add_sampling_rates`."""
    copy_col = unique_column_name(docs, "copy")
    num_copies = _sample_copy_count(_sampling_rate_column(mixture)["rate"], seed)
    return docs.select(
        "*", F.explode(F.array_repeat(F.lit(0), num_copies)).alias(copy_col)
    ).drop(copy_col)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_sample = (
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(_HASH_RANGE))
        / _HASH_RANGE
    )
    return F.floor(rate + uniform_sample).cast("int")


def _sampling_rate_column(mixture: Mixture) -> Column:
    def compute_rates(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = mixture.classifier.describe(texts)
        fields = [
            token_counts,
            matrix_to_list_array(posteriors),
            mixture.descend(posteriors)[0],
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "posteriors", "rate"])

    return make_text_udf(
        compute_rates, "struct<n_tokens: long, posteriors: array<double>, rate: double>"
    )("text")


def _domain_token_totals(token_counts_df: DataFrame, mixture: Mixture) -> np.ndarray:
    """Sum tokens per domain, weighted by the current rates, the lookahead rates and the last projected step's size."""
    num_domains = len(mixture.classifier.domains)
    prev_mixture = replace(mixture, residuals=mixture.residuals[:-1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, num_domains))
        for batch in batches:
            posteriors = list_array_to_matrix(batch["posteriors"], num_domains)
            rates, lookahead = mixture.descend(posteriors)
            deltas = np.abs(rates - prev_mixture.descend(posteriors)[1])
            totals += (
                np.stack([rates, lookahead, deltas])
                * batch["tokens"].to_numpy()
                @ posteriors
            )
        yield pa.record_batch(
            [np.arange(totals.size), totals.ravel()], ["place", "total"]
        )

    sums = (
        token_counts_df.mapInArrow(sum_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    )
    return np.array([total for _, total in sorted(sums)]).reshape(3, num_domains)


def _byte_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte bigrams."""
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        byte_values = np.frombuffer(text, np.uint8).astype(np.uint16)
        # Fibonacci hashing: the multiplier is 2 ** 16 divided by the golden ratio.
        buckets = (byte_values[:-1] << 8 | byte_values[1:]) * np.uint16(
            40_503
        ) >> 16 - _FEATURE_BITS
        counts[row] = np.bincount(buckets, minlength=_NUM_FEATURES)
    num_bigrams = np.maximum(pc.binary_length(texts).to_numpy() - 1, 1).astype(
        np.float32
    )
    return np.sqrt(counts / num_bigrams[:, None])
