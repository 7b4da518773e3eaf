"""Test domain mixing: classification of unseen texts, and sampling rates against their token targets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries, recipe
from paystrata.llm.mixing import (
    fit_domain_classifier,
    fit_mixture,
    mix_documents,
    add_sampling_rates,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents, generate_text

MONOLINGUAL_DOCS = [
    (i, generate_text(i, 60, lang), lang)
    for i, lang in enumerate(["en", "en", "en", "de"] * 100)
]
MIXED_LANGUAGE_DOCS = [
    (1000 + i, f"{generate_text(i, 20 + i)} {generate_text(i, 40 - i, 'de')}", None)
    for i in range(20)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, MONOLINGUAL_DOCS + MIXED_LANGUAGE_DOCS)


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(
        docs, docs.select("doc_id", F.col("lang").alias("domain")), max_examples=200
    )


def compute_expected_tokens(rows, domain, weight_col="rate"):
    return sum(row.n_tokens * row[weight_col] * row.posteriors[domain] for row in rows)


def test_stored_documents_match_target_domain_weights(spark, medium_data):
    rows = queries.domain_mix(spark, medium_data).collect()
    total_tokens = sum(row.n_tokens * row.rate for row in rows)
    shares = {
        domain: sum(row.n_tokens * row.rate * row[f"p_{domain}"] for row in rows)
        / total_tokens
        for domain in recipe.DOMAIN_WEIGHTS
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.01)
    assert {row.copies for row in rows} == {0, 1}


def test_classifies_unseen_texts_and_splits_posterior_for_mixed_languages(classifier):
    _, posteriors = classifier.describe(
        pa.array(
            [
                generate_text(9001, 80, "de"),
                generate_text(9002, 80),
                MIXED_LANGUAGE_DOCS[10][1],
            ]
        )
    )
    assert classifier.domains == ("de", "en")
    assert posteriors[0, 0] > 0.95 > posteriors[2, 0] > 0.05 > posteriors[1, 0]


def test_sampling_rates_and_copy_counts_meet_token_targets(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        {"en": 1, "de": 1, "absent": 5},
        total_tokens=30_000,
        max_rate=4,
    )
    rows = add_sampling_rates(docs, mixture).collect()
    for domain in classifier.domains:
        assert compute_expected_tokens(rows, domain) == pytest.approx(15_000, rel=0.005)
        assert compute_expected_tokens(rows, domain, "copies") == pytest.approx(
            15_000, rel=0.1
        )
    assert_rows_equal(
        mix_documents(docs.repartition(3), mixture).select("doc_id"),
        [(r.doc_id,) for r in rows for _ in range(r.copies)],
    )


def test_infeasible_target_converges_to_least_squares_optimum(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"de": 1}, total_tokens=50_000, max_rate=2, tolerance=1e-4
    )
    rows = add_sampling_rates(docs, mixture).collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in classifier.domains] for row in rows]
    )
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    gradient = posteriors @ (
        (tokens * rates @ posteriors - mixture.targets) / (tokens @ posteriors)
    )
    assert mixture.expected[0] < mixture.targets[0]
    assert np.clip(rates - gradient, 0, 2) == pytest.approx(rates, abs=0.01)


def test_edge_case_rows(spark, classifier):
    rows = [
        (None, None),
        (1, ""),
        MONOLINGUAL_DOCS[3],
        MONOLINGUAL_DOCS[3],
        (5, generate_text(5, 100_000)),
    ]
    edge_case_df = documents(spark, rows).withColumns(
        {"rate": F.lit("mine"), "_copy": F.lit(1)}
    )
    mixture = fit_mixture(edge_case_df, classifier, {"en": 1, "de": 1}, max_rate=2)
    rows_with_rates = add_sampling_rates(edge_case_df, mixture).collect()
    assert [row.n_tokens for row in rows_with_rates] == [0, 0, 60, 60, 100_000]
    assert rows_with_rates[2] == rows_with_rates[3] and all(
        0 <= row.rate <= 2 for row in rows_with_rates
    )
    assert set(mix_documents(edge_case_df, mixture).collect()) <= set(
        edge_case_df.collect()
    )


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(
    spark, docs, classifier
):
    untrained = fit_domain_classifier(
        docs, spark.createDataFrame([], "doc_id long, domain string")
    )
    assert (
        mix_documents(docs, fit_mixture(docs, untrained, {"en": 1})).count()
        == docs.count()
    )
    empty_df = documents(spark, [])
    assert add_sampling_rates(
        empty_df, fit_mixture(empty_df, classifier, {"en": 1})
    ).isEmpty()
