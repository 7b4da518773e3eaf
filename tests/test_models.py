"""Tests for the ML models: holdout accuracy, data leakage and degenerate input."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from paystrata.entities import MERCHANTS
from paystrata.models import queries
from paystrata.models.anomaly import compute_anomaly_scores
from paystrata.models.classifier import FraudModel
from paystrata.models.features import build_fraud_features
from paystrata.models.forecast import forecast_volume
from paystrata.models.merchant_category import predict_categories
from paystrata.models.metrics import roc_auc
from paystrata.models.segments import behaviour_segments
from paystrata.models.signal_weights import BASE, fit_log_odds
from paystrata.plans.star import StarSchema, with_merchant_attributes
from paystrata.risk.scoring import SIGNALS
from paystrata.risk.sql import RISK_SIGNAL_LIFT, WITH_SCORES
from paystrata.sources.sql import WITH_TABLES, build_fact_query
from tests.builders import NOON, at, delivered, make_df, payments
from tests.comparison import compute_roc_auc, assert_rows_equal, collect_rows, run_sql


def query_rule_scores(data_dir, month):
    query = f"{WITH_SCORES} SELECT is_fraud, score FROM scores WHERE date_trunc('month', transaction_timestamp) = "
    return [
        row
        for row in collect_rows(run_sql(f"{query} '{month}'", data_dir))
        if row[0] is not None
    ]


def test_classifier_outperforms_rule_on_holdout_month_and_is_calibrated(
    spark, medium_data
):
    scores = collect_rows(
        queries.fraud_classifier(spark, medium_data).drop("transaction_id")
    )
    assert all(0 <= probability <= 1 for _, probability in scores)
    labelled = [row for row in scores if row[0] is not None]
    rule_scores = query_rule_scores(medium_data, "2024-04-01")
    assert len(labelled) == len(rule_scores) < len(scores)
    assert compute_roc_auc(labelled) > compute_roc_auc(rule_scores) + 0.1
    assert (
        1 / 1.3
        < sum(probability for _, probability in labelled)
        / sum(label for label, _ in labelled)
        < 1.3
    )


def test_backtest_trains_on_point_in_time_data_and_outperforms_rule(spark, medium_data):
    monthly_results = queries.fraud_model_backtest(spark, medium_data).collect()
    assert sorted(row.test_month.month for row in monthly_results) == [2, 3, 4]
    for row in monthly_results:
        fact_query = build_fact_query(f"ingested_at < '{row.test_month}'")
        count_query = (
            f"SELECT count(is_fraud), count(*) FILTER (is_fraud) FROM ({fact_query})"
        )
        counts = run_sql(
            f"{WITH_TABLES} {count_query} WHERE transaction_timestamp < '{row.test_month}'",
            medium_data,
        )
        rule_scores = query_rule_scores(medium_data, row.test_month)
        assert [(row.train_rows, row.train_frauds)] == collect_rows(counts)
        assert (row.test_rows, row.test_frauds) == (
            len(rule_scores),
            sum(label for label, _ in rule_scores),
        )
        assert row.roc_auc > compute_roc_auc(rule_scores)


def test_features_do_not_leak_same_month_labels(spark):
    def collect_features(january_label, february_label):
        df = payments(
            spark,
            {"is_fraud": january_label},
            {"is_fraud": february_label, "timestamp": at(days=30)},
        )
        history_df = df.union(
            payments(spark, *[{"account_id": "B", "merchant_id": "N"}] * 8)
        )
        return sorted(
            collect_rows(
                build_fraud_features(df, history_df, delivered(spark, MERCHANTS)).drop(
                    "is_fraud"
                )
            )
        )

    early_fraud = collect_features(True, False)
    late_fraud = collect_features(False, True)
    assert early_fraud[0] == late_fraud[0]
    assert early_fraud[1][-1] > 0 > late_fraud[1][-1]


def test_explanations_rank_features_that_increase_fraud_odds(spark):
    cases = [
        (1.0, 0.0, 0.0, 40),
        (0.0, 1.0, 0.0, 20),
        (1.0, 1.0, 1.0, 70),
        (0.0, 0.0, 0.0, 3),
        (0.0, 0.0, 1.0, 1),
    ]
    rows = [
        (str(case), i < fraud_count, *values)
        for case, (*values, fraud_count) in enumerate(cases)
        for i in range(100)
    ]
    features_df = make_df(
        spark,
        "transaction_id string, is_fraud boolean, strong double, weak double, benign double",
        rows,
    )
    model = FraudModel.train(features_df)
    reasons_df = model.explain(features_df).distinct()
    expected = [
        ("0", 1, "strong"),
        ("1", 1, "weak"),
        ("2", 1, "strong"),
        ("2", 2, "weak"),
    ]
    assert_rows_equal(
        reasons_df.filter("odds_factor > 1").select(
            "transaction_id", "reason_rank", "feature"
        ),
        expected,
    )
    odds = {
        key: p / (1 - p)
        for key, p in collect_rows(
            model.score(features_df).select("transaction_id", "fraud_probability")
        )
    }
    top_reason = reasons_df.filter("transaction_id = '0' AND reason_rank = 1").first()
    assert top_reason.odds_factor == pytest.approx(odds["0"] / odds["3"])


def test_explanation_contributions_sum_to_log_odds_for_high_scores(spark, small_data):
    reasons_df = queries.fraud_score_explanations(
        spark, small_data, min_probability=0.03
    )
    totals = collect_rows(
        reasons_df.groupBy("transaction_id", "fraud_probability").sum(
            "log_odds_contribution"
        )
    )
    assert 0.03 <= min(prob for _, prob, _ in totals) < 0.1
    assert all(
        log_odds == pytest.approx(math.log(prob / (1 - prob)))
        for _, prob, log_odds in totals
    )


@pytest.mark.parametrize("labels", [[None], [False] * 20, [True] * 20])
def test_training_handles_null_or_single_class_labels(spark, labels):
    features_df = make_df(
        spark, "is_fraud boolean, signal double", [(label, 1.0) for label in labels]
    )
    assert all(
        0 < row.fraud_probability < 1
        for row in FraudModel.train(features_df).score(features_df).collect()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_roc_auc_matches_pairwise_calculation(spark):
    rng = random.Random(10)
    rows = [
        (rng.random() < score / 40, float(score))
        for score in rng.choices(range(30), k=300)
    ]
    positives, negatives = (
        [score for label, score in rows if label is target] for target in (True, False)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for pos, neg in itertools.product(positives, negatives)
    ]
    scores_df = make_df(spark, "is_fraud boolean, score double", [*rows, (None, 9.0)])
    assert_rows_equal(roc_auc(scores_df, "score"), [(np.mean(pair_scores),)])
    assert compute_roc_auc(rows) == pytest.approx(np.mean(pair_scores))


def test_gradient_is_zero_at_fitted_signal_weights(spark, small_data):
    fitted = {
        term: (count, factor)
        for term, count, factor in collect_rows(
            queries.fit_signal_weights(spark, small_data)
        )
    }
    gradient = {term: math.log(factor) for term, (_, factor) in fitted.items()}
    counts = Counter()
    for group in run_sql(RISK_SIGNAL_LIFT, small_data).to_pylist():
        terms = [BASE, *(name for name in SIGNALS if group[name])]
        odds = math.prod(fitted[term][1] for term in terms)
        for term in terms:
            gradient[term] += (
                group["transaction_count"] * odds / (1 + odds)
                - group["fraudulent_transactions"]
            )
            counts[term] += group["transaction_count"]
    assert gradient == pytest.approx(dict.fromkeys([BASE, *SIGNALS], 0), abs=1e-8)
    assert counts == {term: count for term, (count, _) in fitted.items()}


def test_fit_converges_on_large_separable_counts():
    groups = [
        Row(a=False, b=False, payments=10**12, frauds=0),
        Row(a=True, b=False, payments=10**9, frauds=10**9),
    ]
    weights = fit_log_odds(groups, ["a", "b"], prior={})
    assert 10**9 / (1 + math.exp(weights[BASE] + weights["a"])) == pytest.approx(
        weights["a"], rel=1e-4
    )
    assert weights["b"] == 0 and fit_log_odds([], ["a"], prior={"a": 2.0}) == {
        BASE: 0,
        "a": 2,
    }


def test_accounts_are_assigned_to_nearest_centroid(spark, medium_data):
    matrix = np.array(
        collect_rows(
            queries.account_behaviour_segments(spark, medium_data).drop("account_id")
        )
    )
    points = matrix[:, :-1] / matrix[:, :-1].std(axis=0)
    segments = matrix[:, -1]
    assert set(segments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            == segments
        )
        >= 0.99
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_yields_one_segment_per_feature_vector(spark, distinct):
    amounts = [1.0] * 200 + [float(i) for i in range(1, distinct + 1)]
    rows = [
        {"account_id": str(i), "amount": amount, "channel": None}
        for i, amount in enumerate(amounts)
    ]
    ignored_rows = [{"amount": 0.0}, {"timestamp": None}]
    result_df = (
        behaviour_segments(payments(spark, *rows, *ignored_rows))
        .drop("account_id")
        .distinct()
    )
    assert_rows_equal(
        result_df.drop("segment"),
        [(math.log(amount), 0.0, 0.0, 0.0, 0.0) for amount in set(amounts)],
    )
    assert result_df.select("segment").distinct().count() == distinct


def test_forecast_outperforms_trailing_mean(spark, medium_data):
    recent_filter = (
        "transaction_timestamp >= '2024-03-19' AND transaction_timestamp < '2024-04-16'"
    )
    query = f"{WITH_TABLES} SELECT merchant_category, count(*) FILTER ({recent_filter}) / 28 FROM fact GROUP BY 1"
    means = dict(collect_rows(run_sql(query, medium_data)))
    rows = collect_rows(queries.daily_volume_forecast(spark, medium_data))
    assert len(rows) == 14 * len(means)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < 0.9 * sum(
        abs(actual - means[category]) for category, _, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def baseline_count(day: date) -> int:
        return 9 if day.weekday() == 5 else 3

    counts = {day: baseline_count(at(days=day).date()) for day in range(-56, 0)} | {
        -10: 300,
        -20: 0,
        0: 77,
    }
    rows = [(None, at(days=day)) for day, count in counts.items() for _ in range(count)]
    fact_df = make_df(
        spark, "merchant_category string, transaction_timestamp timestamp", rows
    )
    days = [NOON.date() + timedelta(day) for day in range(7)]
    expected = [
        (None, day, 77 if day == days[0] else 0, float(baseline_count(day)))
        for day in days
    ]
    assert_rows_equal(forecast_volume(fact_df, days[0], days=7), expected)


def test_forecast_uses_full_history_weighted_by_recency(spark):
    rows = [
        ("old" if day < -70 else "new", at(days=day)) for day in range(-140, 0)
    ] * 10 + [("stray", at(days=-9000))]
    fact_df = make_df(
        spark, "merchant_category string, transaction_timestamp timestamp", rows
    )
    forecast = {
        row[0]: row[3]
        for row in collect_rows(forecast_volume(fact_df, NOON.date(), days=1))
    }
    assert 0 < forecast["stray"] < forecast["old"] < forecast["new"] and sum(
        forecast.values()
    ) == pytest.approx(10)


def test_fit_raises_on_non_convergence_or_unknown_prior_term(spark, monkeypatch):
    monkeypatch.setattr("paystrata.models.signal_weights._MAX_NEWTON_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_log_odds([Row(payments=100, frauds=1)], [], prior={})
    with pytest.raises(ValueError, match="misspelt"):
        fit_log_odds([], ["signal"], prior={"misspelt": 1.0})
    monkeypatch.setattr("paystrata.models.segments._MAX_RESTARTS", 1)
    monkeypatch.setattr("paystrata.models.segments._MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        behaviour_segments(
            payments(
                spark, *[{"account_id": str(n), "amount": n + 1.0} for n in range(50)]
            )
        )


def test_category_prediction_does_not_leak_declared_category(spark, medium_data):
    star = StarSchema.over(spark, medium_data)
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(queries.merchant_category_model(spark, medium_data))
    }
    labelled = [pair for pair in predictions.values() if pair[0]]
    assert np.mean([declared == predicted for declared, predicted in labelled]) > 0.6
    assert all(predicted for _, predicted in predictions.values())

    top_merchant = (
        star.payments()
        .groupBy("merchant_id")
        .count()
        .orderBy(F.desc("count"))
        .first()
        .merchant_id
    )
    mislabelled_category = F.when(
        F.col("merchant_id") == top_merchant, "gambling"
    ).otherwise(F.col("category"))
    result_df = predict_categories(
        star.payments(), star.merchants().withColumn("category", mislabelled_category)
    )
    assert_rows_equal(
        result_df.filter(F.col("merchant_id") == top_merchant),
        [(top_merchant, "gambling", predictions[top_merchant][1])],
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    profiles = {
        "A": {"amount": 10.0},
        "B": {"amount": 900.0, "channel": "web", "timestamp": at(hours=-10)},
    }
    rows = [
        {"account_id": account_id} | profile for account_id, profile in profiles.items()
    ] * 40
    rows += [
        {"transaction_id": column, column: value}
        for column, value in profiles["B"].items()
    ]
    scores_df = compute_anomaly_scores(
        with_merchant_attributes(payments(spark, *rows), delivered(spark, MERCHANTS))
    )
    top_df = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .limit(3)
        .select("transaction_id", "main_reason")
    )
    reasons = {
        "amount": "amount_for_account",
        "channel": "channel_for_account",
        "timestamp": "time_of_day_for_account",
    }
    assert_rows_equal(top_df, reasons.items())


def test_unsupervised_anomaly_scores_are_finite_and_predict_fraud(spark, medium_data):
    labels = dict(
        collect_rows(
            run_sql(
                f"{WITH_TABLES} SELECT transaction_id, is_fraud FROM payments",
                medium_data,
            )
        )
    )
    scores = collect_rows(
        queries.transaction_anomaly_scores(spark, medium_data).select(
            "transaction_id", "anomaly_score"
        )
    )
    assert len(scores) == len(labels) and all(
        math.isfinite(score) for _, score in scores
    )
    assert (
        compute_roc_auc(
            [(labels[key], score) for key, score in scores if labels[key] is not None]
        )
        > 0.6
    )
