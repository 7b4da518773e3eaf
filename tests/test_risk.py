"""Boundary tests for risk signals and patterns, at and just beyond their thresholds."""

import itertools
import math
from collections import Counter

from paystrata.entities import MERCHANTS
from paystrata.risk import queries
from paystrata.risk.patterns import (
    find_card_testing,
    find_common_points_of_purchase,
    find_double_charges,
    find_pass_through,
)
from paystrata.risk.scoring import SIGNALS, score_payments, with_category_prior
from paystrata.risk.velocity import compute_velocity_features
from tests.builders import at, delivered, make_df, payments
from tests.comparison import assert_rows_equal, collect_rows, run_sql


def test_scores_all_sixteen_signal_combinations(spark):
    combinations = list(itertools.product([False, True], repeat=4))
    merchants = [
        {"risk_score": 0.21 if is_risky else 0.2, "is_foreign": True}
        for is_risky, *_ in combinations
    ]
    rows = [
        {
            "merchant_id": str(i),
            "timestamp": at(hours=-7, seconds=-1 if is_night else 0),
            "channel": "web" if is_web else "mobile",
            "amount": 2.11 if is_large else 2.1,
        }
        for i, (_, is_night, is_web, is_large) in enumerate(combinations)
    ]
    baselines_df = make_df(
        spark, "account_id string, baseline_cents double", [("A", 70.0)]
    )
    scores_df = score_payments(
        payments(spark, *rows), delivered(spark, MERCHANTS, *merchants), baselines_df
    )
    multipliers = {
        flags: math.prod(itertools.compress((6, 4, 3, 5), flags))
        for flags in combinations
    }
    expected = [
        (*flags, min(0.95, 0.004 * multiplier))
        for flags, multiplier in multipliers.items()
    ]
    assert_rows_equal(scores_df.select(*SIGNALS, "score"), expected)


def test_custom_priors_are_clamped(spark):
    merchants_df = make_df(
        spark, "category string", [("low",), ("high",), ("fine",), ("other",), (None,)]
    )
    priors_df = with_category_prior(
        merchants_df, {"low": 0.0, "high": 2.0, "fine": 0.12345}
    )
    assert_rows_equal(
        priors_df,
        [("low", 0.01), ("high", 0.99), ("fine", 0.123), ("other", None), (None, None)],
    )


def test_double_charges_link_to_previous_charge(spark):
    rows = [{"timestamp": at(seconds=seconds)} for seconds in (0, 0, 120, 240.5)]
    rows += [
        {"amount": 10.01},
        {"merchant_id": "N"},
        {"status": "declined"},
        {"type": "transfer"},
    ]
    result_df = find_double_charges(payments(spark, *rows))
    assert_rows_equal(
        result_df, [("1", "0", "A", "M", 10.0, 0), ("2", "1", "A", "M", 10.0, 120)]
    )


def test_card_testing_requires_consecutive_small_declines_within_window(spark):
    event_types = {
        "p": ("declined", 4.99),
        "D": ("declined", 5.0),
        "A": ("approved", 900.0),
        "R": ("reversed", 1.0),
    }
    scenarios = {
        "found": ("AppppA", 7.5),
        "slow": ("pppA", 10.1),
        "broken": ("ppDppA", 1),
        "other": ("pppRAppp", 1),
    }
    rows = [
        {
            "account_id": account_id,
            "status": event_types[code][0],
            "amount": event_types[code][1],
            "timestamp": at(minutes=i * interval),
        }
        for account_id, (sequence, interval) in scenarios.items()
        for i, code in enumerate(sequence)
    ]
    result_df = find_card_testing(payments(spark, *rows))
    assert_rows_equal(
        result_df, [("5", "found", at(minutes=37.5), 900.0, 4, at(minutes=7.5))]
    )


def test_pass_through_counts_strictly_later_outflows_within_24_hours(spark):
    events = [("deposit", 499.995, 0), ("deposit", 500.02, 0), ("transfer", 900.0, 0)]
    events += [
        ("withdrawal", 399.99, 1),
        ("transfer", 0.01, 86400),
        ("transfer", 900.0, 86401),
        ("purchase", 900.0, 5),
    ]
    rows = [
        {"type": txn_type, "amount": amount, "timestamp": at(seconds=seconds)}
        for txn_type, amount, seconds in events
    ]
    assert_rows_equal(
        find_pass_through(payments(spark, *rows)), [("0", "A", at(), 500.0, 2, 400.0)]
    )


def test_common_points_of_purchase_count_victim_visits_strictly_before_first_fraud(
    spark,
):
    hours_before = {"a": 1, "b": 100, "c": 336, "too early": 337, "same time": 0}
    rows = [
        {"account_id": account_id, "merchant_id": None, "is_fraud": True}
        for account_id in hours_before
    ]
    rows += [
        {"account_id": account_id, "timestamp": at(hours=-hours)}
        for account_id, hours in hours_before.items()
    ] * 2
    assert_rows_equal(
        find_common_points_of_purchase(payments(spark, *rows)), [("M", 5, 3, 0.6)]
    )


def test_velocity_windows_exclude_payments_with_same_timestamp(spark):
    rows = [
        {"status": "declined"},
        {"amount": None},
        {"timestamp": at(hours=1)},
        {"timestamp": at(days=9)},
    ]
    expected = [
        ("0", 0, 0, 0.0, 0, None, True),
        ("1", 0, 0, 0.0, 0, None, True),
        ("2", 2, 2, 10.0, 1, 3600, False),
        ("3", 0, 0, 0.0, 0, 9 * 86400 - 3600, False),
    ]
    assert_rows_equal(
        compute_velocity_features(payments(spark, *rows)).drop("account_id"), expected
    )


def test_account_sample_draws_eligible_accounts_by_weight(spark, medium_data):
    eligible = collect_rows(queries.eligible_account_weights(spark, medium_data))
    weights = {(key, status): weight for key, status, weight in eligible}
    sample = collect_rows(queries.sample_accounts_weighted(spark, medium_data))
    assert sorted(row[0] for row in sample) == list(range(1, len(weights) + 1))
    assert {row[1:] for row in sample} <= weights.keys()
    expected = len(sample) * sum(
        weight for (_, status), weight in weights.items() if status == "frozen"
    )
    assert (
        abs(sum(row[2] == "frozen" for row in sample) - expected)
        <= 5 * math.sqrt(expected) + 1
    )


def test_merchant_sample_is_uniform(spark, awkward_data):
    sample_counts = Counter(
        key
        for _, key in collect_rows(
            queries.sample_merchants_uniform(spark, awkward_data)
        )
    )
    merchants = collect_rows(
        run_sql(
            "SELECT DISTINCT merchant_id FROM raw_merchants WHERE merchant_id NOT NULL",
            awkward_data,
        )
    )
    assert {(key,) for key in sample_counts} == set(merchants)
    assert [(sample_counts.total(),)] == collect_rows(
        run_sql("SELECT count(*) FROM raw_transactions", awkward_data)
    )
    expected = sample_counts.total() / len(merchants)
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected)
        for count in sample_counts.values()
    )
