"""Tests that sketch estimates match exact results within their stated error bounds."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.sketches import queries
from paystrata.sketches.similarity import find_similar_accounts
from paystrata.sketches.summaries import (
    estimate_active_accounts,
    estimate_amount_percentiles,
    estimate_baselines,
    daily_account_sketches,
    find_heavy_hitter_merchants,
)
from paystrata.sources.sql import WITH_TABLES
from tests.builders import NOON, at, delivered, make_df
from tests.comparison import assert_rows_equal, collect_rows, run_sql


@pytest.fixture
def amounts():
    rng = random.Random(8)
    return {
        "busy": [round(rng.lognormvariate(3, 1), 2) for _ in range(40_000)],
        "single": [-4.0],
        "two": [1.0, 9.0],
    }


def create_amounts_df(spark, amounts, key_column):
    rows = [
        (key, value) for key, values in amounts.items() for value in [*values, None]
    ]
    return make_df(spark, f"{key_column} string, amount double", rows).repartition(5)


def assert_rank_within_tolerance(values, estimate, quantile, tolerance):
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )


def test_baselines_approximate_median(spark, amounts):
    actual = collect_rows(
        estimate_baselines(
            create_amounts_df(spark, amounts | {None: [1.0]}, "account_id")
        )
    )
    assert {key: count for key, count, _ in actual} == {
        key: len(values) for key, values in amounts.items()
    }
    for key, _, baseline in actual:
        assert_rank_within_tolerance(amounts[key], baseline, 0.5, 0.002)


def test_percentiles_are_within_rank_tolerance(spark, amounts):
    fact_df = create_amounts_df(spark, amounts, "merchant_category").withColumn(
        "channel", F.lit(None).cast("string")
    )
    actual = collect_rows(estimate_amount_percentiles(fact_df))
    assert len(actual) == len(amounts)
    for category, _, count, *estimates in actual:
        assert count == len(amounts[category])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_rank_within_tolerance(amounts[category], estimate, quantile, 0.001)


def test_active_accounts_count_each_account_once_per_period(spark):
    accounts_by_day = {
        day: range(day * 700, day * 700 + 9000) for day in (0, 1, 6, 7, 29, 30)
    }
    rows = [
        (str(account), " Web", at(days=day))
        for day, accounts in accounts_by_day.items()
        for account in accounts
    ]
    sketches_df = daily_account_sketches(
        make_df(spark, "account_id string, channel string, timestamp timestamp", rows)
    )
    actual = collect_rows(estimate_active_accounts(sketches_df))
    assert len(actual) == len(accounts_by_day)
    for _, end_date, *estimates in actual:
        end_offset = (end_date - NOON.date()).days
        for estimate, days in zip(estimates, (1, 7, 30), strict=True):
            expected = len(
                {
                    account
                    for day in accounts_by_day
                    if end_offset - days < day <= end_offset
                    for account in accounts_by_day[day]
                }
            )
            assert estimate == pytest.approx(expected, rel=0.03)


def test_active_accounts_include_empty_account_id_and_null_channel(spark):
    df = delivered(
        spark,
        TRANSACTIONS,
        *[{"account_id": key, "channel": None} for key in ("", "", "a", None)],
    )
    assert_rows_equal(
        estimate_active_accounts(daily_account_sketches(df)),
        [(None, NOON.date(), 2, 2, 2)],
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"giant": 30_000, "": 1000, "too light": 799})
    counts.update(f"rare{i}" for i in range(100_000 - counts.total()))
    rows = [(key, NOON) for key in counts.elements()] + [(None, NOON), ("giant", None)]
    transactions_df = make_df(
        spark, "merchant_id string, timestamp timestamp", rows
    ).repartition(3)
    actual = {
        key: (total, estimate)
        for _, key, total, estimate in collect_rows(
            find_heavy_hitter_merchants(transactions_df)
        )
    }
    assert actual == {
        key: (100_000, pytest.approx(counts[key], abs=100)) for key in ("giant", "")
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_similar_accounts_match_brute_force_jaccard(spark):
    rng = random.Random(9)
    sets = {
        f"a{i}": {0, *rng.sample(range(16), rng.randrange(5, 14))} for i in range(120)
    }
    sets |= {
        "big": set(range(1000)),
        "just": set(range(700)),
        "short": set(range(301, 1000)),
        "": sets["a1"],
    }
    sets |= {
        f"border{size}": set(range(2000, 2000 + size)) for size in range(58, 100, 2)
    }
    rows = [
        (account, str(merchant))
        for account, merchants in sets.items()
        for merchant in merchants
    ]
    visits_df = make_df(
        spark,
        "account_id string, merchant_id string",
        [*rows, *rows[:50], (None, "1"), ("a1", None)],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), float(similarity))
        for a, b in itertools.combinations(
            sorted(account for account in sets if len(sets[account]) >= 8), 2
        )
        if (similarity := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= Fraction(7, 10)
    ]
    assert ("big", "just", 700, 0.7) in expected
    assert_rows_equal(find_similar_accounts(visits_df, tile_size=10), expected)


def test_estimates_on_stored_tables_match_exact_results_within_tolerance(
    spark, small_data
):
    def query_exact(query):
        return {
            row[:-1]: row[-1]
            for row in collect_rows(
                run_sql(f"{WITH_TABLES} {query} GROUP BY ALL", small_data)
            )
        }

    amounts = query_exact(
        "SELECT account_id, list(amount) FROM payments WHERE account_id NOTNULL AND amount NOTNULL"
    )
    for *key, _, baseline in collect_rows(
        queries.approx_account_baseline(spark, small_data)
    ):
        assert_rank_within_tolerance(amounts.pop(tuple(key)), baseline, 0.5, 0.01)
    amounts |= query_exact(
        "SELECT merchant_category, channel, list(amount) FROM fact WHERE amount NOTNULL"
    )
    for *key, _, _, p90, _ in collect_rows(
        queries.approx_amount_quantiles(spark, small_data)
    ):
        assert_rank_within_tolerance(amounts.pop(tuple(key)), p90, 0.9, 0.01)
    assert not amounts

    active_counts = query_exact(
        "SELECT lower(trim(channel, ' ')), timestamp::DATE, count(DISTINCT account_id) FROM transaction_rows"
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_active_accounts(spark, small_data))
    }
    assert estimated == pytest.approx(
        {key: count for key, count in active_counts.items() if key[1] and count},
        rel=0.05,
    )

    monthly_counts = query_exact(
        "SELECT date_trunc('month', timestamp)::DATE, merchant_id, count(*) FROM transaction_rows"
    )
    heavy_hitters = collect_rows(queries.approx_heavy_merchants(spark, small_data))
    assert heavy_hitters and all(
        abs(estimate - monthly_counts[month, merchant_id]) <= total / 1000
        for month, merchant_id, total, estimate in heavy_hitters
    )
