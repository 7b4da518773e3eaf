"""Tests for the generic operators against brute-force results, using skewed keys and nulls."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from paystrata.functions.times import ONE_MICROSECOND
from paystrata.operators.dedupe import latest
from paystrata.operators.joins import lookup_join, as_of_join
from paystrata.operators.membership import semi_join
from paystrata.operators.quantiles import (
    exact_median,
    exact_median_before,
    exact_percentiles,
)
from paystrata.operators.running import max_before, with_row_number, sum_before
from paystrata.operators.sampling import sample_uniform, sample_weighted
from paystrata.operators.timeline import RangeSum, with_range_sums
from tests.builders import at, make_df
from tests.comparison import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

KEYS = ["hot"] * 8 + ["a", "b", "", None]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_latest_breaks_ties_in_column_order_with_nulls_last(spark):
    df = make_df(
        spark,
        "id string, first string, second int, ingested_at int",
        [
            ("later wins", "z", 9, 1),
            ("later wins", None, 1, 2),
            ("later wins", "z", 9, None),
            ("tied", "a", 9, 1),
            ("tied", "b", None, 1),
            ("tied", "b", 0, 1),
            (None, "a", 1, 1),
            (None, None, 2, 1),
        ],
    )
    expected = [("later wins", None, 1, 2), ("tied", "b", 0, 1), (None, "a", 1, 1)]
    assert_rows_equal(latest(df.repartition(5), ["id"]), expected)
    assert_rows_equal(latest(df, ["id"], columns=["second"]), [(1,), (0,), (1,)])


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "id string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "id string, value int", [("a", 1), (None, 2)])
    assert_rows_equal(
        lookup_join(df, lookup_df, ["id"]), [("a", 1), ("b", None), (None, None)]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["id"], match_nulls=True),
        [("a", 1), ("b", None), (None, 2)],
    )


def test_as_of_join_ignores_future_records(spark):
    history = [
        ("a", at(days=10), "old"),
        ("a", at(days=20), None),
        ("a", at(days=130), "new"),
        ("b", at(), "only"),
    ]
    expected_by_day = {
        -40: None,
        9: None,
        10: "old",
        20: None,
        70: None,
        129: None,
        130: "new",
        999: "new",
    }
    expected = [("a", at(days=day), value) for day, value in expected_by_day.items()]
    expected += [
        ("a", None, None),
        ("b", at(days=70), "only"),
        ("b", at(days=999), "only"),
        ("c", at(days=99), None),
    ]
    events_df = make_df(spark, "id string, time timestamp", expected)
    result_df = as_of_join(
        events_df,
        make_df(spark, "id string, known timestamp, value string", history),
        "id",
        "time",
        "known",
    )
    assert_rows_equal(result_df.select("id", "time", "value"), expected)


def test_running_aggregates_carry_across_chunks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, -3, 1, position]))
        for position in range(400)
    ]
    df = make_df(spark, "key string, place int, value int", rows)
    preceding = {
        row: [v for k, p, v in rows if k == row[0] and p < row[1] and v is not None]
        for row in rows
    }
    sums_df = sum_before(df, ["key"], ["place"], F.col("value"), "before")
    assert_rows_equal(sums_df, [(*row, sum(preceding[row])) for row in rows])
    maxima_df = max_before(df, ["key"], ["place"], F.col("value"), "before")
    assert_rows_equal(
        maxima_df, [(*row, max(preceding[row], default=None)) for row in rows]
    )
    assert_rows_equal(
        with_row_number(df, [], [F.desc("place")], "number"),
        [(*row, 400 - row[1]) for row in rows],
    )


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.uniform(-1000, 1000) for _ in range(1000)],
        "one band": [100 + rng.random() / 100 for _ in range(101)],
        "far apart": [-1e300, 1e-9, 5e8, 1e300],
        "around zero": [-0.001, -0.0, 0.0, 0.001, 0.002, 0.003],
        "repeats": [7.0] * 50 + [8.0] * 50,
        None: [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key string, value double", [*rows, ("no values", None)])
    medians = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(df, ["key"], F.col("value"), "median"), medians)
    percentiles = {"least": 0, "half": 50, "most": 99, "greatest": 100}
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[max(0, math.ceil(len(values) * p / 100) - 1)]
                for p in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(df, ["key"], F.col("value"), percentiles), expected
    )


def test_range_sums_span_block_boundaries(spark):
    rng = random.Random(3)
    events = {
        (rng.choice("aaab"), at(minutes=30 * rng.randrange(300))) for _ in range(250)
    }
    rows = [
        (key, time, rng.randrange(9))
        for key, time in sorted(events | {("a", at(days=-20000))})
    ]
    hour = timedelta(hours=1)
    windows = {
        "back": RangeSum("value", -5 * hour, -ONE_MICROSECOND),
        "around": RangeSum("value", -hour, 2 * hour),
    }

    def build_expected_row(key, time, value):
        totals = [
            sum(v for k, t, v in rows if k == key and w.start <= t - time <= w.end)
            for w in windows.values()
        ]
        return (
            key,
            time,
            value,
            max((t for k, t, _ in rows if k == key and t < time), default=None),
            *totals,
        )

    events_df = make_df(spark, "key string, time timestamp, value int", rows)
    result_df = with_range_sums(events_df, "key", "time", windows, previous="before")
    assert_rows_equal(
        result_df.select(*events_df.columns, "before", *windows),
        [build_expected_row(*row) for row in rows],
    )


def test_weighted_sample_has_exact_size_follows_weights_and_is_deterministic(spark):
    weights = {None: 500, "none": 0, "light": 1} | {f"k{i}": 10 for i in range(100)}
    population_df = make_df(spark, "key string, tickets int", weights.items())
    sample = collect_rows(
        sample_weighted(population_df, "key", F.col("tickets"), 30_000, seed=1)
    )
    assert sorted(row[0] for row in sample) == list(range(1, 30_001))
    sample_counts = Counter(row[1] for row in sample)
    for key, weight in weights.items():
        probability = weight / sum(weights.values())
        assert abs(sample_counts[key] - 30_000 * probability) <= 5 * math.sqrt(
            30_000 * probability * (1 - probability)
        )
    assert_rows_equal(
        sample_weighted(
            population_df.repartition(7), "key", F.col("tickets"), 30_000, seed=1
        ),
        sample,
    )


def test_uniform_sample_depends_on_seed_and_handles_empty_input(spark):
    population_df = spark.range(50)
    sample_a, sample_b = (
        set(collect_rows(sample_uniform(population_df, "id", None, seed)))
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 50 and sample_a != sample_b
    empty_df = sample_uniform(population_df.limit(0), "id", 10, seed=1)
    assert empty_df.columns == ["draw_no", "id"] and empty_df.isEmpty()


def test_lookup_join_coerces_join_key_types(spark):
    df = make_df(spark, "key int", [(1,), (2,)])
    lookup_df = make_df(spark, "key bigint, name string", [(1, "one")])
    assert_rows_equal(lookup_join(df, lookup_df, ["key"]), [(1, "one"), (2, None)])


def test_bloom_filter_semi_join_has_no_false_negatives(spark):
    df = spark.range(5000).selectExpr("nullif(int(id), 7) AS key")
    keys_df = make_df(spark, "key bigint", [(None,), (-1,), *zip(range(0, 5000, 50))])
    assert_rows_equal(
        semi_join(df, keys_df, few=0), [(None,), *zip(range(0, 5000, 50))]
    )


def test_exact_median_before_uses_only_preceding_periods(spark):
    rng = random.Random(3)
    values = [None, 0.0, -2.5, 10.0, 10.1, 10.2, 900.0]
    rows = [
        (rng.choice("abc"), rng.randrange(12), rng.choice(values)) for _ in range(120)
    ]
    history = {
        row[:2]: [v for k, p, v in rows if k == row[0] and p < row[1] and v is not None]
        for row in rows
    }
    result_df = exact_median_before(
        make_df(spark, "key string, period int, value double", rows),
        "key",
        "period",
        F.col("value"),
        "median",
    )
    assert_rows_equal(
        result_df,
        [
            (*group, len(preceding), statistics.median(preceding))
            for group, preceding in history.items()
            if preceding
        ],
    )
