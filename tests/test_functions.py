"""Edge case tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from paystrata.functions.money import round_to_cents, total, to_cents
from paystrata.functions.text import (
    extract_digits,
    flag_unexpected,
    normalize_text,
    to_title_case,
)
from paystrata.functions.times import seconds_between
from paystrata.models.features import log_amount
from tests.builders import NOON, at, make_df
from tests.comparison import assert_rows_equal, collect_rows


def assert_maps(spark, data_type, expression, expected):
    df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("x", expression))) == expected


def test_title_case_splits_words_on_spaces_only(spark):
    expected = {
        " mARY-jane  o'NEIL ": "Mary-jane  O'neil",
        "\tANN": "\tann",
        "éLISE ЯНА": "Élise Яна",
        None: None,
    }
    assert_maps(spark, "string", to_title_case("x"), expected)


def test_normalize_text_trims_only_ascii_spaces(spark):
    assert_maps(
        spark,
        "string",
        normalize_text("x"),
        {" WEB ": "web", "Web\t": "web\t", "É ": "é ", None: None},
    )


def test_extract_digits_keeps_only_ascii_digits(spark):
    assert_maps(
        spark,
        "string",
        extract_digits("x"),
        {"+1 (555) 010-2000": "15550102000", "n/a": "", "٣4": "4"},
    )


def test_flag_unexpected_ignores_nulls(spark):
    assert_maps(
        spark,
        "string",
        flag_unexpected("x", ["a"]),
        {"a": None, "A": "unexpected_x", None: None},
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {1.005: 101.0, -2.675: -268.0, 0.07: 7.0, 0.004: 0.0, None: None}
    assert_maps(spark, "double", to_cents(F.col("x")), expected)


def test_totals_are_exact_and_include_extreme_amounts(spark):
    amounts = {
        "tenths": [0.1] * 10,
        "huge": [1e300, 1.0],
        "endless": [math.inf, 1.0],
        "none": [None],
    }
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, values in amounts.items() for x in values],
    )
    totals = dict(collect_rows(df.groupBy("name").agg(total(F.col("x")))))
    assert totals == {"tenths": 1.0, "huge": 1e300, "endless": math.inf, "none": None}


def test_seconds_are_floored(spark):
    df = make_df(
        spark,
        "a timestamp, b timestamp",
        [(NOON, at(seconds=offset)) for offset in (1.9, 0, -0.1, -1)],
    )
    assert_rows_equal(df.select(seconds_between("a", "b")), [(1,), (0,), (-1,), (-1,)])


def test_finite_amounts_are_never_clipped_or_nulled(spark):
    assert_maps(
        spark,
        "double",
        F.round(log_amount(F.col("x"))),
        {-1e300: 691.0, math.inf: None, None: None},
    )
    assert_maps(
        spark, "double", round_to_cents(F.col("x")), {math.inf: None, None: None}
    )
    with pytest.raises(Exception, match="too large"):
        assert_maps(spark, "double", round_to_cents(F.col("x")), {1e36: None})
