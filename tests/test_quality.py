"""Tests for data quality rules and audits against hand-computed results. The corrupt lines are synthetic."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.quality.deliveries import (
    count_label_changes,
    find_redeliveries,
    compute_volume_alerts,
)
from paystrata.quality.quarantine import split_lines
from paystrata.quality.rules import find_failing_rows, build_rule_report
from tests.builders import NOON, at, delivered, make_df, payments
from tests.comparison import assert_rows_equal


def test_null_values_pass_rules(spark):
    df = make_df(spark, "x int", [(5,), (-1,), (None,)])
    rules = {"positive": "x > 0", "large": F.col("x") > 9}
    assert_rows_equal(
        build_rule_report(df, rules).drop("generated_at"),
        [("positive", 3, 1, 0.6667), ("large", 3, 2, 0.3333)],
    )
    assert_rows_equal(
        find_failing_rows(df, rules), [(5, "large"), (-1, "large,positive")]
    )


def test_pass_rate_rounds_half_to_even(spark):
    report_df = build_rule_report(
        spark.range(160), {"one": "id < 1", "three": "id < 3", "five": "id < 5"}
    )
    assert_rows_equal(
        report_df.select("check_name", "pass_rate"),
        [("one", 0.0062), ("three", 0.0188), ("five", 0.0312)],
    )


def test_reports_handle_empty_input_and_empty_rules(spark):
    assert_rows_equal(
        build_rule_report(spark.range(0), {"any": "id > 0"}).drop("generated_at"),
        [("any", 0, 0, 0.0)],
    )
    assert (
        build_rule_report(spark.range(3), {}).isEmpty()
        and find_failing_rows(spark.range(3), {}).isEmpty()
    )


def test_each_data_line_is_accepted_or_quarantined(spark):
    csv_lines = [",".join(TRANSACTIONS.fields), "", 'T,,,,"1.5","a,b",,,TRUE']
    csv_lines += ["T,,,,x,,x,,x", "T,,,,,,x,,x", "T,,,,,,,,x", "T", "," * 21_000]
    rows = [
        ("a.csv", line_no, text, NOON)
        for line_no, text in enumerate(csv_lines, start=5)
    ]
    schema = (
        "source_file string, line_no bigint, line_text string, ingested_at timestamp"
    )
    accepted_df, rejected_df = split_lines(make_df(spark, schema, rows), TRANSACTIONS)
    assert_rows_equal(
        accepted_df.select("line_no", "amount", "channel", "is_fraud"),
        [(7, 1.5, "a,b", True)],
    )
    reasons = [
        (8, "bad_amount"),
        (9, "bad_timestamp"),
        (10, "bad_is_fraud"),
        (11, "field_count"),
        (12, "field_count"),
    ]
    assert_rows_equal(rejected_df.select("line_no", "reason"), reasons)


def test_only_conflicts_within_latest_load_are_flagged_as_ties(spark):
    df = delivered(
        spark,
        TRANSACTIONS,
        *[
            {"transaction_id": key}
            for key in ("single", "copied", "copied", "corrected", "conflicting")
        ],
        {
            "transaction_id": "corrected",
            "amount": None,
            "status": "reversed",
            "ingested_at": at(days=2),
        },
        {"transaction_id": "conflicting", "is_fraud": True},
    )
    result_df = find_redeliveries(df).select(
        "transaction_id", "version_count", "changed_columns", "latest_is_tied"
    )
    expected = [
        ("copied", 1, "", False),
        ("corrected", 2, "amount,status", False),
        ("conflicting", 2, "is_fraud", True),
    ]
    assert_rows_equal(result_df, expected)


def test_volume_alerts_require_more_than_twofold_deviation(spark):
    counts = [4] * 28 + [0, 1, 2, 8, 9]
    rows = [
        {"timestamp": at(days=day)}
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    alerts_df = (
        compute_volume_alerts(payments(spark, *rows))
        .filter("expected_count = 4")
        .select("transaction_count", "alert")
    )
    assert_rows_equal(
        alerts_df, [(0, "missing"), (1, "low"), (2, None), (8, None), (9, "high")]
    )


def test_label_changes_are_counted_by_day_ignoring_unchanged_redeliveries(spark):
    label_histories = {
        "resent": {0: False, 2: True, 30: True},
        "flipped": {0: None, 3: True, 5: False},
        "steady": {0: True, 9: True},
    }
    rows = [
        {
            "transaction_id": transaction_id,
            "is_fraud": label,
            "ingested_at": at(days=day),
        }
        for transaction_id, history in label_histories.items()
        for day, label in history.items()
    ]
    expected = [(0, 0, 0, 1, 1), (2, 1, 0, 1, 1), (3, 1, 0, 0, 0), (5, 0, 1, 1, 0)]
    assert_rows_equal(
        count_label_changes(delivered(spark, TRANSACTIONS, *rows)), expected
    )


def test_published_report_includes_generation_timestamp(spark, warehouse):
    published_df = warehouse.publish(
        "silver", "quality_report", build_rule_report(spark.range(1), {"any": "true"})
    )
    assert abs(published_df.first().generated_at - datetime.now()) < timedelta(
        minutes=5
    )
