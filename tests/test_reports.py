"""Tests for reports against hand-computed results."""

from datetime import date, datetime

from paystrata.reports.fraud import aggregate_fraud_by_weekday
from paystrata.reports.merchants import find_fraud_spikes
from paystrata.risk.patterns import find_reactivations
from tests.builders import NOON, at, payments
from tests.comparison import assert_rows_equal


def test_weekday_report_derives_calendar_attributes_for_any_year(spark):
    timestamps = [datetime(2022, 12, 31), datetime(2027, 1, 3), None]
    report_df = aggregate_fraud_by_weekday(
        payments(spark, *[{"timestamp": timestamp} for timestamp in timestamps])
    )
    expected = [(2022, "Dec", 7, 1), (2027, "Jan", 1, 1), (None, None, None, 1)]
    assert_rows_equal(
        report_df.select("year", "monthname", "dayofweek", "transaction_count"),
        expected,
    )


def test_fraud_spikes_use_merchant_history_as_baseline(spark):
    def build_week(merchant_id, day_offset, fraud_count, non_fraud_count):
        return [
            {
                "merchant_id": merchant_id,
                "timestamp": at(days=day_offset),
                "is_fraud": n < fraud_count,
            }
            for n in range(fraud_count + non_fraud_count)
        ]

    rows = (
        build_week("calm", -7, 1, 99)
        + build_week("calm", 0, 5, 5)
        + build_week("few", 0, 4, 0)
        + build_week("busy", 0, 5, 195)
    )
    assert_rows_equal(
        find_fraud_spikes(payments(spark, *rows)),
        [("calm", date(2024, 1, 8), 10, 5, 0.1)],
    )


def test_reactivation_must_meet_dormancy_and_burst_thresholds(spark):
    hour_offsets = {
        "woken": [-14 * 24, 0, 0, 24],
        "napping": [-14 * 24 + 1, 0, 1, 2],
        "slow": [-900, 0, 1, 25],
        "new": [0, 1, 2],
    }
    rows = [
        {"account_id": key, "timestamp": at(hours=hour)}
        for key in hour_offsets
        for hour in hour_offsets[key]
    ]
    assert_rows_equal(
        find_reactivations(payments(spark, *rows)),
        [("woken", at(days=-14), NOON, 3, 30.0)],
    )
