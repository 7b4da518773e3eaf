"""Entry points that run the fraud reports on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paystrata.entities import ACCOUNTS, MERCHANTS
from paystrata.plans.star import StarSchema
from paystrata.reports.customers import build_risk_profiles
from paystrata.reports.fraud import (
    compute_dashboard_totals,
    aggregate_fraud_by_segment,
    aggregate_fraud_by_weekday,
    compute_fraud_rate_trend,
)
from paystrata.reports.merchants import (
    find_fraud_spikes,
    build_scorecards,
    get_top_merchants,
)
from paystrata.reports.point_in_time import (
    count_accounts_by_day,
    find_inactive_account_payments,
    with_point_in_time_attributes,
)
from paystrata.sources.raw import RawTables
from paystrata.sources.warehouse import GOLD, Warehouse


def account_status_census(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 1, 1),
) -> DataFrame:
    """Count accounts per type and status for each day in [`start`, `end`)."""
    return count_accounts_by_day(
        RawTables(spark, data_dir).account_history(), start, end
    )


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account and merchant attributes as of the transaction time."""
    star = StarSchema.over(spark, data_dir)
    join_keys = ("account_id", "merchant_id", "transaction_timestamp")
    payments = star.payments("transaction_id", *join_keys)
    return with_point_in_time_attributes(
        payments, star.raw.rows(ACCOUNTS), star.raw.rows(MERCHANTS)
    ).drop(*join_keys)


def inactive_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved payments on accounts that were not yet open, already closed or frozen."""
    star = StarSchema.over(spark, data_dir)
    return find_inactive_account_payments(star.payments(), star.raw.rows(ACCOUNTS))


def fraud_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly fraud by customer risk segment and account type."""
    star = StarSchema.over(spark, data_dir)
    return aggregate_fraud_by_segment(
        star.payments(), star.accounts(), star.customers()
    )


def fraud_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by month and weekday, following the date dimension's naming."""
    return aggregate_fraud_by_weekday(StarSchema.over(spark, data_dir).payments())


def fraud_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard's gold table, a cube of month, category and channel."""
    totals = compute_dashboard_totals(StarSchema.over(spark, data_dir).sifted().fact())
    return Warehouse.scratch(spark).publish(GOLD, "fraud_dashboard_totals", totals)


def fraud_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's rolling 7-day fraud rate, the prior week's rate and month-to-date exposure."""
    return compute_fraud_rate_trend(StarSchema.over(spark, data_dir).fact())


def top_merchants_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by fraud exposure per month and category."""
    star = StarSchema.over(spark, data_dir)
    return get_top_merchants(star.payments(), star.merchants())


def merchant_fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weeks when a merchant has at least 5 frauds and 4 times the count expected from the previous 4 weeks."""
    return find_fraud_spikes(StarSchema.over(spark, data_dir).payments())


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's risk score, decline and fraud rates, and the fraud rate of its category peers."""
    star = StarSchema.over(spark, data_dir)
    return build_scorecards(star.payments(), star.merchants())


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with activity and fraud aggregated across all their accounts."""
    star = StarSchema.over(spark, data_dir)
    return build_risk_profiles(star.fact(), star.accounts(), star.customers())
