"""Approximate queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.entities import TRANSACTIONS
from paystrata.plans.star import StarSchema
from paystrata.sketches.similarity import find_similar_accounts
from paystrata.sketches.summaries import (
    estimate_active_accounts,
    estimate_amount_percentiles,
    estimate_baselines,
    daily_account_sketches,
    find_heavy_hitter_merchants,
)
from paystrata.sources.raw import RawTables
from paystrata.sources.warehouse import GOLD, Warehouse


def approx_account_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's median amount in bounded memory, regardless of its transaction volume."""
    return estimate_baselines(
        StarSchema.over(spark, data_dir).payments("account_id", "amount")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 30-day active accounts per channel from stored daily sketches."""
    sketches = daily_account_sketches(RawTables(spark, data_dir).rows(TRANSACTIONS))
    return estimate_active_accounts(
        Warehouse.scratch(spark).publish(GOLD, "daily_account_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile amounts per merchant category and channel."""
    return estimate_amount_percentiles(
        StarSchema.over(spark, data_dir).fact("merchant_id", "amount", "channel")
    )


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with at least 1% of a month's raw transaction rows."""
    return find_heavy_hitter_merchants(RawTables(spark, data_dir).rows(TRANSACTIONS))


def approx_similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that use nearly the same merchants, which suggests the same person controls both."""
    return find_similar_accounts(
        StarSchema.over(spark, data_dir).payments("account_id", "merchant_id")
    )
