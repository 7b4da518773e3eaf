"""Backfill a date range of the published fact and summary tables to apply late-arriving payments and corrections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.entities import MERCHANTS, TRANSACTIONS
from paystrata.functions.times import start_of_day
from paystrata.operators.membership import semi_join
from paystrata.plans.bronze import read_bronze
from paystrata.plans.cleaning import deduplicate_and_clean
from paystrata.plans.fact import fact_table, high_water_mark
from paystrata.plans.star import (
    STAGED_TRANSACTIONS,
    build_date_dimension,
    with_merchant_attributes,
)
from paystrata.plans.summary import fraud_summary, summary_table
from paystrata.scratch import materialize
from paystrata.sources.table import Table
from paystrata.sources.warehouse import Warehouse


def backfill_summary(
    target: Table, fact_df: DataFrame, start: date, end: date
) -> Table:
    """Recompute the summary for dates in [`start`, `end`), deleting stale groups. Other dates are unchanged."""
    event_time = F.col("transaction_timestamp")
    summary_df = fraud_summary(
        fact_df.filter(
            (event_time >= start_of_day(start)) & (event_time < start_of_day(end))
        )
    )
    dates_df = build_date_dimension(target.spark, start, end).select(
        F.col("date_day").alias("transaction_date")
    )
    return target.replace(dates_df, materialize(summary_df))


def backfill_fact(target: Table, fact_df: DataFrame, start: date, end: date) -> Table:
    """Refresh every fact row whose stored or recomputed timestamp falls in [`start`, `end`).

    Rows past the high-water mark are left to the next incremental run. Loading them here would advance the mark and
    make that run skip earlier rows.
    """
    event_time = F.col("transaction_timestamp")
    key = TRANSACTIONS.key
    source_in_range = fact_df.filter(
        (event_time >= start_of_day(start)) & (event_time < start_of_day(end))
    )
    target_in_range = target.read(
        [day for day in target.partitions() if start <= day < end]
    )
    affected_ids = materialize(
        source_in_range.select(key).union(target_in_range.select(key)).distinct()
    )
    updates_df = semi_join(fact_df, affected_ids).filter(
        event_time.isNull() | (event_time <= F.lit(high_water_mark(target)))
    )
    return target.replace(affected_ids, materialize(updates_df), at_once=True)


def backfill_from_bronze(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Backfill the summary from the bronze tables and return the full summary.

    The fact table is also backfilled if it exists, so the next gold run does not revert the changes.
    """
    transactions, merchants = (
        deduplicate_and_clean(entity, read_bronze(warehouse, entity))
        for entity in (TRANSACTIONS, MERCHANTS)
    )
    fact_df = with_merchant_attributes(
        STAGED_TRANSACTIONS.apply(transactions), merchants
    )
    if fact_table(warehouse).exists():
        backfill_fact(fact_table(warehouse), fact_df, start, end)
    return backfill_summary(summary_table(warehouse), fact_df, start, end).read()
