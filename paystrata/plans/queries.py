"""Run the silver and gold jobs against a directory of raw tables, using a scratch warehouse."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
)
from paystrata.functions.logic import present
from paystrata.functions.times import start_of_day
from paystrata.operators.stacking import union_with_label
from paystrata.plans.account_history import (
    ACCOUNT_VERSIONING,
    get_history_table,
    merge_accounts,
    replay_account_snapshots,
)
from paystrata.plans.backfill import backfill_summary
from paystrata.plans.star import (
    STAGED_ACCOUNTS,
    STAGED_CUSTOMERS,
    STAGED_MERCHANTS,
    StarSchema,
    build_dimension,
)
from paystrata.quality.histories import find_version_mismatches
from paystrata.session import run_concurrently
from paystrata.sources.raw import RawTables
from paystrata.sources.warehouse import BRONZE, GOLD, Warehouse

RUN_DATE = date(2024, 5, 1)
LAST_PUBLICATION = date(2024, 3, 1)

# Each incremental run reads the rows ingested before its cutoff. None means no cutoff.
RUN_CUTOFFS = (date(2024, 2, 1), LAST_PUBLICATION, None)


def silver_accounts_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the latest raw accounts into a stored copy of the account history and return the result."""
    raw_tables = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    get_history_table(warehouse).overwrite(raw_tables.account_history())
    return merge_accounts(warehouse, raw_tables.rows(ACCOUNTS), run_date).read()


def silver_accounts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account history from scratch by replaying every snapshot in order."""
    raw_accounts = RawTables(spark, data_dir).rows(ACCOUNTS)
    return (
        replay_account_snapshots(Warehouse.scratch(spark), raw_accounts)
        .read()
        .drop("status_flag")
    )


def account_merge_preview(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Dry-run the account merge and return the versions it would close and open."""
    star = StarSchema.over(spark, data_dir)
    incoming_df = star.accounts().filter(present(ACCOUNTS.key))
    updated_versions = ACCOUNT_VERSIONING.close_changed(
        star.raw.account_history().filter("is_current"), incoming_df, run_date
    )
    new_versions = ACCOUNT_VERSIONING.open_missing(
        updated_versions, incoming_df, run_date
    )
    return union_with_label(
        {"close": updated_versions.filter("NOT is_current"), "open": new_versions},
        "action",
    )


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged account versions, with the status column renamed to `account_status`."""
    return STAGED_ACCOUNTS.apply(RawTables(spark, data_dir).account_history())


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions: cleaned rows with renamed columns and no lineage or flag columns."""
    return StarSchema.over(spark, data_dir).payments()


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from cleaned customers, excluding lineage columns."""
    staged_df = STAGED_CUSTOMERS.apply(StarSchema.over(spark, data_dir).customers())
    return Warehouse.scratch(spark).publish(
        GOLD, "dim_customers", build_dimension(staged_df)
    )


def gold_dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from every version in the account history, excluding lineage and flag columns."""
    staged_df = STAGED_ACCOUNTS.apply(RawTables(spark, data_dir).account_history())
    return Warehouse.scratch(spark).publish(
        GOLD, "dim_accounts", build_dimension(staged_df)
    )


def gold_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension from cleaned merchants, excluding lineage columns."""
    staged_df = STAGED_MERCHANTS.apply(StarSchema.over(spark, data_dir).merchants())
    return Warehouse.scratch(spark).publish(
        GOLD, "dim_merchant", build_dimension(staged_df)
    )


def account_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts left stale after each snapshot because default versioning ignores changes to or from null."""
    raw_accounts = RawTables(spark, data_dir).rows(ACCOUNTS)
    modes = {"default": False, "null_safe": True}
    replay_jobs = [
        partial(
            replay_account_snapshots, Warehouse.scratch(spark), raw_accounts, null_safe
        )
        for null_safe in modes.values()
    ]
    histories = [table.read() for table in run_concurrently(spark, *replay_jobs)]
    return find_version_mismatches(dict(zip(modes, histories)), raw_accounts)
