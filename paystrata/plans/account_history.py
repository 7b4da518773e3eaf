"""SCD Type 2 account history, with a new version whenever an account's type or status changes."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.entities import ACCOUNTS
from paystrata.functions.logic import present
from paystrata.operators.dedupe import latest
from paystrata.operators.versioning import Versioning, open_versions
from paystrata.plans.cleaning import clean_accounts, deduplicate_and_clean
from paystrata.session import run_concurrently
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import SILVER, Warehouse

ACCOUNT_VERSIONING = Versioning(ACCOUNTS.key, tracked=("account_type", "status"))

# Closed versions are partitioned by end date and current versions go in the null partition, so a merge rewrites
# only two partitions regardless of history size.
_CLOSE_DATE_EXPR = (
    "if(is_current, null, coalesce(effective_end_date, effective_start_date))"
)
_CLOSE_DATE_PARTITIONING = Partitioning.by_day(
    _CLOSE_DATE_EXPR, salt="if(is_current, pmod(xxhash64(*), 64), 0)"
)


def get_history_table(warehouse: Warehouse) -> Table:
    """Return the silver table of account versions."""
    return warehouse.table(SILVER, ACCOUNTS.name, _CLOSE_DATE_PARTITIONING)


def get_null_key_table(warehouse: Warehouse) -> Table:
    """Return the silver quarantine table for account rows with a null ID, which cannot be versioned."""
    return warehouse.table(
        SILVER, "accounts_without_id", Partitioning.by_month("ingested_at")
    )


def account_snapshots(delivered: DataFrame) -> DataFrame:
    """Return one cleaned row per non-null account ID and snapshot (all rows with the same `ingested_at`)."""
    return clean_accounts(
        latest(delivered.filter(present(ACCOUNTS.key)), [ACCOUNTS.key, "ingested_at"])
    )


def merge_accounts(
    warehouse: Warehouse,
    delivered: DataFrame,
    run_date: date | None = None,
    null_safe: bool = False,
) -> Table:
    """Merge each account's latest source row into the history table, creating it if it does not exist.

    `run_date` defaults to the latest ingestion date, so a restart after midnight produces the same history.
    A change to or from null creates a new version only if `null_safe` is set.
    """
    run_date = (
        run_date
        or delivered.agg(
            F.coalesce(F.to_date(F.max("ingested_at")), F.current_date())
        ).first()[0]
    )
    history, _ = run_concurrently(
        warehouse.spark,
        lambda: _merge(get_history_table(warehouse), delivered, run_date, null_safe),
        lambda: _quarantine_null_keys(warehouse, delivered),
    )
    return history


def replay_account_snapshots(
    warehouse: Warehouse, delivered: DataFrame, null_safe: bool = False
) -> Table:
    """Merge snapshots into the history chronologically, using each one's ingestion date as the run date."""
    ingested_micros = F.unix_micros("ingested_at")
    snapshots = sorted(
        delivered.select(ingested_micros, F.to_date("ingested_at")).distinct().collect()
    )
    if not snapshots:
        return merge_accounts(warehouse, delivered)
    _quarantine_null_keys(warehouse, delivered)
    history = get_history_table(warehouse)
    for snapshot_micros, snapshot_date in snapshots:
        _merge(
            history,
            delivered.filter(
                F.col("ingested_at") == F.timestamp_micros(F.lit(snapshot_micros))
            ),
            snapshot_date,
            null_safe,
        )
    return history


def _merge(
    history: Table, delivered: DataFrame, run_date: date, null_safe: bool
) -> Table:
    incoming_df = deduplicate_and_clean(
        ACCOUNTS, delivered.filter(present(ACCOUNTS.key))
    )
    if not history.exists():
        return history.overwrite(open_versions(incoming_df, run_date))
    versioning = replace(ACCOUNT_VERSIONING, null_safe=null_safe)
    return history.overwrite_partitions(
        versioning.merge(history.read([None, run_date]), incoming_df, run_date)
    )


def _quarantine_null_keys(warehouse: Warehouse, delivered: DataFrame) -> None:
    """Quarantine rows with a null account ID, replacing those from any earlier load of the same source file."""
    null_key_df = delivered.filter(~present(ACCOUNTS.key))
    get_null_key_table(warehouse).replace(
        null_key_df.select("source_file").distinct(), null_key_df
    )
