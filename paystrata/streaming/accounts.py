"""Maintain SCD Type 2 account history from a stream of snapshot rows that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.entities import ACCOUNTS, LINEAGE_FIELDS
from paystrata.functions.logic import present
from paystrata.functions.times import start_of_day
from paystrata.operators.joins import lookup_join
from paystrata.plans.account_history import account_snapshots
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import SILVER, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches

_TRACKED_COLUMNS = ("account_type", "status")
_VERSION_FIELDS = {
    "account_id": "string",
    "account_type": "string",
    "status": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}


def build_account_versions(snapshots: DataFrame) -> DataFrame:
    """Build contiguous versions from one snapshot per account and load time (`valid_from`), comparing null-safely."""
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    state = F.struct(*_TRACKED_COLUMNS)
    return (
        snapshots.withColumn(
            "changed", ~state.eqNullSafe(F.lag(state).over(account_window))
        )
        .filter("changed")
        .withColumn("valid_to", F.lead("valid_from").over(account_window))
        .withColumn("is_current", F.isnull("valid_to"))
        .select(*_VERSION_FIELDS)
    )


def maintain_account_history(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Track account type and status changes, quarantining rows without an ID in `live_accounts_without_id`.

    A late-arriving row can turn a later, previously unchanged snapshot into a change, so all rows are logged. Each
    batch rebuilds its accounts' history from its earliest ingestion date, starting with the version valid then.
    """
    snapshot_log = warehouse.table(
        SILVER, "live_account_rows", Partitioning.by_day("ingested_at")
    )
    snapshot_log.create_if_absent(ACCOUNTS.fields | LINEAGE_FIELDS)
    quarantine = warehouse.table(
        SILVER, "live_accounts_without_id", Partitioning.by_number("batch")
    )
    history = warehouse.table(
        SILVER, "live_account_history", Partitioning.by_month("valid_to")
    )
    history.create_if_absent(_VERSION_FIELDS)

    def process_batch(batch: Batch) -> None:
        valid_df = batch.rows.filter(present("account_id"))
        invalid_df = batch.rows.filter(~present("account_id")).withColumn(
            "batch", F.lit(batch.number)
        )
        quarantine.overwrite_partitions(invalid_df)
        if not (ingestion_dates := snapshot_log.partitioning.values_of(valid_df)):
            return
        # Duplicate log rows are harmless because snapshots are deduplicated by account and load.
        snapshot_log.append(valid_df)
        start_date = min(ingestion_dates)
        account_ids = valid_df.select("account_id").distinct()
        affected_versions = history.read().filter(
            F.col("is_current") | (F.col("valid_to") >= start_of_day(start_date))
        )
        affected_versions = lookup_join(
            affected_versions, account_ids, ["account_id"], "left_semi"
        )
        log_df = snapshot_log.read(
            [day for day in snapshot_log.partitions() if day >= start_date]
        )
        snapshots = account_snapshots(
            lookup_join(log_df, account_ids, ["account_id"], "left_semi")
        )
        timeline = snapshots.select(
            "account_id", *_TRACKED_COLUMNS, F.col("ingested_at").alias("valid_from")
        )
        initial_versions = affected_versions.filter(
            F.col("valid_from") < start_of_day(start_date)
        ).select(*timeline.columns)
        batch.revise(
            history,
            ["account_id", "valid_from"],
            affected_versions,
            build_account_versions(timeline.unionByName(initial_versions)),
        )

    process_available_batches(stream, checkpoint, process_batch)
    return history
