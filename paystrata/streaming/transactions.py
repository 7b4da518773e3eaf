"""Incrementally update the silver transactions and the fraud summary from the raw stream.

The tables are the only state, so late rows are never dropped. Each batch looks up existing ids, rewrites only the
event day partitions that contain replaced rows, and appends to the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import LINEAGE_FIELDS, TRANSACTIONS
from paystrata.functions.logic import null_safe_isin
from paystrata.operators.dedupe import latest
from paystrata.operators.joins import broadcast_if_fits
from paystrata.plans.cleaning import clean_transactions
from paystrata.plans.star import (
    STAGED_TRANSACTIONS,
    select_merchant_attributes,
    with_merchant_attributes,
)
from paystrata.plans.summary import (
    SUMMARY_KEYS,
    combined_summary,
    fraud_summary,
    summary_table,
)
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import SILVER, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches

# Deduplication breaks ties on raw values, so keep the original of the only column that cleaning modifies.
RAW_CHANNEL_COLUMN = "delivered_channel"

_RAW_FIELDS = TRANSACTIONS.fields | LINEAGE_FIELDS
_STORED_FIELDS = _RAW_FIELDS | dict.fromkeys(
    ("type_flag", "status_flag", RAW_CHANNEL_COLUMN), "string"
)


def get_live_transactions_table(warehouse: Warehouse) -> Table:
    """Return the streaming counterpart of the silver transactions table, creating it if needed."""
    table = warehouse.table(
        SILVER, "live_transactions", Partitioning.by_day("timestamp")
    )
    return table.create_if_absent(_STORED_FIELDS)


def upsert_transactions(batch: Batch, table: Table) -> DataFrame:
    """Upsert the batch, keeping the latest record for each id. Returns the changes from `Batch.revise`."""
    existing_df, conflicts_df, new_df = batch.set_against(table, TRANSACTIONS.key)
    existing_raw_df = existing_df.withColumn(
        "channel", F.col(RAW_CHANNEL_COLUMN)
    ).select(*_RAW_FIELDS)
    latest_df = latest(existing_raw_df.unionByName(conflicts_df), [TRANSACTIONS.key])
    cleaned_dfs = [
        clean_transactions(df.withColumn(RAW_CHANNEL_COLUMN, F.col("channel")))
        for df in (latest_df, new_df)
    ]
    return batch.revise(table, [TRANSACTIONS.key], existing_df, *cleaned_dfs)


def maintain_transactions(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Upsert a stream of raw transactions into the live table, regardless of arrival order."""
    table = get_live_transactions_table(warehouse)
    process_available_batches(
        stream, checkpoint, lambda batch: upsert_transactions(batch, table)
    )
    return table


def maintain_fraud_summary(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, merchants: DataFrame
) -> Table:
    """Upsert transactions as in `maintain_transactions`, and apply each batch's changes to the fraud summary.

    New payments are added to their groups' totals. Only days with removed rows, which were rewritten anyway, are
    recomputed, because subtraction cannot reverse a very large or infinite amount.
    """
    transactions_table = get_live_transactions_table(warehouse)
    target_table = summary_table(warehouse, "live_fraud_summary")
    partitioning = transactions_table.partitioning
    attributes_df = broadcast_if_fits(select_merchant_attributes(merchants))

    def process_batch(batch: Batch) -> None:
        changes_df = upsert_transactions(batch, transactions_table)
        affected_days = partitioning.values_of(changes_df)
        recompute_days = partitioning.values_of(changes_df.filter("sign < 0"))
        inserts_df = changes_df.filter(
            _build_date_filter("timestamp", affected_days - recompute_days)
        ).drop("sign")
        payments_df = STAGED_TRANSACTIONS.apply(
            transactions_table.read(recompute_days).unionByName(inserts_df)
        )
        batch_summary_df = fraud_summary(
            with_merchant_attributes(payments_df, attributes_df)
        )
        existing_df = (
            target_table.create_if_absent(dict(batch_summary_df.dtypes))
            .read()
            .filter(_build_date_filter("transaction_date", affected_days))
        )
        base_totals_df = existing_df.filter(
            _build_date_filter("transaction_date", affected_days - recompute_days)
        )
        batch.revise(
            target_table,
            SUMMARY_KEYS,
            existing_df,
            combined_summary(base_totals_df.unionByName(batch_summary_df)),
        )

    process_available_batches(stream, checkpoint, process_batch)
    return target_table


def _build_date_filter(time_col: str, days: set) -> Column:
    return null_safe_isin(F.to_date(time_col), days)
