"""Incrementally updated aggregate tables: risk alerts per payment and data quality counts per file."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTION_STATUSES, TRANSACTION_TYPES
from paystrata.functions.logic import present
from paystrata.functions.text import is_unexpected
from paystrata.operators.joins import lookup_join
from paystrata.plans.cleaning import clean_transactions
from paystrata.plans.star import STAGED_TRANSACTIONS
from paystrata.risk.scoring import score_payments
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches


def maintain_risk_alerts(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    merchants: DataFrame,
    baselines: DataFrame,
    threshold: float = 0.05,
) -> Table:
    """Score incoming rows using stored merchants and `compute_baseline_cents` output, keeping one alert per risky payment.

    Each alert holds the maximum score and earliest ingestion time among the payment's records that meet `threshold`.
    """
    alerts_table = warehouse.table(
        GOLD, "risk_alerts", Partitioning.by_day("first_alert_at")
    )

    def process_batch(batch: Batch) -> None:
        payments_df = clean_transactions(batch.rows.filter(present("transaction_id")))
        scored_df = score_payments(
            payments_df.withColumnsRenamed(STAGED_TRANSACTIONS.renamed),
            merchants,
            baselines,
        )
        alerts_df = scored_df.filter(F.col("score") >= threshold).withColumnRenamed(
            "ingested_at", "first_alert_at"
        )
        _upsert_aggregates(
            batch,
            alerts_table,
            "transaction_id",
            alerts_df,
            {"score": F.max, "first_alert_at": F.min},
        )

    process_available_batches(stream, checkpoint, process_batch)
    return alerts_table


def maintain_file_quality(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, merchants: DataFrame
) -> Table:
    """Count total rows, incomplete rows and rows with unexpected values or unknown merchants per source file."""
    quality_table = warehouse.table(
        GOLD, "file_quality", Partitioning.by_number("pmod(hash(source_file), 4)")
    )
    known_merchants_df = merchants.select(
        "merchant_id", F.lit(True).alias("is_known")
    ).distinct()
    count_conditions = {
        "row_count": F.lit(True),
        "incomplete_rows": ~present(
            "transaction_id", "account_id", "amount", "timestamp"
        ),
        "unexpected_type_rows": is_unexpected("type", TRANSACTION_TYPES),
        "unexpected_status_rows": is_unexpected("status", TRANSACTION_STATUSES),
        "unknown_merchant_rows": present("merchant_id") & F.isnull("is_known"),
    }

    def process_batch(batch: Batch) -> None:
        metrics_df = lookup_join(
            batch.rows, known_merchants_df, ["merchant_id"]
        ).select(
            "source_file",
            *[
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.col("timestamp").alias("newest_timestamp"),
        )
        _upsert_aggregates(
            batch,
            quality_table,
            "source_file",
            metrics_df,
            dict.fromkeys(count_conditions, F.sum) | {"newest_timestamp": F.max},
        )

    process_available_batches(stream, checkpoint, process_batch)
    return quality_table


def _upsert_aggregates(
    batch: Batch,
    table: Table,
    key: str,
    df: DataFrame,
    aggregations: dict[str, Callable[[str], Column]],
) -> None:
    """Merge rows into a table with one row per key, applying each column's aggregate function."""

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(key).agg(
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
        )

    incoming_df = batch.store("arrived", aggregate_by_key(df))
    existing_df = table.create_if_absent(dict(incoming_df.dtypes)).matching(
        incoming_df.select(key)
    )
    batch.revise(
        table,
        [key],
        existing_df,
        aggregate_by_key(existing_df.unionByName(incoming_df)),
    )
