"""Data quality checks and audits that run on a directory of raw tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import (
    ACCOUNTS,
    CUSTOMERS,
    MERCHANTS,
    SNAPSHOT_ENTITIES,
    TRANSACTIONS,
)
from paystrata.operators.stacking import union_with_label
from paystrata.plans.queries import LAST_PUBLICATION
from paystrata.plans.star import StarSchema
from paystrata.quality.changes import reconcile_fact, find_restatements, diff_snapshots
from paystrata.quality.deliveries import (
    count_label_changes,
    compute_delivery_lateness,
    find_redeliveries,
    compute_volume_alerts,
)
from paystrata.quality.drift import compute_feature_drift
from paystrata.quality.keys import find_orphan_keys, find_duplicate_keys
from paystrata.quality.quarantine import quarantine_lines
from paystrata.quality.rules import (
    RAW_TABLE_RULES,
    Rules,
    find_failing_rows,
    build_rule_report,
)
from paystrata.sources.raw import RawTables
from paystrata.sources.warehouse import SILVER, Warehouse

# The columns that downstream layers depend on.
REQUIRED_COLUMNS = {
    "raw_transactions": (
        "transaction_id",
        "account_id",
        "merchant_id",
        "amount",
        "timestamp",
    ),
    "raw_customers": ("customer_id",),
    "raw_accounts": ("account_id", "customer_id"),
    "raw_merchants": ("merchant_id", "category"),
}

# Foreign key relationships as (child, parent) entity pairs.
RELATIONS = {
    "transaction_account": (TRANSACTIONS, ACCOUNTS),
    "transaction_merchant": (TRANSACTIONS, MERCHANTS),
    "account_customer": (ACCOUNTS, CUSTOMERS),
}


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the landed transaction files and return them with their position and reason."""
    lines_df = RawTables(spark, data_dir).transaction_file_lines()
    return quarantine_lines(Warehouse.scratch(spark), lines_df, TRANSACTIONS)


def dq_report(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Rules] = RAW_TABLE_RULES
) -> DataFrame:
    """Publish and return each rule's failure count and pass rate. Only the stored report includes `generated_at`."""
    tables = RawTables(spark, data_dir).by_name()
    report_df = union_with_label(
        {name: build_rule_report(tables[name], rules[name]) for name in rules},
        "table_name",
    )
    return (
        Warehouse.scratch(spark)
        .publish(SILVER, "quality_report", report_df)
        .drop("generated_at")
    )


def dq_failed_rows(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RAW_TABLE_RULES["raw_transactions"],
) -> DataFrame:
    """Quarantine transaction rows that fail any rule and return them with the names of the failed rules."""
    failed_df = find_failing_rows(RawTables(spark, data_dir).rows(TRANSACTIONS), rules)
    return Warehouse.scratch(spark).publish(
        SILVER, "transactions_quarantine", failed_df
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the transactions, within each snapshot and among the current account versions."""
    raw = RawTables(spark, data_dir)
    table_scope = F.lit(None).cast("timestamp")
    snapshot_scope = F.col("ingested_at")
    checks = {
        "raw_transactions": (raw.rows(TRANSACTIONS), TRANSACTIONS.key, table_scope),
        "account_history": (
            raw.account_history().filter("is_current"),
            ACCOUNTS.key,
            table_scope,
        ),
    } | {
        f"raw_{entity.name}": (raw.rows(entity), entity.key, snapshot_scope)
        for entity in SNAPSHOT_ENTITIES
    }
    violations = {
        name: find_duplicate_keys(
            df.withColumn("snapshot_at", scope), key, within=["snapshot_at"]
        )
        for name, (df, key, scope) in checks.items()
    }
    return union_with_label(violations, "table_name")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account, merchant and customer foreign keys that have no matching parent record."""
    raw = RawTables(spark, data_dir)
    orphan_keys = {
        name: find_orphan_keys(raw.rows(child), raw.rows(parent), parent.key)
        for name, (child, parent) in RELATIONS.items()
    }
    return union_with_label(orphan_keys, "relation")


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what deduplication drops by listing redelivered payments and their changed columns."""
    return find_redeliveries(RawTables(spark, data_dir).rows(TRANSACTIONS))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of payments behind the high watermark for each event date."""
    return compute_delivery_lateness(RawTables(spark, data_dir).rows(TRANSACTIONS))


def fraud_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud label changes by days since each payment's first delivery."""
    return count_label_changes(RawTables(spark, data_dir).rows(TRANSACTIONS))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts, flagging days with no data or unusually low or high volume."""
    return compute_volume_alerts(
        StarSchema.over(spark, data_dir).payments("transaction_timestamp")
    )


def fact_reconciliation(
    spark: SparkSession, data_dir: str, last_run: date = LAST_PUBLICATION
) -> DataFrame:
    """Find the transactions that incremental loading misses or leaves stale, compared with a full rebuild."""
    star = StarSchema.over(spark, data_dir)
    return reconcile_fact(star.known_before(last_run).fact(), star.fact())


def fraud_summary_restatement(
    spark: SparkSession, data_dir: str, published_on: date = LAST_PUBLICATION
) -> DataFrame:
    """Find published fraud metrics that have changed due to late-arriving payments, corrections or merchant updates."""
    star = StarSchema.over(spark, data_dir)
    return find_restatements(
        star.known_before(published_on).fact(), star.fact(), published_on
    )


def account_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added, removed or changed between consecutive snapshots."""
    return diff_snapshots(RawTables(spark, data_dir).rows(ACCOUNTS))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the channel, type, hour and amount distributions against the first month."""
    columns = ("transaction_type", "amount", "channel", "transaction_timestamp")
    return compute_feature_drift(StarSchema.over(spark, data_dir).payments(*columns))
