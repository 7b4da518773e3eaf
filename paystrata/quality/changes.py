"""Reconciliation and change detection between two versions of a dataset."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import ACCOUNTS, TRANSACTIONS
from paystrata.functions.logic import any_of, present
from paystrata.functions.money import sum_rounded_amounts
from paystrata.functions.text import concat_flag_names
from paystrata.functions.times import start_of_day
from paystrata.operators.joins import lookup_join
from paystrata.operators.running import max_before
from paystrata.operators.stacking import union_with_label
from paystrata.plans.account_history import account_snapshots
from paystrata.plans.star import MERCHANT_ATTRIBUTES


def reconcile_fact(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the rebuilt transactions that are missing or stale in the stored fact table.

    Rows that the next incremental run would repair are excluded. `issue` is the first that applies: `missing`,
    `stale_transaction` if a payment column differs, then `stale_merchant`.
    """
    merchant_columns = list(MERCHANT_ATTRIBUTES.values())
    payment = F.struct(
        *[
            name
            for name in rebuilt_df.columns
            if name not in (TRANSACTIONS.key, *merchant_columns)
        ]
    )
    merchant = F.struct(*merchant_columns)
    event_time = F.col("transaction_timestamp")
    watermark = stored_df.agg(F.max("transaction_timestamp")).scalar()
    skipped_df = rebuilt_df.filter(
        watermark.isNotNull() & (event_time.isNull() | (event_time <= watermark))
    )
    lookup_df = stored_df.select(
        TRANSACTIONS.key,
        payment.alias("stored_payment"),
        merchant.alias("stored_merchant"),
    )
    issue = (
        F.when(F.col("stored_payment").isNull(), "missing")
        .when(F.col("stored_payment") != payment, "stale_transaction")
        .when(F.col("stored_merchant") != merchant, "stale_merchant")
    )
    return (
        lookup_join(skipped_df, lookup_df, [TRANSACTIONS.key], match_nulls=True)
        .select(TRANSACTIONS.key, issue.alias("issue"), event_time, "amount")
        .filter(present("issue"))
    )


def find_restatements(old_df: DataFrame, new_df: DataFrame, cutoff: date) -> DataFrame:
    """Return summary groups before `cutoff` whose count, fraud count or volume differs between two fact tables."""
    union_df = union_with_label({"old": old_df, "new": new_df}, "side").filter(
        F.col("transaction_timestamp") < start_of_day(cutoff)
    )

    def build_metric(side: str, name: str) -> Column:
        matches_side = F.col("side") == side
        return {
            "count": F.count_if(matches_side),
            "fraudulent": F.count_if(matches_side & F.col("is_fraud")),
            "volume": sum_rounded_amounts(F.when(matches_side, F.col("amount"))),
        }[name].alias(f"{side}_{name}")

    metric_names = ("count", "fraudulent", "volume")
    return (
        union_df.groupBy(
            F.to_date("transaction_timestamp").alias("transaction_date"),
            "merchant_category",
            "channel",
        )
        .agg(
            *[
                build_metric(side, name)
                for name in metric_names
                for side in ("old", "new")
            ]
        )
        .filter(
            any_of(
                F.col(f"old_{name}") != F.col(f"new_{name}") for name in metric_names
            )
        )
        .withColumns(
            {name: F.col(name).cast("double") for name in ("old_volume", "new_volume")}
        )
    )


def diff_snapshots(raw_df: DataFrame) -> DataFrame:
    """Build a change feed of the accounts `added`, `removed` or `changed` between consecutive full snapshots.

    Unlike the account history, it captures deletes and updates to any column. Each row is joined to its own snapshot
    and to the next, so a single aggregation pairs it with its successor.
    """
    attributes = [name for name in ACCOUNTS.fields if name != ACCOUNTS.key]
    batches_df = raw_df.select(F.col("ingested_at").alias("snapshot_at")).distinct()
    intervals_df = max_before(
        batches_df, [], ["snapshot_at"], F.col("snapshot_at"), "previous_at"
    ).filter(present("previous_at"))
    sides_df = intervals_df.selectExpr(
        "snapshot_at",
        "stack(2, previous_at, false, snapshot_at, true) AS (ingested_at, is_new)",
    )
    old = F.col("old")
    new = F.col("new")
    values = F.struct(*attributes)
    pairs_df = (
        lookup_join(account_snapshots(raw_df), sides_df, ["ingested_at"], "inner")
        .groupBy("snapshot_at", ACCOUNTS.key)
        .agg(
            F.max(F.when(~F.col("is_new"), values)).alias("old"),
            F.max(F.when(F.col("is_new"), values)).alias("new"),
        )
    )
    changed_columns = concat_flag_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in attributes}
    )
    return pairs_df.filter(~old.eqNullSafe(new)).select(
        "snapshot_at",
        ACCOUNTS.key,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )
