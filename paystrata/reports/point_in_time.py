"""Reports based on point-in-time account and merchant attributes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.times import explode_date_range
from paystrata.operators.dedupe import latest
from paystrata.operators.joins import lookup_join, as_of_join
from paystrata.plans.account_history import account_snapshots
from paystrata.plans.cleaning import clean_merchants

_TIMESTAMP_COLUMN = "transaction_timestamp"


def with_point_in_time_attributes(
    payments: DataFrame, raw_accounts: DataFrame, raw_merchants: DataFrame
) -> DataFrame:
    """Add account and merchant attributes from the latest snapshot ingested at or before each payment, or nulls."""
    accounts = account_snapshots(raw_accounts).selectExpr(
        "account_id",
        "customer_id",
        "account_type",
        "status AS account_status",
        "ingested_at AS account_known_at",
    )
    merchants = clean_merchants(
        latest(raw_merchants, ["merchant_id", "ingested_at"])
    ).selectExpr(
        "merchant_id",
        "category AS merchant_category",
        "risk_score AS merchant_risk_score",
        "ingested_at AS merchant_known_at",
    )
    with_account = as_of_join(
        payments, accounts, "account_id", _TIMESTAMP_COLUMN, "account_known_at"
    )
    return as_of_join(
        with_account, merchants, "merchant_id", _TIMESTAMP_COLUMN, "merchant_known_at"
    )


def find_inactive_account_payments(
    payments: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Return approved payments with the first matching `reason`: `before_open`, `after_close` or `while_frozen`.

    Open and close dates are historical facts, so they come from the account's latest snapshot. Frozen status is
    temporary, so it comes from the snapshot as of the payment time.
    """
    snapshots = account_snapshots(raw_accounts)
    account_dates = latest(
        snapshots, ["account_id"], columns=["account_id", "open_date", "close_date"]
    )
    statuses = snapshots.select(
        "account_id", "ingested_at", F.col("status").alias("status_then")
    )
    approved = payments.filter(
        (F.col("status") == "approved") & present("account_id", _TIMESTAMP_COLUMN)
    )
    reason = (
        F.when(F.to_date(_TIMESTAMP_COLUMN) < F.col("open_date"), "before_open")
        .when(F.to_date(_TIMESTAMP_COLUMN) > F.col("close_date"), "after_close")
        .when(F.col("status_then") == "frozen", "while_frozen")
    )
    return (
        as_of_join(
            lookup_join(approved, account_dates, ["account_id"]),
            statuses,
            "account_id",
            _TIMESTAMP_COLUMN,
            "ingested_at",
        )
        .select(
            "transaction_id",
            "account_id",
            _TIMESTAMP_COLUMN,
            "amount",
            reason.alias("reason"),
        )
        .filter(present("reason"))
    )


def count_accounts_by_day(history: DataFrame, start: date, end: date) -> DataFrame:
    """Count distinct accounts per type and status for each day in [`start`, `end`), based on effective dates.

    To avoid exploding versions into daily rows, take a running sum of +1 at each version's start and -1 at its end,
    after trimming any overlap with earlier versions of the same account in that group. Both windows contain at most
    one row per day.
    """
    group_keys = ["account_type", "status"]
    valid_from = F.greatest("effective_start_date", F.lit(start))
    valid_to = F.least("effective_end_date", F.lit(end))
    intervals = (
        history.filter(present("account_id") & (valid_from < valid_to))
        .groupBy(*group_keys, "account_id", valid_from.alias("opens"))
        .agg(F.max(valid_to).alias("closes"))
    )
    preceding_window = (
        Window.partitionBy(*group_keys, "account_id")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        intervals.withColumn(
            "opens", F.greatest("opens", F.max("closes").over(preceding_window))
        )
        .filter("opens < closes")
        .selectExpr(*group_keys, "stack(2, opens, 1, closes, -1) AS (day, change)")
        .groupBy(*group_keys, "day")
        .agg(F.sum("change").alias("change"))
    )
    group_window = Window.partitionBy(*group_keys).orderBy("day")
    return (
        deltas.withColumns(
            {
                "account_count": F.sum("change").over(group_window),
                "next_change": F.lead("day").over(group_window),
            }
        )
        .filter("account_count > 0")
        .select(
            explode_date_range("day", F.date_sub("next_change", 1)).alias("date_day"),
            *group_keys,
            "account_count"
        )
    )
