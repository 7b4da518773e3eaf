"""Detect payment sequences that match known fraud or error patterns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false, present
from paystrata.functions.money import sum_rounded_amounts, to_cents
from paystrata.functions.times import ONE_MICROSECOND, seconds_between
from paystrata.operators.joins import lookup_join
from paystrata.operators.running import max_before, sum_before
from paystrata.operators.timeline import RangeSum, with_range_sums

_TIMESTAMP_COLUMN = "transaction_timestamp"
_ORDER_COLUMNS = [_TIMESTAMP_COLUMN, "transaction_id"]


def find_double_charges(
    payments: DataFrame, within: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find approved purchases that closely follow one with a different id but the same account, merchant and amount."""
    charge_keys = ["account_id", "merchant_id", "amount"]
    purchases = payments.filter(
        F.expr("transaction_type = 'purchase' AND status = 'approved' AND amount > 0")
        & present(*charge_keys, *_ORDER_COLUMNS)
    ).select(*charge_keys, *_ORDER_COLUMNS)
    # Nearly every charge is unique, so sort only the rows with duplicate keys.
    duplicate_keys = purchases.groupBy(*charge_keys).count().filter("count > 1")
    candidates = lookup_join(purchases, duplicate_keys, charge_keys, "left_semi")
    previous = F.col("previous")
    return (
        max_before(
            candidates,
            charge_keys,
            _ORDER_COLUMNS,
            F.struct(*_ORDER_COLUMNS),
            "previous",
        )
        .filter(F.col(_TIMESTAMP_COLUMN) <= previous[_TIMESTAMP_COLUMN] + within)
        .select(
            "transaction_id",
            previous["transaction_id"].alias("previous_transaction_id"),
            *charge_keys,
            seconds_between(previous[_TIMESTAMP_COLUMN], _TIMESTAMP_COLUMN).alias(
                "gap_seconds"
            ),
        )
    )


def find_card_testing(
    payments: DataFrame,
    min_probes: int = 3,
    probe_threshold: float = 5.0,
    within: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find approved payments that directly follow consecutive small declines (probes), soon after the first probe."""
    is_probe = F.col("is_probe")
    events = payments.filter(present("account_id", *_ORDER_COLUMNS)).select(
        "account_id",
        *_ORDER_COLUMNS,
        "amount",
        "status",
        null_as_false(
            (F.col("status") == "declined") & (F.col("amount") < probe_threshold)
        ).alias("is_probe"),
    )
    candidate_accounts = (
        events.filter(is_probe)
        .groupBy("account_id")
        .count()
        .filter(F.col("count") >= min_probes)
    )
    candidates = lookup_join(events, candidate_accounts, ["account_id"], "left_semi")
    # Gaps and islands: a run of probes and the payment that ends it share the same count of preceding non-probes.
    runs = (
        sum_before(
            candidates, ["account_id"], _ORDER_COLUMNS, (~is_probe).cast("long"), "run"
        )
        .groupBy("account_id", "run")
        .agg(
            F.count_if(is_probe).alias("probe_count"),
            F.min(F.when(is_probe, F.col(_TIMESTAMP_COLUMN))).alias("first_probe_at"),
            F.max(
                F.when(~is_probe, F.struct(*_ORDER_COLUMNS, "amount", "status"))
            ).alias("next"),
        )
    )
    next_payment = F.col("next")
    return runs.filter(
        (F.col("probe_count") >= min_probes)
        & (next_payment["status"] == "approved")
        & (next_payment[_TIMESTAMP_COLUMN] <= F.col("first_probe_at") + within)
    ).select(
        "next.transaction_id",
        "account_id",
        next_payment[_TIMESTAMP_COLUMN].alias("approved_at"),
        "next.amount",
        "probe_count",
        "first_probe_at",
    )


def find_pass_through(
    payments: DataFrame,
    min_deposit: int = 500,
    min_percent: int = 80,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find large approved deposits that are mostly withdrawn or transferred soon after, a money mule pattern.

    Outflows are summed per account over a time window rather than matched to deposits, so one may count toward several.
    """
    transaction_type = F.col("transaction_type")
    cents = F.col("cents")
    is_deposit = (transaction_type == "deposit") & (cents >= min_deposit * 100)
    is_outflow = transaction_type.isin("withdrawal", "transfer")
    cash_flows = (
        payments.filter(
            F.expr("status = 'approved' AND amount > 0")
            & present("account_id", _TIMESTAMP_COLUMN)
        )
        .withColumn("cents", to_cents(F.col("amount")))
        .filter(is_deposit | is_outflow)
    )
    timestamp_totals = cash_flows.groupBy("account_id", _TIMESTAMP_COLUMN).agg(
        F.count_if(is_outflow).alias("outflows"),
        F.sum(F.when(is_outflow, cents.try_cast("decimal(38,0)"))).alias("cents_out"),
    )
    range_sums = {
        "outflow_count": RangeSum("outflows", ONE_MICROSECOND, within),
        "outflow_cents": RangeSum("cents_out", ONE_MICROSECOND, within),
    }
    subsequent_outflows = with_range_sums(
        timestamp_totals, "account_id", _TIMESTAMP_COLUMN, range_sums
    ).filter("outflow_count > 0")
    outflow_cents = F.col("outflow_cents").cast("double")
    return (
        lookup_join(
            cash_flows.filter(is_deposit),
            subsequent_outflows,
            ["account_id", _TIMESTAMP_COLUMN],
            "inner",
        )
        .filter(outflow_cents * 100 >= cents * min_percent)
        .select(
            "transaction_id",
            "account_id",
            F.col(_TIMESTAMP_COLUMN).alias("deposited_at"),
            (cents / 100).alias("deposit_amount"),
            "outflow_count",
            (outflow_cents / 100).alias("outflow_amount"),
        )
    )


def find_reactivations(
    payments: DataFrame,
    min_dormancy: timedelta = timedelta(days=14),
    min_payments: int = 3,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find when dormant accounts reactivate with a burst of payments, a possible sign of account takeover."""
    timestamp_totals = (
        payments.filter(present("account_id", _TIMESTAMP_COLUMN))
        .groupBy("account_id", _TIMESTAMP_COLUMN)
        .agg(
            F.count("*").alias("payments"),
            sum_rounded_amounts(F.col("amount")).alias("spent"),
        )
    )
    range_sums = {
        "burst_count": RangeSum("payments", timedelta(0), within),
        "burst_amount": RangeSum("spent", timedelta(0), within),
    }
    return (
        with_range_sums(
            timestamp_totals,
            "account_id",
            _TIMESTAMP_COLUMN,
            range_sums,
            previous="silent_since",
        )
        .filter(
            (F.col(_TIMESTAMP_COLUMN) >= F.col("silent_since") + min_dormancy)
            & (F.col("burst_count") >= min_payments)
        )
        .select(
            "account_id",
            "silent_since",
            F.col(_TIMESTAMP_COLUMN).alias("reactivated_at"),
            "burst_count",
            F.col("burst_amount").cast("double"),
        )
    )


def find_common_points_of_purchase(
    payments: DataFrame, min_victims: int = 3, within: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find potentially breached merchants that many accounts used shortly before their first fraud."""
    events = payments.filter(present("account_id", _TIMESTAMP_COLUMN))
    first_frauds = (
        events.filter("is_fraud")
        .groupBy("account_id")
        .agg(F.min(_TIMESTAMP_COLUMN).alias("first_fraud"))
    )
    first_fraud = F.col("first_fraud")
    in_lookback_window = (F.col(_TIMESTAMP_COLUMN) < first_fraud) & (
        F.col(_TIMESTAMP_COLUMN) >= first_fraud - within
    )
    return (
        lookup_join(events.filter(present("merchant_id")), first_frauds, ["account_id"])
        .groupBy("merchant_id", "account_id")
        .agg(F.bool_or(in_lookback_window).alias("is_victim"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("visitor_count"),
            F.count_if("is_victim").alias("victim_count"),
        )
        .filter(F.col("victim_count") >= min_victims)
        .withColumn("victim_share", F.col("victim_count") / F.col("visitor_count"))
    )
