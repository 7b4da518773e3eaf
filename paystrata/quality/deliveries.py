"""Audits of the transaction feed: duplicates, late-arriving data and daily volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.functions.logic import null_as_false, null_as_zero, present
from paystrata.functions.text import concat_flag_names
from paystrata.functions.times import explode_date_range, seconds_between
from paystrata.operators.joins import lookup_join
from paystrata.operators.quantiles import exact_percentiles
from paystrata.operators.running import max_before
from paystrata.quality.keys import find_duplicate_keys

_PAYLOAD_COLUMNS = [name for name in TRANSACTIONS.fields if name != TRANSACTIONS.key]


def find_redeliveries(raw_df: DataFrame) -> DataFrame:
    """Return one row per transaction delivered more than once, listing the columns that differ between deliveries.

    `latest_is_tied` flags transactions with conflicting rows in their latest batch, which only the tiebreaker resolves.
    """
    duplicate_keys_df = find_duplicate_keys(raw_df, TRANSACTIONS.key).select(
        F.col("key_value").alias(TRANSACTIONS.key)
    )
    versions_df = (
        lookup_join(raw_df, duplicate_keys_df, [TRANSACTIONS.key], "left_semi")
        .groupBy(TRANSACTIONS.key, *_PAYLOAD_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    change_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in _PAYLOAD_COLUMNS
    }
    # Within the latest batch, the max and min payloads differ if and only if there are multiple versions.
    ingested_micros = F.unix_micros("last")
    payload = F.struct(*_PAYLOAD_COLUMNS).alias("payload")
    is_tied = (
        F.max(F.struct(ingested_micros, payload))["payload"]
        != F.min(F.struct(-ingested_micros, payload))["payload"]
    )
    return versions_df.groupBy(TRANSACTIONS.key).agg(
        F.sum("copies").alias("delivery_count"),
        F.count("*").alias("version_count"),
        concat_flag_names(change_flags).alias("changed_columns"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
        is_tied.alias("latest_is_tied"),
    )


def compute_delivery_lateness(raw_df: DataFrame) -> DataFrame:
    """Compute, per event date, the ingestion lag of first deliveries and how many a high watermark would skip.

    A record is behind the watermark if an earlier batch already contained an equal or later timestamp.
    """
    valid_df = raw_df.filter(present(TRANSACTIONS.key, "timestamp"))
    batches_df = valid_df.groupBy("ingested_at").agg(F.max("timestamp").alias("newest"))
    watermarks_df = max_before(
        batches_df, [], ["ingested_at"], F.col("newest"), "mark"
    ).drop("newest")
    first_deliveries_df = (
        valid_df.groupBy(TRANSACTIONS.key)
        .agg(F.min(F.struct("ingested_at", "timestamp")).alias("first"))
        .select("first.*")
        .withColumns(
            {
                "transaction_date": F.to_date("timestamp"),
                "lag": seconds_between("timestamp", "ingested_at"),
            }
        )
    )
    percentiles = {"p50_lag_seconds": 50, "p99_lag_seconds": 99}
    daily_stats_df = (
        lookup_join(first_deliveries_df, watermarks_df, ["ingested_at"])
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(F.col("timestamp") <= F.col("mark")).alias("behind_mark_count"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
    lag_percentiles_df = exact_percentiles(
        first_deliveries_df, ["transaction_date"], F.col("lag"), percentiles
    )
    return daily_stats_df.join(lag_percentiles_df, "transaction_date").select(
        "transaction_date",
        "transaction_count",
        "behind_mark_count",
        *percentiles,
        "max_lag_seconds"
    )


def count_label_changes(raw_df: DataFrame) -> DataFrame:
    """Count fraud labels added and withdrawn, grouped by whole days since the payment's first delivery.

    `payments_settled` counts each payment on the day its label last changed, or on day 0 if it never did. These counts
    show how long labels need to mature before model training. A payment is fraudulent in a batch if any of its rows
    in that batch is labeled as fraud. A redelivery with the same label does not count as a change.
    """
    transaction_window = Window.partitionBy(TRANSACTIONS.key).orderBy("ingested_at")
    is_fraud = F.col("fraudulent")
    was_fraud = F.col("before")
    age_days = F.timestamp_diff(
        "DAY", F.min("ingested_at").over(transaction_window), "ingested_at"
    )
    return (
        raw_df.filter(present(TRANSACTIONS.key))
        .groupBy(TRANSACTIONS.key, "ingested_at")
        .agg(F.bool_or(null_as_false(F.col("is_fraud"))).alias("fraudulent"))
        .withColumns(
            {
                "before": F.lag(is_fraud).over(transaction_window),
                "days_after_delivery": age_days,
            }
        )
        .filter(~is_fraud.eqNullSafe(was_fraud))
        .withColumn("is_final", F.isnull(F.lead(is_fraud).over(transaction_window)))
        .groupBy("days_after_delivery")
        .agg(
            F.count_if(is_fraud & ~was_fraud).alias("labels_added"),
            F.count_if(was_fraud & ~is_fraud).alias("labels_withdrawn"),
            F.count_if("is_final").alias("payments_settled"),
            F.count_if(F.col("is_final") & is_fraud).alias("settled_as_fraud"),
        )
    )


def compute_volume_alerts(payments: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Return daily counts, flagged `missing` if zero, or `low` or `high` if off by more than a factor of `tolerance`.

    The expected count is the median for the same weekday over the previous four weeks.
    """
    counts_df = (
        payments.filter(present("transaction_timestamp"))
        .groupBy(F.to_date("transaction_timestamp").alias("transaction_date"))
        .count()
    )
    date_spine_df = counts_df.agg(
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    ).select(explode_date_range("first", "last").alias("transaction_date"))
    count = F.col("transaction_count")
    expected = F.col("expected_count")
    prior_counts = F.col("earlier")
    weekday_window = (
        Window.partitionBy(F.weekday("transaction_date"))
        .orderBy("transaction_date")
        .rowsBetween(-4, -1)
    )
    alert = (
        F.when(count == 0, "missing")
        .when(count * tolerance < expected, "low")
        .when(count > expected * tolerance, "high")
    )
    return (
        date_spine_df.join(counts_df, "transaction_date", "left")
        .select("transaction_date", null_as_zero("count").alias("transaction_count"))
        .withColumn("earlier", F.sort_array(F.collect_list(count).over(weekday_window)))
        .withColumn(
            "expected_count",
            F.when(F.size(prior_counts) == 4, (prior_counts[1] + prior_counts[2]) / 2),
        )
        .select("transaction_date", count, expected, alert.alias("alert"))
    )
