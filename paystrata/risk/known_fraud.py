"""Point-in-time fraud counts for each payment's account and merchant, using only rows ingested by the payment time.

Each payment version increments the account and merchant counts when ingested and decrements them when superseded.
Running totals of these deltas need one sort per entity type, with hot keys split across many tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.functions.logic import null_as_false, null_as_zero, present
from paystrata.operators.dedupe import latest
from paystrata.operators.membership import might_be_repeated
from paystrata.operators.running import sums_before
from paystrata.operators.skew import apply_skew_aware
from paystrata.scratch import materialize

_PARTIES = ("account", "merchant")
_COUNT_METRICS = ("transactions", "frauds")


def compute_known_fraud_counts(raw_transactions: DataFrame) -> DataFrame:
    """Count the payments and frauds known for the account and merchant as of each timestamped payment.

    Corrections apply from their ingestion time, duplicate deliveries count once, and the payment itself is excluded.
    """
    versions = materialize(_build_payment_versions(raw_transactions))
    initial_counts = {}
    for party in _PARTIES:
        includes_self = null_as_false(
            F.col(f"known_then.{party}_id") == F.col(f"version.{party}_id")
        )
        initial_counts[f"{party}_known_transactions"] = -includes_self.cast("long")
        initial_counts[f"{party}_known_frauds"] = -(
            includes_self & F.col("known_then.is_fraud")
        ).cast("long")
    # Subtract the payment's own contribution up front so that the final counts exclude it.
    payments = versions.filter(
        "superseded_at IS NULL AND final_time IS NOT NULL"
    ).select(
        TRANSACTIONS.key,
        *[f"version.{party}_id" for party in _PARTIES],
        F.col("final_time").alias("time"),
        *[count.alias(name) for name, count in initial_counts.items()],
    )
    payments = materialize(_add_known_counts(payments, versions, "account"))
    return _add_known_counts(payments, versions, "merchant").drop("time")


def _build_payment_versions(raw_transactions: DataFrame) -> DataFrame:
    """Build the version history, with one row per payment and ingestion time.

    `superseded_at` is the next version's ingestion time. `known_then` is the version as of the payment's final timestamp.
    """
    keyed = raw_transactions.filter(present(TRANSACTIONS.key))
    maybe_duplicate = might_be_repeated(keyed, [TRANSACTIONS.key])
    deduplicated = latest(
        keyed.filter(maybe_duplicate), [TRANSACTIONS.key, "ingested_at"]
    )
    history_window = Window.partitionBy(TRANSACTIONS.key).orderBy("ingested_at")
    full_history_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version = F.struct(
        "account_id", "merchant_id", null_as_false(F.col("is_fraud")).alias("is_fraud")
    )
    version_columns = [TRANSACTIONS.key, "ingested_at", version.alias("version")]
    version_if_known = F.expr("if(ingested_at <= final_time, version, null)")
    multi_version = deduplicated.select(
        *version_columns,
        F.lead("ingested_at").over(history_window).alias("superseded_at"),
        F.last("timestamp").over(full_history_window).alias("final_time"),
    ).withColumn("known_then", F.last(version_if_known, True).over(history_window))
    single_version = keyed.filter(~maybe_duplicate).select(
        *version_columns, F.col("timestamp").alias("final_time")
    )
    return multi_version.unionByName(
        single_version.withColumn("known_then", version_if_known),
        allowMissingColumns=True,
    )


def _add_known_counts(
    payments: DataFrame, versions: DataFrame, party: str
) -> DataFrame:
    """Add the party's cumulative deltas, up to and including each payment's `time`, to that payment's counts."""
    key = f"{party}_id"
    deltas = (
        versions.selectExpr(
            "version.*", "stack(2, ingested_at, 1, superseded_at, -1) AS (time, sign)"
        )
        .filter(present(key, "time"))
        .groupBy(key, "time")
        .agg(
            F.sum("sign").alias("transactions"),
            F.sum(F.col("sign") * F.col("is_fraud").cast("int")).alias("frauds"),
        )
    )
    # Deltas have a null transaction id, so they sort before payments with the same timestamp.
    order = ["time", TRANSACTIONS.key]
    values = {f"known_{name}": F.col(name) for name in _COUNT_METRICS}
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = apply_skew_aware(
        payments.unionByName(deltas, allowMissingColumns=True),
        [key],
        lambda df: df.withColumns(
            {
                name: null_as_zero(F.sum(value).over(preceding_window))
                for name, value in values.items()
            }
        ),
        partial(sums_before, keys=[key], order=order, values=values),
        counted=versions.select(f"version.{key}"),
    )
    counts = {
        f"{party}_{name}": F.col(f"{party}_{name}") + F.col(name) for name in values
    }
    return (
        totals.filter(present(TRANSACTIONS.key))
        .withColumns(counts)
        .select(*payments.columns)
    )
