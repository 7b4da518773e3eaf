"""Match declined payments to subsequent approvals across micro-batches.

A stream-stream join that never drops late rows would keep every approval in state indefinitely and could not split a
hot key. Instead, attempts are logged by event day, and each batch joins only its own attempts to those close in time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.times import to_micros
from paystrata.operators.joins import lookup_join
from paystrata.operators.membership import might_match_keys, semi_join
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, SILVER, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches

_RETRY_JOIN_KEYS = ("account_id", "merchant_id", "amount")
_ATTEMPT_COLUMNS = ("transaction_id", *_RETRY_JOIN_KEYS, "timestamp", "status")


def find_retries(
    earlier_df: DataFrame, later_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return distinct decline-approval pairs with different ids but the same account, merchant and amount.

    Declines come from `earlier_df`. Approvals come from `later_df` and must follow the decline by at most `within`.
    The join key includes a time bucket, so a payment that recurs for months is only joined to attempts close in time.
    """
    time_bucket = F.floor(F.unix_micros("timestamp") / to_micros(within))

    def build_join_side(
        attempts_df: DataFrame, status: str, bucket_offsets: list[int]
    ) -> DataFrame:
        return attempts_df.filter(F.col("status") == status).select(
            *_RETRY_JOIN_KEYS,
            F.explode(
                F.array(*[time_bucket + offset for offset in bucket_offsets])
            ).alias("slot"),
            F.col("transaction_id").alias(f"{status}_id"),
            F.col("timestamp").alias(f"{status}_at"),
        )

    declined_at = F.col("declined_at")
    approved_at = F.col("approved_at")
    return (
        lookup_join(
            build_join_side(later_df, "approved", [0]),
            build_join_side(earlier_df, "declined", [0, 1]),
            [*_RETRY_JOIN_KEYS, "slot"],
            "inner",
        )
        .filter((approved_at > declined_at) & (approved_at <= declined_at + within))
        .filter("declined_id != approved_id")
        .select(
            "declined_id", "approved_id", *_RETRY_JOIN_KEYS, declined_at, approved_at
        )
        .distinct()
    )


def maintain_decline_retries(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    within: timedelta = timedelta(minutes=10),
) -> Table:
    """Maintain a deduplicated table of `find_retries` pairs. Corrections do not retract existing pairs."""
    attempts_df = stream.select(*_ATTEMPT_COLUMNS).filter(
        present(*_ATTEMPT_COLUMNS) & F.col("status").isin("declined", "approved")
    )
    log_table = warehouse.table(
        SILVER, "payment_attempts", Partitioning.by_day("timestamp")
    )
    retries_table = warehouse.table(
        GOLD, "decline_retries", Partitioning.by_month("declined_at")
    )

    def process_batch(batch: Batch) -> None:
        logged_df = batch.log_and_read_around(log_table, within)
        # Only join keys with at least one decline can form a pair, so filter out the rest before shuffling.
        may_have_decline = might_match_keys(
            logged_df, logged_df.filter("status = 'declined'").select(*_RETRY_JOIN_KEYS)
        )
        new_df = batch.store("new", batch.rows.filter(may_have_decline).distinct())
        candidates_df = semi_join(
            logged_df.filter(may_have_decline),
            new_df.select(*_RETRY_JOIN_KEYS).distinct(),
        )
        candidates_df = batch.store("related", candidates_df.distinct())
        matches_df = find_retries(new_df, candidates_df, within).union(
            find_retries(candidates_df, new_df, within)
        )
        pairs_df = batch.store("pairs", matches_df.distinct())
        retries_table.upsert(
            pairs_df,
            pairs_df.columns,
            within=retries_table.partitioning.values_of(pairs_df),
        )

    process_available_batches(attempts_df, checkpoint, process_batch)
    return retries_table
