"""Incremental sessionization of account activity.

Spark's session windows require a watermark or rewrite the full result, and process each account in a single task.
Here the sessions table is the state, so an arbitrarily late event can extend or merge adjacent sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false, present
from paystrata.functions.times import to_micros
from paystrata.operators.joins import lookup_join
from paystrata.operators.membership import might_match_keys
from paystrata.session import run_concurrently
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, SILVER, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches

_EVENT_FIELDS = {
    "transaction_id": "string",
    "account_id": "string",
    "timestamp": "timestamp",
}
_SESSION_FIELDS = {
    "account_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "event_count": "bigint",
}
_SESSION_KEY = ("account_id", "session_start")


def maintain_sessions(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
) -> Table:
    """Group each account's distinct events into sessions, split on inactivity longer than `gap`."""
    log_table = warehouse.table(
        SILVER, "session_events", Partitioning.by_day("timestamp")
    ).create_if_absent(_EVENT_FIELDS)
    sessions_table = warehouse.table(
        GOLD, "account_sessions", Partitioning.by_day("session_end")
    )
    sessions_table.create_if_absent(_SESSION_FIELDS)

    def process_batch(batch: Batch) -> None:
        events_df = batch.rows.select(*_EVENT_FIELDS).filter(present(*_EVENT_FIELDS))
        if not (days := log_table.partitioning.values_of(events_df)):
            return
        new_events_df = batch.pin(
            "fresh",
            events_df.distinct().join(
                log_table.read(days), list(_EVENT_FIELDS), "left_anti"
            ),
        )
        bounds_df = new_events_df.groupBy("account_id").agg(
            (F.min("timestamp") - gap).alias("earliest"),
            (F.max("timestamp") + gap).alias("latest"),
        )
        recent_df = sessions_table.read(
            [
                day
                for day in sessions_table.partitions()
                if min(days) - day <= gap + timedelta(days=1)
            ]
        )
        overlaps_bounds = F.expr("session_end >= earliest AND session_start <= latest")
        candidates_df = batch.store(
            "nearby",
            lookup_join(
                recent_df, bounds_df, ["account_id"], "left_semi", where=overlaps_bounds
            ),
        )
        merged_df = batch.store(
            "united",
            _merge_partial_sessions(
                candidates_df.unionByName(_build_partial_sessions(new_events_df, gap)),
                gap,
            ),
        )
        may_exist = might_match_keys(merged_df, candidates_df.select(*_SESSION_KEY))
        # Duplicate events in the log are harmless because it is only used for existence checks.
        run_concurrently(
            batch.spark,
            lambda: batch.revise(
                sessions_table,
                _SESSION_KEY,
                candidates_df,
                merged_df.filter(may_exist),
                merged_df.filter(~may_exist),
            ),
            lambda: log_table.append(new_events_df),
        )

    process_available_batches(stream, checkpoint, process_batch)
    return sessions_table


def _build_partial_sessions(events_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events by account and `gap`-sized time bucket, since those events always share a session."""
    by_bucket = events_df.groupBy(
        "account_id", F.floor(F.unix_micros("timestamp") / to_micros(gap)).alias("slot")
    )
    return (
        by_bucket.agg(F.min("timestamp"), F.max("timestamp"), F.count("*"))
        .drop("slot")
        .toDF(*_SESSION_FIELDS)
    )


def _merge_partial_sessions(
    partial_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge partial sessions that overlap or are within `gap`. An account has at most two per time bucket.

    Each session is derived from the running aggregates at its last row, so a task sorts once and avoids hash aggregation.
    """
    account_window = Window.partitionBy("account_id").orderBy("session_start")
    cumulative_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "first_start": F.min("session_start").over(cumulative_window),
        "next_start": F.lead("session_start").over(account_window),
        "reached": F.max("session_end").over(cumulative_window),
        "events": F.sum("event_count").over(cumulative_window),
    }
    session_ends_df = partial_sessions_df.withColumns(window_cols).filter(
        ~null_as_false(F.col("next_start") <= F.col("reached") + gap)
    )
    return session_ends_df.select(
        "account_id",
        F.coalesce(F.lag("next_start").over(account_window), "first_start"),
        "reached",
        F.col("events") - F.lag("events", default=0).over(account_window),
    ).toDF(*_SESSION_FIELDS)
