"""Velocity alerts for bursts of payments.

Spark's streaming windows would have to either keep every event in state or drop late rows. Instead, events are logged
by day, and each batch recounts only the windows that contain its events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.times import to_micros
from paystrata.operators.membership import (
    might_be_repeated,
    semi_join,
    rows_possibly_among,
)
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, SILVER, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches

_EVENT_COLUMNS = ("transaction_id", "account_id", "timestamp")
_ALERT_KEY = ["account_id", "window_start"]


def maintain_velocity_alerts(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    min_events: int = 5,
    window: timedelta = timedelta(minutes=10),
) -> Table:
    """Maintain one alert per account and sliding window with at least `min_events` payments. Windows overlap by half."""
    log_table = warehouse.table(
        SILVER, "velocity_events", Partitioning.by_day("timestamp")
    )
    alerts_table = warehouse.table(
        GOLD, "velocity_alerts", Partitioning.by_month("window_start")
    )

    def assign_windows(events_df: DataFrame) -> DataFrame:
        windowed_df = events_df.select(
            *_EVENT_COLUMNS,
            F.window(
                "timestamp", _format_interval(window), _format_interval(window / 2)
            ),
        )
        return windowed_df.selectExpr(
            *_EVENT_COLUMNS, "window.start AS window_start", "window.end AS window_end"
        )

    def process_batch(batch: Batch) -> None:
        accounts_df = batch.store(
            "accounts", batch.rows.select("account_id").distinct()
        )
        candidates_df = assign_windows(
            rows_possibly_among(
                batch.log_and_read_around(log_table, window), accounts_df
            )
        )
        # Counting with duplicates gives a cheap upper bound, so only windows that pass this filter need an exact count.
        may_meet_threshold = might_be_repeated(candidates_df, _ALERT_KEY, min_events)
        affected_windows_df = batch.store(
            "touched",
            assign_windows(batch.rows)
            .filter(may_meet_threshold)
            .select(*_ALERT_KEY)
            .distinct(),
        )
        counts_df = (
            semi_join(candidates_df.filter(may_meet_threshold), affected_windows_df)
            .distinct()
            .groupBy(*_ALERT_KEY, "window_end")
            .agg(F.count("*").alias("event_count"))
        )
        alerts_df = batch.store(
            "busy", counts_df.filter(F.col("event_count") >= min_events)
        )
        alerts_table.upsert(
            alerts_df, _ALERT_KEY, within=alerts_table.partitioning.values_of(alerts_df)
        )

    process_available_batches(
        stream.select(*_EVENT_COLUMNS).filter(present(*_EVENT_COLUMNS)),
        checkpoint,
        process_batch,
    )
    return alerts_table


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
