"""Queries that backfill the streaming jobs by replaying a directory of raw tables into a scratch warehouse."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystrata.entities import ACCOUNTS, MERCHANTS, TRANSACTIONS
from paystrata.plans.queries import LAST_PUBLICATION
from paystrata.plans.star import StarSchema
from paystrata.risk.baselines import compute_baseline_cents
from paystrata.sources.raw import RawTables
from paystrata.sources.table import Table
from paystrata.sources.warehouse import GOLD, Warehouse
from paystrata.streaming.accounts import maintain_account_history
from paystrata.streaming.learning import maintain_learning_scores
from paystrata.streaming.monitors import maintain_file_quality, maintain_risk_alerts
from paystrata.streaming.replay import DEFAULT_PAUSE_FRACTIONS, replay
from paystrata.streaming.retries import maintain_decline_retries
from paystrata.streaming.sessions import maintain_sessions
from paystrata.streaming.transactions import (
    RAW_CHANNEL_COLUMN,
    maintain_fraud_summary,
    maintain_transactions,
)
from paystrata.streaming.velocity import maintain_velocity_alerts

# The first labels affect the model most, so refit early to limit how many payments are scored by the prior.
_LEARNING_PAUSE_FRACTIONS = (0.02, 0.1, 0.3, 0.6)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver transactions, upserted incrementally from the raw stream."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return _replay_and_read(
        raw.rows(TRANSACTIONS), warehouse, maintain_transactions
    ).drop(RAW_CHANNEL_COLUMN)


def stream_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account versions built from a stream of snapshot rows, including changes to and from null."""
    return _replay_and_read(
        RawTables(spark, data_dir).rows(ACCOUNTS),
        Warehouse.scratch(spark),
        maintain_account_history,
    )


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality counts for each transaction file, aggregated from the stream."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return _replay_and_read(
        raw.rows(TRANSACTIONS),
        warehouse,
        partial(maintain_file_quality, merchants=raw.rows(MERCHANTS)),
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which an account made at least five payments."""
    return _replay_and_read(
        RawTables(spark, data_dir).rows(TRANSACTIONS),
        Warehouse.scratch(spark),
        maintain_velocity_alerts,
    )


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's payment sessions, split on inactivity gaps of more than thirty minutes."""
    return _replay_and_read(
        RawTables(spark, data_dir).rows(TRANSACTIONS),
        Warehouse.scratch(spark),
        maintain_sessions,
    )


def stream_decline_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declined payments that were approved on a retry within ten minutes."""
    return _replay_and_read(
        RawTables(spark, data_dir).rows(TRANSACTIONS),
        Warehouse.scratch(spark),
        maintain_decline_retries,
    )


def _replay_and_read(
    raw_df: DataFrame,
    warehouse: Warehouse,
    job: Callable[[DataFrame, Warehouse, str], Table],
    pause_fractions: Sequence[float] = DEFAULT_PAUSE_FRACTIONS,
) -> DataFrame:
    checkpoint = warehouse.folder("checkpoints")
    return replay(
        raw_df, lambda stream: job(stream, warehouse, checkpoint), pause_fractions
    ).read()
