"""Test that streaming jobs produce the same tables regardless of arrival order or interruptions."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paystrata.entities import ACCOUNTS, MERCHANTS, TRANSACTIONS
from paystrata.plans.queries import LAST_PUBLICATION
from paystrata.plans.star import StarSchema
from paystrata.risk.baselines import compute_baseline_cents
from paystrata.scratch import materialize
from paystrata.sources.table import Table
from paystrata.streaming import queries, sql
from paystrata.streaming.accounts import maintain_account_history
from paystrata.streaming.batches import Batch, process_available_batches
from paystrata.streaming.learning import maintain_learning_scores, get_weights_table
from paystrata.streaming.monitors import maintain_file_quality, maintain_risk_alerts
from paystrata.streaming.replay import replay
from paystrata.streaming.retries import maintain_decline_retries
from paystrata.streaming.sessions import maintain_sessions
from paystrata.streaming.transactions import (
    RAW_CHANNEL_COLUMN,
    get_live_transactions_table,
    maintain_fraud_summary,
)
from paystrata.streaming.velocity import maintain_velocity_alerts
from tests.builders import NOON, at, delivered
from tests.comparison import assert_matches_sql, assert_rows_equal


class StreamingJobHarness:
    """Feeds rows to a streaming job, restarting the job for each delivery."""

    def __init__(self, warehouse, job, **options):
        self.warehouse = warehouse
        self.job = partial(job, **options)

    def deliver(self, df):
        df.write.mode("append").parquet(self.warehouse.folder("feed"))
        self.stream = self.warehouse.spark.readStream.schema(df.schema).parquet(
            self.warehouse.folder("feed")
        )
        return self.resume()

    def resume(self):
        return self.job(
            self.stream, self.warehouse, self.warehouse.folder("checkpoint")
        ).read()

    def deliver_with_outage(self, df):
        """Fail the job right after its first output write, then restart it so Spark retries the whole micro-batch."""
        original_write = Table._write_partitions

        def write_and_fail(table, *args):
            result = original_write(table, *args)
            if not table.name.endswith(("without_id", "_rows", "_events", "_attempts")):
                raise OSError("outage")
            return result

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(Table, "_write_partitions", write_and_fail)
            self.deliver(df)
        return self.resume()

    def deliver_scrambled(self, df):
        """Deliver two hash-split batches that ignore time and file order, injecting a failure into the second."""
        in_first_batch = F.xxhash64(*df.columns) > 0
        self.deliver(df.filter(in_first_batch))
        return self.deliver_with_outage(df.filter(~in_first_batch))


@pytest.fixture
def star(spark, awkward_data):
    return StarSchema.over(spark, awkward_data)


def test_transactions_and_summary(warehouse, star, awkward_data):
    harness = StreamingJobHarness(
        warehouse, maintain_fraud_summary, merchants=star.merchants()
    )
    assert_matches_sql(
        harness.deliver_scrambled(star.raw.rows(TRANSACTIONS)),
        sql.STREAM_FRAUD_SUMMARY,
        awkward_data,
    )
    transactions = (
        get_live_transactions_table(warehouse).read().drop(RAW_CHANNEL_COLUMN)
    )
    assert_matches_sql(transactions, sql.STREAM_SILVER_UPSERT, awkward_data)


def test_account_history(warehouse, star, awkward_data):
    history = StreamingJobHarness(
        warehouse, maintain_account_history
    ).deliver_scrambled(star.raw.rows(ACCOUNTS))
    assert_matches_sql(history, sql.STREAM_ACCOUNT_HISTORY, awkward_data)


def test_risk_alerts(warehouse, star, awkward_data):
    baselines = materialize(
        compute_baseline_cents(star.known_before(LAST_PUBLICATION).payments())
    )
    harness = StreamingJobHarness(
        warehouse, maintain_risk_alerts, merchants=star.merchants(), baselines=baselines
    )
    assert_matches_sql(
        harness.deliver_scrambled(star.raw.rows(TRANSACTIONS)),
        sql.STREAM_RISK_ALERTS,
        awkward_data,
    )


def test_file_quality(warehouse, star, awkward_data):
    harness = StreamingJobHarness(
        warehouse, maintain_file_quality, merchants=star.raw.rows(MERCHANTS)
    )
    assert_matches_sql(
        harness.deliver_scrambled(star.raw.rows(TRANSACTIONS)),
        sql.STREAM_FILE_QUALITY,
        awkward_data,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(maintain_sessions, sql.STREAM_ACCOUNT_SESSIONS, id="sessions"),
        pytest.param(
            maintain_velocity_alerts, sql.STREAM_VELOCITY_ALERTS, id="velocity"
        ),
        pytest.param(
            maintain_decline_retries, sql.STREAM_DECLINE_RETRIES, id="retries"
        ),
    ],
)
def test_event_patterns(warehouse, star, awkward_data, job, statement):
    actual = StreamingJobHarness(warehouse, job).deliver_scrambled(
        star.raw.rows(TRANSACTIONS)
    )
    assert_matches_sql(actual, statement, awkward_data)


def test_correction_removes_empty_summary_group(spark, warehouse):
    harness = StreamingJobHarness(
        warehouse, maintain_fraud_summary, merchants=delivered(spark, MERCHANTS)
    )
    harness.deliver(delivered(spark, TRANSACTIONS, {}))
    summary = harness.deliver(
        delivered(spark, TRANSACTIONS, {"timestamp": None, "ingested_at": at(days=2)})
    )
    assert_rows_equal(
        summary.select("transaction_date", "transaction_count"), [(None, 1)]
    )


def test_late_event_merges_sessions_across_midnight(spark, warehouse):
    harness = StreamingJobHarness(warehouse, maintain_sessions)
    times = [at(hours=11.5), at(hours=12.5), at(hours=13, seconds=1)]
    assert (
        harness.deliver(
            delivered(spark, TRANSACTIONS, *[{"timestamp": time} for time in times])
        ).count()
        == 3
    )
    sessions = harness.deliver(
        delivered(
            spark, TRANSACTIONS, {"timestamp": times[0]}, {"timestamp": at(hours=12)}
        )
    )
    assert_rows_equal(
        sessions, [("A", times[0], times[1], 3), ("A", times[2], times[2], 1)]
    )


def test_late_snapshot_splits_scd2_version(spark, warehouse):
    harness = StreamingJobHarness(warehouse, maintain_account_history)
    harness.deliver(
        delivered(
            spark,
            ACCOUNTS,
            *[{"account_id": "A", "ingested_at": at(days=day)} for day in (0, 80)],
        )
    )
    history = harness.deliver(
        delivered(
            spark,
            ACCOUNTS,
            {"account_id": "A", "ingested_at": at(days=40), "status": None},
        )
    )
    expected = [
        ("active", NOON, at(days=40)),
        (None, at(days=40), at(days=80)),
        ("active", at(days=80), None),
    ]
    assert_rows_equal(history.select("status", "valid_from", "valid_to"), expected)


def test_event_triggers_velocity_alert_regardless_of_lateness(spark, warehouse):
    harness = StreamingJobHarness(warehouse, maintain_velocity_alerts)
    midnight = at(hours=12)
    initial_events = [{"timestamp": midnight - timedelta(minutes=1)}] * 4
    assert harness.deliver(
        delivered(spark, TRANSACTIONS, *initial_events, {"timestamp": at(days=900)})
    ).isEmpty()
    alerts = harness.deliver(
        delivered(spark, TRANSACTIONS, initial_events[0], {"timestamp": midnight})
    )
    assert_rows_equal(
        alerts,
        [("A", midnight - timedelta(minutes=5), midnight + timedelta(minutes=5), 5)],
    )


def test_insert_only_batch_does_not_rewrite_existing_transactions(spark, warehouse):
    harness = StreamingJobHarness(
        warehouse, maintain_fraud_summary, merchants=delivered(spark, MERCHANTS)
    )
    harness.deliver(delivered(spark, TRANSACTIONS, {"amount": 0.1}))
    files_before = set(get_live_transactions_table(warehouse).read().inputFiles())
    summary = harness.deliver(
        delivered(
            spark,
            TRANSACTIONS,
            {"transaction_id": "new", "amount": 0.2, "is_fraud": True},
        )
    )
    assert files_before < set(
        get_live_transactions_table(warehouse).read().inputFiles()
    )
    assert_rows_equal(summary, [(NOON.date(), None, "mobile", 2, 0.3, 1, 0.2, 0.5)])


@pytest.mark.parametrize("load_days", [[1] * 300, [0] * 60 + [1] * 240])
def test_replay_splits_bulk_load_into_micro_batches(spark, warehouse, load_days):
    transactions = delivered(
        spark, TRANSACTIONS, *[{"ingested_at": at(days=day)} for day in load_days]
    )
    batch_sizes = []
    replay(
        transactions,
        lambda stream: process_available_batches(
            stream,
            warehouse.folder("checkpoint"),
            lambda batch: batch_sizes.append(batch.rows.count()),
        ),
    )
    assert sum(batch_sizes) == 300 and batch_sizes == pytest.approx([100] * 3, abs=25)


def test_rows_with_null_account_id_are_quarantined_exactly_once(spark, warehouse):
    StreamingJobHarness(warehouse, maintain_account_history).deliver_with_outage(
        delivered(spark, ACCOUNTS, {}, {"account_id": None})
    )
    assert_rows_equal(
        warehouse.read("silver", "live_accounts_without_id").select(
            "account_id", "status"
        ),
        [(None, "active")],
    )


def test_untrained_model_matches_risk_rule(spark, warehouse):
    harness = StreamingJobHarness(
        warehouse, maintain_learning_scores, merchants=delivered(spark, MERCHANTS)
    )
    scores = harness.deliver(delivered(spark, TRANSACTIONS, {}, {"amount": 900.0}))
    assert_rows_equal(
        scores.select("fraud_probability"), [(0.004 / 1.004,), (0.02 / 1.02,)]
    )


def test_model_trains_on_prior_batches_and_applies_label_corrections(spark, warehouse):
    def make_batch(id_prefix, web_is_fraud, ingestion_day):
        rows = [{"channel": "web", "is_fraud": web_is_fraud}] * 50 + [{}] * 50
        common_fields = {"account_id": None, "ingested_at": at(days=ingestion_day)}
        rows_with_ids = [
            row | common_fields | {"transaction_id": f"{id_prefix}{index}"}
            for index, row in enumerate(rows)
        ]
        return delivered(spark, TRANSACTIONS, *rows_with_ids)

    harness = StreamingJobHarness(
        warehouse, maintain_learning_scores, merchants=delivered(spark, MERCHANTS)
    )
    harness.deliver(make_batch("first", True, 1))
    scores = harness.deliver_with_outage(
        make_batch("first", False, 2).union(make_batch("second", None, 2))
    )
    scores_by_id = {row.transaction_id: row for row in scores.collect()}
    assert len(scores_by_id) == scores.count() == 200
    assert (scores_by_id["first0"].model_version, scores_by_id["first0"].is_fraud) == (
        0,
        False,
    )
    assert (
        scores_by_id["first0"].fraud_probability
        == scores_by_id["first99"].fraud_probability
        < 0.01
    )
    assert (
        scores_by_id["second0"].fraud_probability > 0.8
        and scores_by_id["second99"].fraud_probability < 0.2
    )
    weights = dict(
        get_weights_table(warehouse)
        .read()
        .filter("term = 'web_channel'")
        .drop("term")
        .collect()
    )
    assert weights.keys() == {1, 2} and weights[1] > 3 and weights[2] < 0


def test_pinned_rows_are_reused_only_for_same_batch_id(spark, warehouse):
    attempts = [
        Batch(spark, spark.range(row_count), batch_id, warehouse.root)
        for row_count, batch_id in enumerate([1, 1, 11], 1)
    ]
    assert [batch.pin("rows", batch.rows).count() for batch in attempts] == [1, 1, 3]
