"""Check that jobs avoid unnecessary sorts, shuffles and materialization. All IDs and amounts are synthetic."""

import re
import statistics
from datetime import UTC
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paystrata.entities import ACCOUNTS, CUSTOMERS, MERCHANTS, TRANSACTIONS
from paystrata.graph.communities import rank_communities
from paystrata.models.anomaly import compute_anomaly_scores
from paystrata.models.features import build_fraud_features
from paystrata.models.queries import fraud_classifier, fraud_score_explanations
from paystrata.operators.dedupe import latest
from paystrata.operators.membership import might_be_repeated, rows_possibly_among
from paystrata.operators.quantiles import exact_median
from paystrata.operators.ranking import top_per_group
from paystrata.plans.star import StarSchema, with_merchant_attributes
from paystrata.reports.fraud import compute_dashboard_totals
from paystrata.risk.queries import account_velocity_features, known_fraud_history
from paystrata.risk.sql import ACCOUNT_VELOCITY_FEATURES, KNOWN_FRAUD_HISTORY
from paystrata.sources.table import Table
from paystrata.streaming.batches import Batch
from paystrata.streaming.learning import maintain_learning_scores
from paystrata.streaming.retries import maintain_decline_retries
from paystrata.streaming.sessions import maintain_sessions
from paystrata.streaming.transactions import (
    maintain_fraud_summary,
    maintain_transactions,
)
from paystrata.streaming.velocity import maintain_velocity_alerts
from tests.builders import at, delivered, make_df, payments
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.test_streaming import StreamingJobHarness

# One payment per day, each ingested the next day, plus a correction to the first payment.
DELIVERIES = [
    {"timestamp": at(days=day), "ingested_at": at(days=day + 1)} for day in range(100)
]
DELIVERIES.append({"transaction_id": "0", "is_fraud": True, "ingested_at": at(days=3)})


@pytest.fixture
def tables(spark, tmp_path):
    """Write the raw tables, using DELIVERIES as the transactions, and return their directory."""
    for entity in (ACCOUNTS, CUSTOMERS, MERCHANTS, TRANSACTIONS):
        df = delivered(spark, entity, *(DELIVERIES if entity is TRANSACTIONS else [{}]))
        df.write.parquet(f"{tmp_path}/raw_{entity.name}.parquet")
    return str(tmp_path)


@pytest.fixture
def sorted_deliveries(monkeypatch):
    """Record the number of transaction rows that each deduplication sorts and shuffles."""
    row_counts = []

    def count_and_rank(df, keys, *args):
        if TRANSACTIONS.key in keys:
            row_counts.append(df.count())
        return top_per_group(df, keys, *args)

    monkeypatch.setattr("paystrata.operators.dedupe.top_per_group", count_and_rank)
    return row_counts


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of each table or Parquet write, keyed by table name or path."""
    plans = {}

    def with_plan_capture(write):
        def record_and_write(writer, target, *args, **kwargs):
            plans[target] = get_physical_plan(writer._df)
            return write(writer, target, *args, **kwargs)

        return record_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


def get_operator_input_columns(operator, plan):
    """Return the input column names for each occurrence of `operator` in a physical plan."""
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(rf"\) {operator}\nInput .*", plan)
    ]


@pytest.mark.parametrize("payments_per_part", [2, 4096])
def test_community_detection_iterations_do_not_broadcast(
    spark, written_plans, monkeypatch, payments_per_part
):
    monkeypatch.setattr(
        "paystrata.graph.communities._PAYMENTS_PER_PART", payments_per_part
    )
    edges = [
        (f"{group}{i}", f"{group}{j}")
        for group in "ab"
        for i in range(3)
        for j in range(2)
    ]
    rows = [
        {"account_id": account, "merchant_id": merchant}
        for account, merchant in [*edges, ("a0", "b0")]
    ]
    members = rank_communities(payments(spark, *rows)).selectExpr(
        "left(node_id, 1)", "community_id"
    )
    assert_rows_equal(members, [("a", "account:a0"), ("b", "account:b0")] * 5)
    iteration_plans = [
        plan for path, plan in written_plans.items() if "iterations" in path
    ]
    assert iteration_plans and not any(
        "BroadcastExchange" in plan for plan in iteration_plans
    )


def test_prefilter_does_not_change_deduplication_result(spark):
    null_key_rows = [
        {"transaction_id": None, "amount": amount} for amount in (1.0, 2.0, 2.0, None)
    ]
    df = delivered(spark, TRANSACTIONS, *DELIVERIES, *null_key_rows)
    assert_rows_equal(
        latest(df, [TRANSACTIONS.key], sift=True),
        collect_rows(latest(df, [TRANSACTIONS.key])),
    )


def test_multi_page_duplicate_filter_has_no_false_negatives(spark):
    df = spark.range(80_000).union(spark.range(40_000))
    candidates = df.filter(might_be_repeated(df, ["id"]))
    assert (
        candidates.filter("id < 40000").count() == 80_000
        and candidates.filter("id >= 40000").count() < 400
    )


def test_streaming_scoring_sorts_only_duplicate_payments(
    spark, warehouse, sorted_deliveries
):
    harness = StreamingJobHarness(
        warehouse, maintain_learning_scores, merchants=delivered(spark, MERCHANTS)
    )
    scores = harness.deliver_with_outage(delivered(spark, TRANSACTIONS, *DELIVERIES))
    assert_rows_equal(
        scores.select("transaction_id", "is_fraud"),
        [(str(day), day == 0) for day in range(100)],
    )
    assert sorted_deliveries[0] < 10


@pytest.mark.usefixtures("as_on_a_cluster")
def test_features_shuffle_payments_once_per_entity_key(spark):
    df = payments(spark, *DELIVERIES)
    plan = get_physical_plan(
        build_fraud_features(df, df, delivered(spark, MERCHANTS, {}))
    )
    assert (
        sum(
            TRANSACTIONS.key in columns
            for columns in get_operator_input_columns("Exchange", plan)
        )
        == 2
    )


def test_prefiltered_medians_are_exact_for_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr("paystrata.operators.skew.MOST_ROWS_PER_KEY", 10)
    groups = {
        "hot": [float(i**2) for i in range(40)],
        "odd": [9.0, -1.0, 2.0],
        None: [1.0, 4.0],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key string, value double", [*data, ("no values", None)])
    medians = exact_median(df, ["key"], F.col("value"), "median", sift=True)
    assert_rows_equal(
        medians,
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_dashboard_does_not_expand_account_ids_across_grouping_sets(spark):
    df = payments(
        spark,
        {},
        {"channel": None},
        {"timestamp": None},
        {"account_id": None, "channel": "web"},
    )
    totals = compute_dashboard_totals(
        with_merchant_attributes(df, delivered(spark, MERCHANTS))
    )
    expand_inputs = get_operator_input_columns("Expand", get_physical_plan(totals))
    assert expand_inputs and not any(
        "account_id" in columns for columns in expand_inputs
    )
    expected = [(6, "mobile", 1), (6, None, 1), (6, "web", 0), (7, None, 1)]
    assert_rows_equal(
        totals.filter("rolled_up >= 6").select("rolled_up", "channel", "account_count"),
        expected,
    )


def test_streaming_upsert_sorts_only_duplicate_payments(
    spark, warehouse, sorted_deliveries
):
    result = StreamingJobHarness(warehouse, maintain_transactions).deliver(
        delivered(spark, TRANSACTIONS, *DELIVERIES)
    )
    assert_rows_equal(
        result.select("transaction_id", "is_fraud"),
        [(str(day), day == 0) for day in range(100)],
    )
    assert max(sorted_deliveries) < 10


def test_streaming_summary_sorts_only_duplicate_payments(
    spark, warehouse, sorted_deliveries
):
    harness = StreamingJobHarness(
        warehouse,
        maintain_fraud_summary,
        merchants=delivered(spark, MERCHANTS, {"merchant_id": "M"}),
    )
    summary = harness.deliver(delivered(spark, TRANSACTIONS, *DELIVERIES)).groupBy(
        "merchant_category"
    )
    assert_rows_equal(
        summary.sum("transaction_count", "fraudulent_transactions"),
        [("retail", 100, 1)],
    )
    assert max(sorted_deliveries) < 10


def test_sessions_are_merged_without_partial_aggregation(
    spark, warehouse, written_plans
):
    events = delivered(
        spark,
        TRANSACTIONS,
        *[{"timestamp": at(minutes=minute)} for minute in (0, 30, 50, 81)],
    )
    sessions = StreamingJobHarness(warehouse, maintain_sessions).deliver(events)
    assert_rows_equal(
        sessions,
        [("A", at(), at(minutes=50), 3), ("A", at(minutes=81), at(minutes=81), 1)],
    )
    assert not any("partial_sum(event_count" in plan for plan in written_plans.values())


@pytest.fixture
def working_tables(monkeypatch):
    """Record the row count of each intermediate table stored by a micro-batch."""
    row_counts, original_store = [], Batch.store

    def store_and_count(batch, name, df):
        stored_df = original_store(batch, name, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Batch, "store", store_and_count)
    return row_counts


def test_retry_detection_considers_only_payments_matching_a_decline(
    spark, warehouse, working_tables
):
    attempts = [{"amount": float(amount)} for amount in range(100)]
    attempts.append({"status": "declined", "timestamp": at(minutes=-1)})
    pairs = StreamingJobHarness(warehouse, maintain_decline_retries).deliver(
        delivered(spark, TRANSACTIONS, *attempts)
    )
    assert_rows_equal(pairs.select("declined_id", "approved_id"), [("100", "10")])
    assert max(working_tables) < 10


def test_classifier_sorts_only_duplicate_payments(spark, tables, sorted_deliveries):
    assert_rows_equal(
        fraud_classifier(spark, tables).select("transaction_id"),
        [(str(day),) for day in range(82, 100)],
    )
    assert max(sorted_deliveries) < 10


def test_explanations_sort_only_duplicate_payments_and_preserve_ids(
    spark, tables, sorted_deliveries
):
    reasons = fraud_score_explanations(spark, tables, min_probability=0).filter(
        "reason_rank = 1"
    )
    assert_rows_equal(
        reasons.select("transaction_id"), [(str(day),) for day in range(82, 100)]
    )
    assert max(sorted_deliveries) < 10


def test_velocity_features_use_one_shuffle_without_hot_keys(spark, tables):
    assert (
        len(
            get_operator_input_columns(
                "Exchange", get_physical_plan(account_velocity_features(spark, tables))
            )
        )
        == 1
    )


def test_velocity_features_match_sql_with_hot_keys(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("paystrata.operators.skew.MOST_ROWS_PER_KEY", 10)
    assert_matches_sql(
        account_velocity_features(spark, awkward_data),
        ACCOUNT_VELOCITY_FEATURES,
        awkward_data,
    )


def test_velocity_alerts_compute_exact_counts_only_for_candidate_windows(
    spark, warehouse, working_tables
):
    duplicates = [{"transaction_id": "again", "timestamp": at(hours=1)}] * 5
    sparse_events = [{"timestamp": at(hours=hour)} for hour in range(2, 40)]
    alerts = StreamingJobHarness(warehouse, maintain_velocity_alerts).deliver(
        delivered(spark, TRANSACTIONS, *[{}] * 5, *duplicates, *sparse_events)
    )
    assert_rows_equal(
        alerts.select("window_start", "event_count"), [(at(minutes=-5), 5), (at(), 5)]
    )
    assert max(working_tables) < 10


def test_known_fraud_history_sorts_only_duplicate_payments_by_id(
    spark, tables, sorted_deliveries
):
    history = known_fraud_history(spark, tables).select(
        "account_known_transactions", "merchant_known_frauds"
    )
    assert_rows_equal(history, [(day, int(day >= 3)) for day in range(100)])
    assert max(sorted_deliveries) < 10


def test_known_fraud_history_matches_sql_with_hot_keys(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr("paystrata.operators.skew.MOST_ROWS_PER_KEY", 10)
    assert_matches_sql(
        known_fraud_history(spark, awkward_data), KNOWN_FRAUD_HISTORY, awkward_data
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_anomaly_scoring_does_not_shuffle_profiles_with_payments(spark):
    scores = compute_anomaly_scores(
        with_merchant_attributes(payments(spark, {}, {}), delivered(spark, MERCHANTS))
    )
    shuffle_inputs = [
        columns
        for columns in get_operator_input_columns("Exchange", get_physical_plan(scores))
        if TRANSACTIONS.key in columns
    ]
    assert shuffle_inputs and not any(
        columns & {"account", "merchant"} for columns in shuffle_inputs
    )


@pytest.fixture
def gathered_rows(monkeypatch):
    """Record how many rows each partitioned write shuffles, with the small-write threshold set to 20 rows."""
    row_counts = []
    original_partitioned = Table._partitioned

    def count_and_partition(table, df, *args, **kwargs):
        row_counts.append(df.count())
        return original_partitioned(table, df, *args, **kwargs)

    monkeypatch.setattr("paystrata.sources.table._FEW_ROWS", 20)
    monkeypatch.setattr(Table, "_partitioned", count_and_partition)
    return row_counts


def test_streaming_upsert_skips_shuffle_for_rows_clustered_by_day(
    spark, warehouse, gathered_rows
):
    result = StreamingJobHarness(warehouse, maintain_transactions).deliver_with_outage(
        delivered(spark, TRANSACTIONS, *DELIVERIES)
    )
    assert_rows_equal(
        result.select("transaction_id", "is_fraud"),
        [(str(day), day == 0) for day in range(100)],
    )
    assert gathered_rows[0] == 0


@pytest.mark.usefixtures("as_on_a_cluster")
def test_explanations_exclude_timestamp_and_channel_from_entity_shuffles(
    spark, tables, written_plans
):
    reasons = fraud_score_explanations(spark, tables, min_probability=0).filter(
        "reason_rank = 1"
    )
    assert_rows_equal(
        reasons.select("transaction_id"), [(str(day),) for day in range(82, 100)]
    )
    shuffle_inputs = [
        columns
        for plan in written_plans.values()
        for columns in get_operator_input_columns("Exchange", plan)
        if "flags" in columns
    ]
    assert len(shuffle_inputs) == 2 and not any(
        columns & {"transaction_timestamp", "channel"} for columns in shuffle_inputs
    )


@pytest.mark.parametrize(("first_day", "filters"), [(10, 0), (90, 1)])
def test_id_filter_is_built_only_for_small_increments(
    spark, tables, monkeypatch, first_day, filters
):
    filter_spy = Mock(wraps=rows_possibly_among)
    monkeypatch.setattr("paystrata.plans.star.rows_possibly_among", filter_spy)
    recent_df = (
        StarSchema.over(spark, tables)
        .sifted()
        .recent_fact(at(days=first_day - 1).replace(tzinfo=UTC))
    )
    assert_rows_equal(
        recent_df.select("transaction_id"),
        [(str(day),) for day in range(first_day, 100)],
    )
    assert filter_spy.call_count == filters
