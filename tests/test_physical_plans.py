"""Tests for the physical plan properties required for scalability."""

import re

import pytest
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.operators.joins import lookup_join
from paystrata.operators.ranking import top_per_group
from paystrata.plans.queries import LAST_PUBLICATION
from paystrata.plans.star import StarSchema
from paystrata.quality.rules import RAW_TABLE_RULES, build_rule_report
from paystrata.risk.queries import account_velocity_features, fraud_risk_score
from tests.builders import at, payments, settings
from tests.comparison import get_physical_plan


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("match_nulls", [False, True])
def test_aqe_splits_skewed_partition_when_joining_to_own_aggregate(spark, match_nulls):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, small_partition_conf):
        joined_df = lookup_join(
            df, df.groupBy("key").count(), ["key"], match_nulls=match_nulls
        )
        result_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_physical_plan(result_df)


def test_deduplication_and_top_n_apply_partial_limit_before_shuffle(spark, small_data):
    star = StarSchema.over(spark, small_data)
    top_df = top_per_group(
        star.raw.rows(TRANSACTIONS), ["merchant_id"], [F.desc("amount")], 20, "rank"
    )
    for result_df in (star.payments(), top_df):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(result_df))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(
        StarSchema.over(spark, small_data)
        .known_before(LAST_PUBLICATION)
        .payments("account_id")
    )
    assert (
        "ReadSchema: struct<transaction_id:string,account_id:string,ingested_at:timestamp>"
        in plan
    )
    assert "LessThan(ingested_at" in plan


def test_scoring_scans_transactions_once(spark, small_data):
    scores_df = fraud_risk_score(spark, small_data)
    scores_df.collect()
    final_plan = get_physical_plan(scores_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 2


def test_all_rules_share_one_scan(spark, small_data):
    report_df = build_rule_report(
        StarSchema.over(spark, small_data).raw.rows(TRANSACTIONS),
        RAW_TABLE_RULES["raw_transactions"],
    )
    assert get_physical_plan(report_df).count("ReadSchema") == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_velocity_features_stay_within_shuffle_limit(spark, small_data):
    plan = get_physical_plan(account_velocity_features(spark, small_data))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 9
