"""Point-in-time walk-forward backtest of the fraud model. No row is used before it was ingested."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.times import start_of_month, start_of_day
from paystrata.models.classifier import FraudModel
from paystrata.models.features import build_fraud_features
from paystrata.models.metrics import roc_auc
from paystrata.operators.stacking import union_all
from paystrata.plans.star import StarSchema
from paystrata.scratch import materialize
from paystrata.session import run_concurrently
from paystrata.sources.warehouse import GOLD, Warehouse

_SCORE_SCHEMA = (
    "test_month date, train_rows bigint, train_frauds bigint, "
    "transaction_id string, is_fraud boolean, fraud_probability double"
)


def backtest(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """For each month, train on the data ingested before it and evaluate the model on that month.

    All test scores are written to the gold table `fraud_backtest_scores`. A month is skipped unless its training set
    and its test set each contain both classes.
    """
    star = star.sifted()
    labelled = star.payments().filter(present("is_fraud", "transaction_timestamp"))
    test_payments = materialize(labelled)
    by_month = test_payments.groupBy(
        start_of_month("transaction_timestamp").alias("month")
    )
    months = (
        by_month.agg((F.min("is_fraud") != F.max("is_fraud")).alias("has_both"))
        .filter("has_both")
        .collect()
    )
    spark = warehouse.spark
    folds = run_concurrently(
        spark,
        *[partial(_score_month, star, test_payments, row.month) for row in months]
    )
    fold_scores = [
        spark.createDataFrame([], _SCORE_SCHEMA).limit(0),
        *[fold for fold in folds if fold is not None],
    ]
    scores = warehouse.publish(GOLD, "fraud_backtest_scores", union_all(fold_scores))
    return (
        scores.groupBy("test_month", "train_rows", "train_frauds")
        .agg(
            F.count("*").alias("test_rows"), F.count_if("is_fraud").alias("test_frauds")
        )
        .join(roc_auc(scores, "fraud_probability", ["test_month"]), "test_month")
    )


def _score_month(star: StarSchema, tested: DataFrame, month: date) -> DataFrame | None:
    snapshot = star.known_before(month)
    before_month = F.col("transaction_timestamp") < start_of_day(month)
    # Blank out the ids: they are the largest column and are not needed for training.
    history = materialize(
        snapshot.payments().filter(before_month).withColumn("transaction_id", F.lit(""))
    )
    train_rows, train_frauds = history.agg(
        F.count("is_fraud"), F.count_if("is_fraud")
    ).first()
    if not 0 < train_frauds < train_rows:
        return None
    train_and_test = history.unionByName(
        tested.filter(start_of_month("transaction_timestamp") == month)
    )
    features = materialize(
        build_fraud_features(train_and_test, history, snapshot.merchants())
    )
    model = FraudModel.train(features.filter(before_month))
    return model.score(features.filter(~before_month)).select(
        F.lit(month).alias("test_month"),
        F.lit(train_rows).alias("train_rows"),
        F.lit(train_frauds).alias("train_frauds"),
        "transaction_id",
        "is_fraud",
        "fraud_probability",
    )
