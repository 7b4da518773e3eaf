"""Queries that train and apply models on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.functions.times import start_of_day
from paystrata.models.anomaly import compute_anomaly_scores
from paystrata.models.backtest import backtest
from paystrata.models.classifier import FraudModel
from paystrata.models.features import account_holders, build_fraud_features
from paystrata.models.forecast import forecast_volume
from paystrata.models.merchant_category import predict_categories
from paystrata.models.segments import behaviour_segments
from paystrata.models.signal_weights import signal_weights
from paystrata.plans.star import StarSchema
from paystrata.risk.queries import scored_payments
from paystrata.scratch import materialize
from paystrata.sources.warehouse import GOLD, Warehouse

TRAINING_END = date(2024, 4, 1)
FORECAST_START = date(2024, 4, 16)


def fraud_classifier(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train and save a model on payments before `training_end`, then load it and publish probabilities for the rest."""
    warehouse = Warehouse.scratch(spark)
    model, test_features = _train(StarSchema.over(spark, data_dir), training_end)
    model_path = warehouse.folder("models", "fraud")
    model.save(model_path)
    scores = (
        FraudModel.load(model_path)
        .score(test_features)
        .select("transaction_id", "is_fraud", "fraud_probability")
    )
    return warehouse.publish(GOLD, "fraud_probabilities", scores)


def fraud_score_explanations(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    min_probability: float = 0.1,
) -> DataFrame:
    """Return feature contributions, ranked highest first, for payments with a high predicted fraud probability."""
    model, test_features = _train(StarSchema.over(spark, data_dir), training_end)
    return model.explain(test_features, min_probability)


def fit_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the risk rule's base odds and four multipliers on the labelled payments."""
    return signal_weights(scored_payments(spark, data_dir))


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ROC AUC for a model trained only on data ingested before that month."""
    return backtest(StarSchema.over(spark, data_dir), Warehouse.scratch(spark))


def account_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's behavioural features and assign it to one of five segments."""
    columns = ("account_id", "amount", "channel", "transaction_timestamp")
    return behaviour_segments(StarSchema.over(spark, data_dir).payments(*columns))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual daily counts per merchant category."""
    return forecast_volume(
        StarSchema.over(spark, data_dir).fact("merchant_id", "transaction_timestamp"),
        start,
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, max_influence: float = 100
) -> DataFrame:
    """Return each merchant's declared category and the category predicted from its payments."""
    star = StarSchema.over(spark, data_dir)
    return predict_categories(star.payments(), star.merchants(), max_influence)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's unsupervised anomaly score relative to its account and merchant."""
    return compute_anomaly_scores(StarSchema.over(spark, data_dir).sifted().fact())


def _train(star: StarSchema, training_end: date) -> tuple[FraudModel, DataFrame]:
    """Return a model trained on payments before `training_end`, and the features of payments on or after that date."""
    is_training = F.col("transaction_timestamp") < start_of_day(training_end)
    timestamped = star.sifted().payments().filter(present("transaction_timestamp"))
    # Ids and timestamps are the largest columns. Training does not need ids, and no feature needs sub-hour precision.
    truncated = timestamped.withColumn(
        "transaction_timestamp", F.date_trunc("hour", "transaction_timestamp")
    )
    payments = materialize(
        truncated.withColumn(
            "transaction_id", F.when(~is_training, F.col("transaction_id"))
        )
    )
    holders = account_holders(star.accounts(), star.customers())
    with_split = payments.withColumn("training", is_training)
    passthrough_cols = ("transaction_id", "is_fraud", "training")
    features = materialize(
        build_fraud_features(
            with_split,
            payments.filter(is_training),
            star.merchants(),
            holders,
            passthrough_cols,
        )
    )
    train_features, test_features = (
        features.filter(condition).drop("training")
        for condition in ("training", "NOT training")
    )
    return FraudModel.train(train_features), test_features
