"""K-means segmentation of accounts by payment behaviour."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present, fraction_where
from paystrata.risk.scoring import DEFAULT_RULE
from paystrata.scratch import materialize

_MAX_RESTARTS = 10
_MAX_ITERATIONS = 200


def account_behaviour(payments: DataFrame) -> DataFrame:
    """Aggregate each account's positive, timestamped payments into a mean log amount and night and channel shares."""
    return (
        payments.filter(
            present("account_id", "transaction_timestamp") & (F.col("amount") > 0)
        )
        .filter(F.col("amount") < math.inf)
        .groupBy("account_id")
        .agg(
            F.avg(F.log("amount")).alias("mean_log_amount"),
            fraction_where(DEFAULT_RULE.signals()["night"]).alias("night_share"),
            *[
                fraction_where(F.col("channel") == name).alias(f"{name}_share")
                for name in ("web", "mobile", "atm")
            ],
        )
    )


def behaviour_segments(
    payments: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each account's behavioural features and its k-means `segment`, clustering on standardized features."""
    behaviour = materialize(account_behaviour(payments))
    z_scores = _standardize(behaviour.drop("account_id"))
    if not z_scores:
        return behaviour.withColumn("segment", F.lit(0))
    points = behaviour.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = _fit_kmeans(
        materialize(points.groupBy("features").count()), num_segments, seed
    )
    return model.transform(points).drop("features")


def _standardize(features: DataFrame) -> list[Column]:
    """Return a z-score expression for each non-constant feature."""
    moments = features.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in features.columns]
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features.columns, moments)
        if stddev and not math.isclose(mean + stddev, mean, rel_tol=1e-12)
    ]


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct weighted points, restarting in the rare case of non-convergence or an empty cluster."""
    expected_clusters = min(num_segments, points.count())
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        initSteps=num_segments,
        tol=1e-3,
    )
    for attempt in range(_MAX_RESTARTS):
        model = kmeans.setParams(seed=seed + attempt, maxIter=_MAX_ITERATIONS).fit(
            points
        )
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            non_empty_clusters == expected_clusters
            and model.summary.numIter < _MAX_ITERATIONS
        ):
            return model
    raise RuntimeError(
        f"K-means did not converge on {expected_clusters} segments in {_MAX_RESTARTS} starts"
    )
