"""Logistic regression fraud model. It is linear, so its probabilities are calibrated and exactly explainable."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.models.features import PASSTHROUGH_COLUMNS

# Precision of the normal prior on each weight (L2 regularization). Its effect shrinks as the training set grows.
_PRIOR_PRECISION = 3.0


@dataclass(frozen=True)
class FraudModel:
    """A model trained on the output of `build_fraud_features`."""

    fitted: PipelineModel

    @classmethod
    def train(cls, features: DataFrame) -> Self:
        """Fit the model to the labelled rows. They are read several times, so materialize them first."""
        feature_names = [
            name for name in features.columns if name not in PASSTHROUGH_COLUMNS
        ]
        labelled = features.filter(present("is_fraud")).select(
            F.col("is_fraud").cast("double").alias("label"), *feature_names
        )
        # Laplace smoothing: one all-zero example per class keeps the fit finite if a class never occurs.
        smoothing_rows = features.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", *["0D"] * len(feature_names)
        )
        examples = labelled.union(smoothing_rows)
        regression = LogisticRegression(
            regParam=_PRIOR_PRECISION / examples.count(),
            standardization=False,
            tol=1e-5,
        )
        return cls(
            Pipeline(
                stages=[
                    VectorAssembler(inputCols=feature_names, outputCol="features"),
                    regression,
                ]
            ).fit(examples)
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model in Spark ML's format. The path must not already exist."""
        self.fitted.save(path)

    @property
    def weights(self) -> dict[str, float]:
        """The change in the log odds of fraud per unit of each feature."""
        assembler, regression = self.fitted.stages
        return dict(
            zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add `fraud_probability` using a column expression, without assembling feature vectors."""
        weighted_sum = sum(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        log_odds = weighted_sum + self.fitted.stages[-1].intercept
        return features.withColumn("fraud_probability", 1 / (1 + F.exp(-log_odds)))

    def explain(self, features: DataFrame, min_probability: float = 0.1) -> DataFrame:
        """Return feature contributions, ranked highest first, for each payment scoring at least `min_probability`.

        A payment gets one row per feature and one for the `intercept`, and its contributions sum to its log odds.
        `odds_factor` is the odds ratio against an otherwise identical payment with that feature set to 0.
        """
        terms = [(name, F.col(name), weight) for name, weight in self.weights.items()]
        contributions = [
            F.struct(
                (value * weight).alias("effect"),
                F.lit(name).alias("feature"),
                value.alias("value"),
            )
            for name, value, weight in [
                *terms,
                ("intercept", F.lit(1.0), self.fitted.stages[-1].intercept),
            ]
        ]
        sorted_contributions = F.sort_array(F.array(*contributions), asc=False)
        return (
            self.score(features)
            .filter(F.col("fraud_probability") >= min_probability)
            .select(
                "transaction_id",
                "fraud_probability",
                F.posexplode(sorted_contributions).alias("place", "reason"),
            )
            .selectExpr(
                "transaction_id",
                "fraud_probability",
                "place + 1 AS reason_rank",
                "reason.feature",
                "reason.value AS feature_value",
                "reason.effect AS log_odds_contribution",
                "exp(reason.effect) AS odds_factor",
            )
        )
