"""Risk scoring, pattern detection and sampling queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import MERCHANTS, TRANSACTIONS
from paystrata.functions.logic import present
from paystrata.operators.sampling import sample_uniform, sample_weighted
from paystrata.plans.star import StarSchema, with_merchant_attributes
from paystrata.risk.baselines import compute_median_amounts, with_historical_baseline
from paystrata.risk.eligibility import (
    relative_activity_expr,
    compute_activity_weights,
    get_eligible_accounts,
)
from paystrata.risk.evaluation import (
    build_review_queue,
    compute_signal_lift,
    compute_threshold_curve,
)
from paystrata.risk.known_fraud import compute_known_fraud_counts
from paystrata.risk.patterns import (
    find_card_testing,
    find_common_points_of_purchase,
    find_double_charges,
    find_pass_through,
    find_reactivations,
)
from paystrata.risk.scoring import (
    DEFAULT_RULE,
    SIGNALS,
    score_payments,
    with_category_prior,
)
from paystrata.risk.velocity import compute_velocity_features
from paystrata.sources.raw import RawTables

DEFAULT_SEED = 42


def eligible_account_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts eligible to transact, with activity weights that sum to 1."""
    return compute_activity_weights(StarSchema.over(spark, data_dir).accounts())


def sample_accounts_weighted(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample eligible accounts with replacement, weighted by activity. The sample size equals the population size."""
    population = get_eligible_accounts(StarSchema.over(spark, data_dir).accounts())
    return sample_weighted(
        population, "account_id", relative_activity_expr(), draws=None, seed=seed
    )


def sample_merchants_uniform(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample merchants uniformly with replacement, drawing once per raw transaction row."""
    raw = RawTables(spark, data_dir)
    population = (
        raw.rows(MERCHANTS)
        .select(MERCHANTS.key)
        .filter(present(MERCHANTS.key))
        .distinct()
    )
    return sample_uniform(
        population, MERCHANTS.key, draws=raw.rows(TRANSACTIONS).count(), seed=seed
    )


def merchant_category_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's risk score and the prior risk of its category."""
    return with_category_prior(
        StarSchema.over(spark, data_dir)
        .merchants()
        .select("merchant_id", "category", "risk_score")
    )


def account_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exact median amount."""
    return compute_median_amounts(
        StarSchema.over(spark, data_dir).payments("account_id", "amount")
    )


def scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact table with the default rule's signals and score."""
    star = StarSchema.over(spark, data_dir)
    return score_payments(star.payments(), star.merchants())


def fraud_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's four risk signals and score."""
    return scored_payments(spark, data_dir).select(
        "transaction_id", "account_id", *SIGNALS, "score"
    )


def fraud_risk_score_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's signals and score, using a baseline from earlier months only."""
    star = StarSchema.over(spark, data_dir)
    scored = DEFAULT_RULE.apply(
        with_merchant_attributes(
            with_historical_baseline(star.payments()), star.merchants()
        )
    )
    return scored.select(
        "transaction_id",
        (F.col("baseline_cents") / 100).alias("baseline"),
        *SIGNALS,
        "score"
    )


def risk_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule's score with the observed fraud rate for each combination of signals."""
    return compute_signal_lift(scored_payments(spark, data_dir))


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's alert volume, precision and recall at every possible threshold."""
    return compute_threshold_curve(scored_payments(spark, data_dir))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk approved transactions per day."""
    return build_review_queue(scored_payments(spark, data_dir))


def account_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account activity features for the hour and the 24 hours before each transaction."""
    return compute_velocity_features(
        StarSchema.over(spark, data_dir).sifted().payments()
    )


def known_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time payment and fraud counts for each payment's account and merchant."""
    return compute_known_fraud_counts(
        StarSchema.over(spark, data_dir).raw.rows(TRANSACTIONS)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases charged again under a different id within two minutes."""
    return find_double_charges(StarSchema.over(spark, data_dir).payments())


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments that follow at least three small declines in quick succession."""
    return find_card_testing(StarSchema.over(spark, data_dir).payments())


def deposit_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deposits of at least 500 where 80% or more leaves the account within a day."""
    return find_pass_through(StarSchema.over(spark, data_dir).payments())


def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that make three or more payments within a day after at least two weeks of inactivity."""
    return find_reactivations(
        StarSchema.over(spark, data_dir).payments(
            "account_id", "amount", "transaction_timestamp"
        )
    )


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that at least three accounts used in the two weeks before their first fraud."""
    return find_common_points_of_purchase(StarSchema.over(spark, data_dir).payments())
