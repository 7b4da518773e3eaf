"""Account eligibility to transact and expected activity weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative activity as integer weights: a frozen account has one tenth the weight of any other.
FROZEN_ACTIVITY, NORMAL_ACTIVITY = 1, 10


def get_eligible_accounts(accounts: DataFrame) -> DataFrame:
    """Return the ID and status of accounts whose status is not exactly `closed`, including null statuses."""
    return accounts.filter(~F.col("status").eqNullSafe("closed")).select(
        "account_id", "status"
    )


def relative_activity_expr() -> Column:
    """Return an expression for the relative activity weight of an eligible account."""
    return F.when(F.col("status") == "frozen", FROZEN_ACTIVITY).otherwise(
        NORMAL_ACTIVITY
    )


def compute_activity_weights(accounts: DataFrame) -> DataFrame:
    """Return eligible accounts with an activity `weight`, normalised to sum to 1."""
    eligible = get_eligible_accounts(accounts)
    return eligible.withColumn(
        "weight",
        relative_activity_expr()
        / eligible.agg(F.sum(relative_activity_expr())).scalar(),
    )
