"""Named data quality rules.

A rule is a SQL condition or a Column. A row fails only when the rule evaluates to false. Nulls pass, since missing
values are checked separately by `null_counts`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTION_STATUSES, TRANSACTION_TYPES
from paystrata.functions.logic import any_of
from paystrata.functions.text import concat_flag_names

Rules = Mapping[str, str | Column]

# Default rules for each raw table.
RAW_TABLE_RULES: dict[str, Rules] = {
    "raw_transactions": {
        "amount_positive": "amount > 0",
        "known_status": f"status IN {TRANSACTION_STATUSES}",
        "known_type": f"type IN {TRANSACTION_TYPES}",
        "not_future": "timestamp <= ingested_at",
    },
    "raw_accounts": {"dates_in_order": "close_date >= open_date"},
    "raw_merchants": {"risk_in_range": "risk_score BETWEEN 0 AND 1"},
    "raw_customers": {"email_has_at": "contains(email, '@')"},
}


def build_rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with its failure count and pass rate, computed in a single scan.

    The pass rate is rounded half to even at four decimal places, and is 0 for an empty table.
    """
    results = [
        F.struct(F.lit(name), F.count("*"), F.count_if(is_violation))
        for name, is_violation in _build_violation_conditions(rules).items()
    ]
    results_array = F.array(*results).cast(
        "array<struct<check_name: string, total: bigint, failed: bigint>>"
    )
    # Use decimal division so that rounding ties are exact; a double may fall slightly to either side.
    exact_rate = F.try_divide(
        (F.col("total") - F.col("failed")).cast("decimal(19,0)"), "total"
    )
    return (
        df.agg(F.count("*"), results_array.alias("results"))
        .select(F.inline("results"))
        .withColumn(
            "pass_rate", F.coalesce(F.bround(exact_rate, 4).cast("double"), F.lit(0.0))
        )
        .withColumn("generated_at", F.current_timestamp())
    )


def find_failing_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the failed rule names listed alphabetically in `failed_checks`."""
    violations = dict(sorted(_build_violation_conditions(rules).items()))
    return df.filter(any_of(violations.values())).withColumn(
        "failed_checks", concat_flag_names(violations)
    )


def _build_violation_conditions(rules: Rules) -> dict[str, Column]:
    return {
        name: ~(F.expr(rule) if isinstance(rule, str) else rule)
        for name, rule in rules.items()
    }
