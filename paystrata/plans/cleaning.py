"""Row-level cleaning rules for the silver layer. Rules flag unexpected values and never drop rows."""

from pyspark.sql import DataFrame

from paystrata.entities import (
    ACCOUNT_STATUSES,
    TRANSACTION_STATUSES,
    TRANSACTION_TYPES,
    Entity,
)
from paystrata.functions.text import (
    extract_digits,
    flag_unexpected,
    normalize_text,
    to_title_case,
)
from paystrata.operators.dedupe import latest


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standardise names, email and phone."""
    return customers.withColumns(
        {
            "first_name": to_title_case("first_name"),
            "last_name": to_title_case("last_name"),
            "email": normalize_text("email"),
            "phone": extract_digits("phone"),
        }
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Standardise the account type and add `status_flag`."""
    return accounts.withColumns(
        {
            "account_type": normalize_text("account_type"),
            "status_flag": flag_unexpected("status", ACCOUNT_STATUSES),
        }
    )


def clean_merchants(merchants: DataFrame) -> DataFrame:
    """Standardise the category."""
    return merchants.withColumn("category", normalize_text("category"))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Standardise the channel and add `type_flag` and `status_flag`."""
    return transactions.withColumns(
        {
            "channel": normalize_text("channel"),
            "type_flag": flag_unexpected("type", TRANSACTION_TYPES),
            "status_flag": flag_unexpected("status", TRANSACTION_STATUSES),
        }
    )


_CLEANERS = {
    "customers": clean_customers,
    "accounts": clean_accounts,
    "merchants": clean_merchants,
    "transactions": clean_transactions,
}


def deduplicate_and_clean(
    entity: Entity, raw_df: DataFrame, sift: bool = False
) -> DataFrame:
    """Return the latest row per key, cleaned. Deduplication runs first, so cleaning cannot affect which row is kept."""
    return _CLEANERS[entity.name](latest(raw_df, [entity.key], sift=sift))
