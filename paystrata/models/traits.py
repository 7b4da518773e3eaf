"""Categorical payment features with a low, fixed cardinality, so profiles built from them have a fixed size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.entities import CHANNELS, TRANSACTION_STATUSES, TRANSACTION_TYPES
from paystrata.functions.logic import null_as_zero
from paystrata.models.features import log_amount
from paystrata.risk.scoring import CATEGORY_PRIORS

CATEGORIES = tuple(CATEGORY_PRIORS)

_AMOUNT_BANDS, _AMOUNT_BAND_WIDTH = 20, 0.5


class CategoricalFeature(NamedTuple):
    """A feature encoded as an integer in [0, `size`), where 0 means missing or unknown."""

    value: Column
    size: int


def channel() -> CategoricalFeature:
    """Encode the payment's channel."""
    return _encode_category("channel", CHANNELS)


def kind() -> CategoricalFeature:
    """Encode the payment's transaction type."""
    return _encode_category("transaction_type", TRANSACTION_TYPES)


def outcome() -> CategoricalFeature:
    """Encode the payment's status."""
    return _encode_category("status", TRANSACTION_STATUSES)


def category() -> CategoricalFeature:
    """Encode the payment's merchant category."""
    return _encode_category("merchant_category", CATEGORIES)


def hour(hours_per_value: int = 1) -> CategoricalFeature:
    """Bucket the time of day into intervals of `hours_per_value` hours, which must divide 24."""
    return _encode_index(
        F.floor(F.hour("transaction_timestamp") / hours_per_value),
        24 // hours_per_value,
    )


def amount_band() -> CategoricalFeature:
    """Bucket the absolute amount on a logarithmic scale."""
    band = F.floor(log_amount(F.col("amount")) / _AMOUNT_BAND_WIDTH)
    return _encode_index(
        F.when(band >= _AMOUNT_BANDS, _AMOUNT_BANDS - 1).otherwise(band), _AMOUNT_BANDS
    )


def _encode_category(column: str, categories: Sequence[str]) -> CategoricalFeature:
    return _encode_index(
        F.array_position(F.lit(list(categories)), F.col(column)) - 1, len(categories)
    )


def _encode_index(index: Column, num_categories: int) -> CategoricalFeature:
    return CategoricalFeature(null_as_zero(index + 1).cast("int"), num_categories + 1)
