"""Deterministic arithmetic on monetary amounts, independent of row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this amount, a double loses cent precision.
_MAX_EXACT_AMOUNT = 2**53 / 100


def round_to_cents(amount: Column) -> Column:
    """Round an amount to a two-place decimal, with ties away from zero. Non-finite amounts become null.

    A finite amount that overflows the decimal type fails the job, because dropping it would corrupt totals.
    """
    overflow = F.raise_error(
        F.concat(F.lit("Amount too large to hold in cents: "), amount.cast("string"))
    )
    return F.coalesce(
        amount.try_cast("decimal(38,2)"), F.when(F.abs(amount) < math.inf, overflow)
    )


def to_cents(amount: Column) -> Column:
    """Round an amount and convert it to whole cents. Doubles represent these integers and their halves exactly."""
    return F.rint(F.round(amount, 2) * 100)


def total(amount: Column) -> Column:
    """Sum a group's non-null amounts, returning null if there are none.

    The last digits of a plain floating-point sum vary between runs, but whole cents sum exactly. Any sub-cent
    remainder, normally zero, is summed separately so that it still counts towards the total.
    """
    cents = F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount * 100)).otherwise(
        0.0
    )
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def sum_or_zero(amount: Column) -> Column:
    """Sum a group's amounts like `total`, but return 0 if there are none."""
    return F.coalesce(total(amount), F.lit(0.0))


def sum_rounded_amounts(amount: Column) -> Column:
    """Round a group's amounts to cents and sum them as exact decimals, returning 0 if there are none."""
    return F.coalesce(F.sum(round_to_cents(amount)), F.lit(0))
