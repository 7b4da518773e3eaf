"""Boolean logic and counting helpers for nullable columns."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(or_, conditions, F.lit(False))


def null_safe_isin(value: Column, choices: Collection) -> Column:
    """Check whether a value is in `choices`, where None matches null."""
    is_match = value.isin([choice for choice in choices if choice is not None])
    return is_match | value.isNull() if None in choices else is_match


def present(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def null_as_zero(value: Column | str) -> Column:
    """Coalesce a null value to 0."""
    return F.coalesce(value, F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy a condition, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))
