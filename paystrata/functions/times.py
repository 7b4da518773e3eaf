"""Calendar and duration expressions. The session time zone is assumed to be UTC."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The resolution of Spark's timestamps.
ONE_MICROSECOND = timedelta(microseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // ONE_MICROSECOND


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight at the start of a day."""
    return F.lit(day).cast("timestamp")


def start_of_month(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded down. The result may be negative."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div",
        elapsed_micros - F.pmod(elapsed_micros, F.lit(1_000_000)),
        F.lit(1_000_000),
    )


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end`, inclusive."""
    return F.explode(F.sequence(start, end))
