"""Text normalization helpers. Only U+0020 is treated as whitespace, and nulls are preserved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str) -> Column:
    """Trim a string column and convert it to lower case."""
    return F.lower(F.trim(column))


def to_title_case(column: str) -> Column:
    """Trim a string column and convert it to title case."""
    return F.initcap(F.trim(column))


def extract_digits(column: str) -> Column:
    """Remove all characters except ASCII digits. The result may be empty."""
    return F.regexp_replace(column, "[^0-9]+", "")


def is_unexpected(column: str, expected: Sequence[str]) -> Column:
    """Check whether a value is not in `expected`. The comparison is case- and whitespace-sensitive."""
    return ~F.col(column).isin(*expected)


def flag_unexpected(column: str, expected: Sequence[str]) -> Column:
    """Return the label `unexpected_<column>` for a value not in `expected`, otherwise null."""
    return F.when(is_unexpected(column, expected), f"unexpected_{column}")


def concat_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
