"""Column expressions for text and arrays, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty words, unchanged and in order."""
    return F.array_remove(F.split(text, r"\s"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a single-element explode, so that downstream filters do not recompute it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_struct_fields(df: DataFrame, value: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = with_column_evaluated_once(df, temp_col, value)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function.

    The stride doubles on each pass (Hillis-Steele), which is O(n log n). Appending to an array would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda power: F.pow(2, power).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)
