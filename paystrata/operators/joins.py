"""Joins that handle key skew on the left side."""

from collections.abc import Sequence
from operator import eq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from paystrata.functions.logic import null_as_zero
from paystrata.functions.times import start_of_month

_MAX_BROADCAST_BYTES = 256 << 20
_MAX_BROADCAST_HEAP_FRACTION = 0.1


def lookup_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join `left_df` to `right_df` so that Spark can split a hot key in `left_df` across tasks.

    Spark broadcasts `right_df` if it is under the session's broadcast threshold. Otherwise both sides are shuffled
    and AQE splits skewed partitions, but only if each side reads directly from its own shuffle. That is not the
    case when `right_df` was just aggregated by the same keys. Adding a hash of the keys to the join condition
    restores that plan shape, and gives a downstream aggregation on the keys its own map-side combine.

    `where` is an extra join condition on columns from both sides. Non-key column names must not overlap.
    """
    right_aliases = {key: f"_other_{key}" for key in keys}
    equals = F.equal_null if match_nulls else eq
    # Cast to a common type, because equal values of different types hash differently.
    key_types = common_key_types(left_df, right_df, keys).values()
    left_hash, right_hash = (
        F.xxhash64(*[F.col(name).cast(dtype) for name, dtype in zip(cols, key_types)])
        for cols in (keys, right_aliases.values())
    )
    conditions = [left_hash == right_hash]
    conditions += [
        equals(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and `df` is small enough to broadcast. Assumes primitive column types.

    Spark's threshold is conservative because it relies on estimates. Measuring pays off if the other side is far larger.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_sizes = [
        null_as_zero(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_bytes = df.agg(
        null_as_zero(F.sum(sum(string_sizes, F.lit(8 + 8 * len(df.columns)))))
    ).first()[0]
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return size_bytes <= min(
        _MAX_BROADCAST_BYTES, heap_bytes * _MAX_BROADCAST_HEAP_FRACTION
    )


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it passes `fits_broadcast`."""
    return F.broadcast(df) if fits_broadcast(df) else df


def common_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> dict[str, DataType]:
    """Return the type that Spark coerces each join key to when comparing the two DataFrames."""
    types, right_types = (
        {field.name: field.dataType for field in df.schema}
        for df in (left_df, right_df)
    )
    if any(types[key] != right_types[key] for key in keys):
        types = {
            field.name: field.dataType
            for field in left_df.select(*keys).union(right_df.select(*keys)).schema
        }
    return {key: types[key] for key in keys}


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time, or to nulls if there is none.

    `versions` has at most one row per key and load, so each window partition is bounded by the number of loads.
    Events are never windowed: they are joined to non-overlapping validity ranges, so the join cannot fan out.
    The month is part of the join key, so each event is compared with one month's versions regardless of history length.
    """
    last_month = versions.agg(start_of_month(F.max(valid_from_col))).scalar()
    event_time = F.col(event_time_col)
    valid_to = F.col("_superseded_at")
    months = F.sequence(
        start_of_month(valid_from_col),
        F.coalesce(start_of_month(valid_to), last_month),
        F.expr("INTERVAL 1 MONTH"),
    )
    validity_ranges = (
        versions.withColumn(
            "_superseded_at",
            F.lead(valid_from_col).over(
                Window.partitionBy(key).orderBy(valid_from_col)
            ),
        )
        .withColumn("_month", months)
        .withColumn("_month", F.explode("_month"))
    )
    in_range = (F.col(valid_from_col) <= event_time) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    events_with_month = events.withColumn(
        "_month", F.least(start_of_month(event_time), last_month)
    )
    return lookup_join(
        events_with_month, validity_ranges, [key, "_month"], where=in_range
    ).drop("_superseded_at", "_month")
