"""Replay a stored raw table as a stream to backfill a new streaming job."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false
from paystrata.scratch import create_scratch_dir
from paystrata.sources.table import Table

DEFAULT_PAUSE_FRACTIONS = (1 / 3, 2 / 3)
_HASH_BUCKETS = 1 << 30


def replay(
    raw_df: DataFrame,
    job: Callable[[DataFrame], Table],
    pause_fractions: Sequence[float] = DEFAULT_PAUSE_FRACTIONS,
) -> Table:
    """Replay all rows through a streaming job in ingestion order, stopping at each row fraction in `pause_fractions`.

    After each stop the job resumes from its checkpoint, as it would on a scheduled run.
    """
    spark = raw_df.sparkSession
    source_dir = create_scratch_dir(spark, "feed")
    stream = spark.readStream.schema(raw_df.schema).parquet(source_dir)
    for previous_filter, current_filter in pairwise(
        [F.lit(False), *_build_cumulative_filters(raw_df, pause_fractions), F.lit(True)]
    ):
        raw_df.filter(current_filter & ~null_as_false(previous_filter)).write.mode(
            "append"
        ).parquet(source_dir)
        target_table = job(stream)
    return target_table


def _build_cumulative_filters(
    raw_df: DataFrame, fractions: Sequence[float]
) -> list[Column]:
    """Build filters for ascending fractions of the earliest rows, breaking ingestion time ties with a row hash."""
    ingested_at = F.col("ingested_at")
    cutoff_micros = (
        raw_df.agg(
            F.percentile_approx(F.unix_micros(ingested_at), list(fractions))
        ).first()[0]
        or []
    )
    cutoffs = [F.timestamp_micros(F.lit(micros)) for micros in cutoff_micros]
    count_exprs = [
        F.struct(F.count_if(ingested_at < cutoff), F.count_if(ingested_at == cutoff))
        for cutoff in cutoffs
    ]
    total_rows, *counts = raw_df.agg(F.count("*"), *count_exprs).first()
    hash_fraction = (
        F.pmod(F.xxhash64(*raw_df.columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    return [
        (ingested_at <= cutoff)
        & (
            (ingested_at < cutoff)
            | (
                hash_fraction
                < (fraction * total_rows - earlier_count) / max(tied_count, 1)
            )
        )
        for fraction, cutoff, (earlier_count, tied_count) in zip(
            fractions, cutoffs, counts
        )
    ]
