"""Run streaming jobs and apply their micro-batches to tables exactly once.

Spark retries a batch if the job stopped before it was committed, when the tables may already contain partial writes.
Each batch therefore first persists the changes it computed from the previous table state alongside the checkpoint.
A retry reuses these pinned changes, and applying them is idempotent.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata import files
from paystrata.operators.membership import might_match_keys
from paystrata.scratch import scratch_scope
from paystrata.sources.table import Table

_PINNED_MARKER = "_pinned"


@dataclass(frozen=True)
class Batch:
    """A single attempt at processing a micro-batch's `rows`, with its own directory for staging tables."""

    spark: SparkSession
    rows: DataFrame
    number: int
    checkpoint: str
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a staging table and read it back."""
        df.write.parquet(f"{self._folder(self.attempt)}/{name}")
        return self.spark.read.schema(df.schema).parquet(
            f"{self._folder(self.attempt)}/{name}"
        )

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Like `store`, but retries of this batch reuse the first persisted result."""
        if markers := self._pins(name):
            return self.spark.read.schema(df.schema).parquet(
                markers[0].removesuffix(_PINNED_MARKER)
            )
        staged_df = self.store(name, df)
        files.touch(self.spark, f"{self._folder(self.attempt)}/{name}/{_PINNED_MARKER}")
        return staged_df

    def revise(
        self,
        table: Table,
        keys: Sequence[str],
        before_df: DataFrame,
        after_df: DataFrame,
        new_df: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the existing rows in `before_df` with `after_df`, rewriting only partitions with removed rows.

        `new_df` holds additional rows whose keys are known to be absent. They are inserted without comparison.
        Returns the changes, with a `sign` of -1 for each removed row and 1 for each inserted row.
        """
        signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
            after_df.withColumn("sign", F.lit(1))
        )
        diff_df = (
            signed_df.groupBy(*before_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        diff_df = diff_df.withColumn("_new", F.lit(False))
        if new_df is not None:
            diff_df = diff_df.unionByName(
                new_df.withColumns({"sign": F.lit(1), "_new": F.lit(True)})
            )
        is_retry = bool(self._pins(table.name))
        pinned_df = self.pin(table.name, diff_df)
        # The new rows can only exist in the table if a previous attempt wrote them.
        scope_df = pinned_df if is_retry else pinned_df.filter("NOT _new")
        changes_df = pinned_df.drop("_new")
        inserts_df = changes_df.filter("sign > 0").drop("sign")
        table.replace(
            scope_df.select(*keys),
            inserts_df,
            within=table.partitioning.values_of(scope_df),
        )
        return changes_df

    def log_and_read_around(self, log_table: Table, margin: timedelta) -> DataFrame:
        """Append the batch to a log partitioned by day, and read the partitions within `margin` of the batch's days.

        The log includes duplicates and rows from retried attempts, so readers must deduplicate it.
        """
        days = log_table.partitioning.values_of(self.rows)
        margin_days = math.ceil(margin / timedelta(days=1))
        days_to_read = {
            day + timedelta(offset)
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        return log_table.append(self.rows).read(days_to_read)

    def set_against(
        self, table: Table, key: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return existing rows matching the batch's keys, batch rows with possible key conflicts, and the other batch rows.

        The last group's keys are new to the table and unique in the batch. The split shuffles only the keys.
        """
        key_counts_df = self.store("keys", self.rows.groupBy(key).count())
        existing_df = self.store("stored", table.matching(key_counts_df.select(key)))
        may_conflict = might_match_keys(
            self.rows,
            key_counts_df.filter("count > 1")
            .select(key)
            .union(existing_df.select(key)),
        )
        return (
            existing_df,
            self.rows.filter(may_conflict),
            self.rows.filter(~may_conflict),
        )

    def release(self) -> None:
        """Delete this attempt's staging tables. Call only after Spark has committed the batch."""
        file_system, attempt_dir = files.hadoop_path(
            self.spark, self._folder(self.attempt)
        )
        file_system.delete(attempt_dir, True)

    def _pins(self, name: str) -> list[str]:
        return files.glob_paths(
            self.spark, f"{self._folder('*')}/{name}/{_PINNED_MARKER}"
        )

    def _folder(self, attempt: str) -> str:
        return f"{self.checkpoint}/working/{self.number}-{attempt}"


def process_available_batches(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[Batch], object]
) -> None:
    """Resume from the checkpoint, process all available micro-batches and stop."""
    pending_cleanup: list[Batch] = []

    def clean_up_committed_batches() -> None:
        while pending_cleanup:
            pending_cleanup.pop().release()

    def handle_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_up_committed_batches()
        pending_cleanup.append(
            Batch(stream.sparkSession, batch_df, batch_id, checkpoint)
        )
        with scratch_scope(stream.sparkSession):
            process_batch(pending_cleanup[-1])

    writer = stream.writeStream.foreachBatch(handle_micro_batch).trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()
    clean_up_committed_batches()
