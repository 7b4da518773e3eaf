"""Read and write operations for Parquet tables registered in the Spark catalog.

Plain Parquet has no row-level updates, so a change rewrites partitions with deleted rows and appends to the others.
Spark stages the new files and commits them once the whole job succeeds. The commit is not atomic across
partitions, so each table must have only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from paystrata import files
from paystrata.entities import to_ddl
from paystrata.functions.logic import null_safe_isin
from paystrata.operators.joins import lookup_join
from paystrata.operators.membership import might_match_keys, semi_join
from paystrata.scratch import materialize, scratch_scope

# Distinguishes a complete table from the partial output of an interrupted overwrite.
_MARKER_FILE = "_established"
_DATA_FILE_GLOB = "{*.parquet,*=*/*.parquet}"
_PARTITION_COLUMNS = {
    "partition_day": "date",
    "partition_month": "date",
    "partition_number": "bigint",
}
_PARSERS = {"date": date.fromisoformat, "bigint": int}

# Below this row count, shuffling everything is faster than pre-filtering.
_FEW_ROWS = 20_000
# A rewrite compacts partitions when the number of small files per partition exceeds this limit.
_MAX_SMALL_FILES = 6
# Minimum ratio of table rows to lookup keys for a Bloom filter to be worthwhile.
_ROWS_PER_KEY = 4


@dataclass(frozen=True)
class Partitioning:
    """A storage-only partition column, computed from each row by a SQL expression.

    Adaptive query execution can split a partition only if its rows come from different tasks. For a skewed
    partition, a `salt` expression with bounded cardinality distributes the rows across several write tasks.
    """

    column: str
    data_type: str
    expression: str
    salt: str = "0"

    @classmethod
    def by_day(cls, time_expr: str, salt: str = "0") -> Self:
        """Partition by the day of a date or timestamp expression, with a separate partition for nulls."""
        return cls("partition_day", "date", f"to_date({time_expr})", salt)

    @classmethod
    def by_month(cls, time_expr: str) -> Self:
        """Partition by the month of a date or timestamp expression, with a separate partition for nulls."""
        return cls("partition_month", "date", f"trunc(to_date({time_expr}), 'month')")

    @classmethod
    def by_number(cls, integer_expr: str) -> Self:
        """Partition by an integer expression, which must have low cardinality."""
        return cls("partition_number", "bigint", f"bigint({integer_expr})")

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.column, F.expr(self.expression))

    def among(self, values: Collection) -> Column:
        """Return a partition-pruning filter for the given values. None selects the null partition."""
        return null_safe_isin(F.col(self.column), values)

    def values_of(self, df: DataFrame) -> set:
        """Return the distinct partition values of `df`."""
        return {
            value
            for (value,) in df.select(F.expr(self.expression)).distinct().collect()
        }


@dataclass(frozen=True)
class Table:
    """A catalog table `name` stored under `path`. `gather` enables the pre-write shuffle; see `ungathered`."""

    spark: SparkSession
    name: str
    path: str
    partitioning: Partitioning | None = None
    gather: bool = True

    def ungathered(self) -> Self:
        """Return a handle that writes without a shuffle, for data read directly from identically partitioned files."""
        return replace(self, gather=False)

    def exists(self) -> bool:
        """Return whether the table has been written.

        As a side effect, this registers a table written by an earlier session and completes an overwrite that was
        interrupted after staging.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        if self._is_complete(self.path):
            self._register(dict(self.spark.read.parquet(self.path).dtypes))
            if files.glob_exists(self.spark, f"{self.path}/*=*"):
                self.spark.catalog.recoverPartitions(self.name)
        elif self._is_complete(self._staging):
            self._write_afresh(self.spark.read.parquet(self._staging))
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self, fields: dict[str, str]) -> Self:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            partition_fields = (
                {self.partitioning.column: self.partitioning.data_type}
                if self.partitioning
                else {}
            )
            files.touch(self.spark, f"{self.path}/{_MARKER_FILE}")
            self._register(fields | partition_fields)
        return self

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table without its partition column, optionally limited to the given partitions."""
        return self._scan(partitions).drop(*_PARTITION_COLUMNS)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns, using null-safe equality.

        Only the key columns are scanned across the table. Full rows are read from partitions that contain a match.
        """
        matched_keys, match_counts = self._find(keys_df)
        existing_df = self.read(match_counts.keys())
        if match_counts and existing_df.count() >= _FEW_ROWS:
            existing_df = existing_df.filter(
                might_match_keys(existing_df, matched_keys)
            )
        return lookup_join(
            existing_df,
            matched_keys.distinct(),
            keys_df.columns,
            "left_semi",
            match_nulls=True,
        )

    def partitions(self) -> list:
        """List the non-null partition values from the catalog in ascending order, without reading data."""
        return sorted(self._listed() - {None})

    def overwrite(self, df: DataFrame) -> Self:
        """Overwrite the whole table, creating it if absent. `df` may be derived from this table.

        If evaluating `df` fails, the table is unchanged. When dynamic partition overwrite is not possible, the data
        is written to a sibling staging directory, which is kept until the table has been rewritten from it.
        """
        if not self.exists():
            return self._write_afresh(df)
        if (
            self.partitioning is not None
            and self._scan().dtypes == self.partitioning.label(df).dtypes
        ):
            for partition in self._listed() - self._write_partitions(df, "overwrite"):
                self._clear(partition)
            return self
        df.write.mode("overwrite").parquet(self._staging)
        files.touch(self.spark, f"{self._staging}/{_MARKER_FILE}")
        self._write_afresh(self.spark.read.schema(df.schema).parquet(self._staging))
        file_system, staging_path = files.hadoop_path(self.spark, self._staging)
        file_system.delete(staging_path, True)
        return self

    def append(self, df: DataFrame) -> Self:
        """Append rows, creating the table if absent."""
        if not self.exists():
            return self._write_afresh(df)
        if self.partitioning is None:
            df.write.saveAsTable(
                self.name, format="parquet", mode="append", path=self.path
            )
        else:
            self._write_partitions(df, "append")
        return self

    def append_stream(
        self,
        stream: DataFrame,
        checkpoint: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Apply `transform` to each available micro-batch, append the result exactly once, then stop.

        Each batch gets its own partition, which is overwritten on retry. The stream must be the table's only writer.
        """
        batch_table = Table(
            self.spark, self.name, self.path, Partitioning.by_number("null")
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                df = transform(batch_df)
                batch_table.create_if_absent(dict(df.dtypes))
                df.write.mode("overwrite").parquet(
                    f"{self.path}/{batch_table.partitioning.column}={batch_id}"
                )
            batch_table._announce([batch_id])

        writer = stream.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
        writer.option("checkpointLocation", checkpoint).start().awaitTermination()
        if not self.exists():
            batch_table.create_if_absent(
                dict(
                    transform(
                        self.spark.createDataFrame([], stream.schema).limit(0)
                    ).dtypes
                )
            )
        return self

    def overwrite_partitions(self, df: DataFrame) -> Self:
        """Overwrite only the partitions present in `df`, which may be derived from this table."""
        self.create_if_absent(dict(df.dtypes))._write_partitions(df, "overwrite")
        return self

    def upsert(
        self, df: DataFrame, keys: Sequence[str], within: Collection | None = None
    ) -> Self:
        """Insert rows, replacing existing rows with the same keys. Keys must be unique in `df`. See `replace`."""
        return self.replace(df.select(*keys), df, within)

    def replace(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        within: Collection | None = None,
        at_once: bool = False,
    ) -> Self:
        """Delete the rows that match `keys_df` on all of its columns, using null-safe equality, and insert `df`.

        Both inputs are evaluated repeatedly and must not be derived from this table, so materialize them first.
        `keys_df` should be deduplicated. `within` lists the only partitions that can contain a match, which avoids
        scanning the others. The call is idempotent as long as every row of `df` matches `keys_df`.

        Partitions with no deletes are appended to in a second write. `at_once` rewrites them in the first instead,
        for callers that cannot recompute the same change after a failure between the two writes.

        Inserted rows are shuffled only for partitions that would otherwise get many small files.
        """
        if not self.exists():
            if self.partitioning is None:
                return self.overwrite(df)
            target_partitions, colocated_partitions = self._destinations(df)
            return self._write_afresh(
                *self._divide(df, target_partitions, colocated_partitions)
            )
        with scratch_scope(self.spark):
            return self._replace_found(*self._find(keys_df, within), df, at_once)

    def _replace_found(
        self, matched_keys: DataFrame, match_counts: dict, df: DataFrame, at_once: bool
    ) -> Self:
        target_partitions, colocated_partitions = self._destinations(df)
        row_counts = (
            self._count(self._scan(match_counts.keys() - target_partitions))
            if match_counts.keys() - target_partitions
            else {}
        )
        # Dynamic overwrite cannot empty a partition. Drop these first so an interrupted call leaves no stale copies.
        partitions_to_drop = {
            partition
            for partition, row_count in row_counts.items()
            if row_count == match_counts[partition]
        }
        for partition in partitions_to_drop:
            self._clear(partition)
        if partitions_to_rewrite := (match_counts.keys() - partitions_to_drop) | (
            target_partitions if at_once else set()
        ):
            self._rewrite(
                partitions_to_rewrite,
                matched_keys,
                *self._divide(df, partitions_to_rewrite, colocated_partitions),
            )
        if partitions_to_append := target_partitions - partitions_to_rewrite:
            shuffle_df, copied = self._divide(
                df, partitions_to_append, colocated_partitions
            )
            self._write_partitions(shuffle_df, "append", copied)
        return self

    def _destinations(self, df: DataFrame) -> tuple[set, set]:
        """Return the target partitions of `df` and the subset that gets few small files even without a shuffle."""
        task_assignments = df.select(
            F.expr(self.partitioning.expression).alias("value"),
            F.spark_partition_id().alias("task"),
        )
        partition_stats = (
            task_assignments.groupBy("value", "task")
            .count()
            .groupBy("value")
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        colocated_partitions = {
            value
            for value, row_count, task_count in partition_stats
            if task_count <= _MAX_SMALL_FILES + row_count // _FEW_ROWS
        }
        return {value for value, _, _ in partition_stats}, (
            colocated_partitions
            if sum(row_count for _, row_count, _ in partition_stats) >= _FEW_ROWS
            else set()
        )

    def _divide(
        self, df: DataFrame, partitions: set, colocated_partitions: set
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows for `partitions` into those that need a shuffle and those already colocated, if any."""
        copied = (
            self._bound_for(df, partitions & colocated_partitions)
            if partitions & colocated_partitions
            else None
        )
        return self._bound_for(df, partitions - colocated_partitions), copied

    def _bound_for(self, df: DataFrame, partitions: Collection) -> DataFrame:
        return (
            self.partitioning.label(df)
            .filter(self.partitioning.among(partitions))
            .drop(*_PARTITION_COLUMNS)
        )

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    def _is_complete(self, path: str) -> bool:
        return all(
            files.glob_exists(self.spark, f"{path}/{pattern}")
            for pattern in (_MARKER_FILE, _DATA_FILE_GLOB)
        )

    def _find(
        self, keys_df: DataFrame, within: Collection | None = None
    ) -> tuple[DataFrame, dict]:
        """Return the keys of existing rows that match `keys_df`, and the nonzero match counts by partition."""
        existing_keys = self._scan(within).select(
            *keys_df.columns, self.partitioning.column
        )
        if not (row_count := existing_keys.count()):
            return keys_df.limit(0), {}
        matched_keys = materialize(
            semi_join(existing_keys, keys_df, many=row_count / _ROWS_PER_KEY)
        )
        return matched_keys.select(*keys_df.columns), self._count(matched_keys)

    def _rewrite(
        self,
        partitions: Collection,
        delete_keys: DataFrame,
        insert_df: DataFrame,
        copied: DataFrame | None,
    ) -> None:
        """Rewrite partitions, removing `delete_keys` and adding `insert_df` with a shuffle and `copied` without one.

        Existing rows that cannot match `delete_keys` also skip the shuffle, unless the files need compaction.
        """
        existing_df = self.read(partitions)
        row_count = existing_df.count()
        if (
            row_count >= _FEW_ROWS
            and len(existing_df.inputFiles())
            <= _MAX_SMALL_FILES * len(partitions) + row_count // _FEW_ROWS
        ):
            might_match = might_match_keys(existing_df, delete_keys)
            existing_df, unmatched_df = existing_df.filter(
                might_match
            ), existing_df.filter(~might_match)
            copied = (
                unmatched_df if copied is None else unmatched_df.unionByName(copied)
            )
        retained_df = lookup_join(
            existing_df,
            delete_keys.distinct(),
            delete_keys.columns,
            "left_anti",
            match_nulls=True,
        )
        self._write_partitions(retained_df.unionByName(insert_df), "overwrite", copied)

    def _count(self, df: DataFrame) -> dict:
        return dict(df.groupBy(self.partitioning.column).count().collect())

    def _listed(self) -> set:
        value = F.substring_index("partition", "=", -1).try_cast(
            self.partitioning.data_type
        )
        return {
            value
            for (value,) in self.spark.sql(f"SHOW PARTITIONS {self.name}")
            .select(value)
            .collect()
        }

    def _spec(self, partition: object) -> str:
        literal = "null" if partition is None else f"'{partition}'"
        return f"PARTITION ({self.partitioning.column} = {literal})"

    def _clear(self, partition: object) -> None:
        empty_df = self.spark.createDataFrame([], self.read().schema).limit(0)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._spec(partition)} SELECT * FROM {{nothing}}",
            nothing=empty_df,
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {self._spec(partition)}"
        )

    def _announce(self, partitions: Collection) -> None:
        """Register written partitions in the catalog without listing the other partition directories."""
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._spec, partitions))}"
            )

    def _scan(self, partitions: Collection | None = None) -> DataFrame:
        if not self.exists():
            raise LookupError(f"Table {self.name} has not been written yet")
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (
            df if partitions is None else df.filter(self.partitioning.among(partitions))
        )

    def _write_afresh(self, df: DataFrame, copied: DataFrame | None = None) -> Self:
        writer = (
            df.write
            if self.partitioning is None
            else self._partitioned(df, copied=copied)
        )
        writer.saveAsTable(
            self.name,
            "parquet",
            "overwrite",
            path=self.path,
            partitionOverwriteMode="static",
        )
        files.touch(self.spark, f"{self.path}/{_MARKER_FILE}")
        return self

    def _write_partitions(
        self, df: DataFrame, mode: str, copied: DataFrame | None = None
    ) -> set:
        """Overwrite or append to the target partitions and return their values. Rows in `copied` skip the shuffle."""
        observation = Observation()
        self._partitioned(df, observation, copied).save(
            self.path, "parquet", mode, partitionOverwriteMode="dynamic"
        )
        parse = _PARSERS[self.partitioning.data_type]
        written_partitions = {
            None if value is None else parse(value)
            for value in json.loads(observation.get["written"])
        }
        self._announce(written_partitions)
        return written_partitions

    def _partitioned(
        self,
        df: DataFrame,
        observation: Observation | None = None,
        copied: DataFrame | None = None,
    ) -> DataFrameWriter:
        column = self.partitioning.column
        salt = F.expr(self.partitioning.salt)
        output_df = self.partitioning.label(df)
        if self.gather:
            # Rebalancing writes few files per partition while still splitting skewed partitions across tasks.
            output_df = (
                output_df.withColumn("_salt", salt)
                .hint("rebalance", column, "_salt")
                .drop("_salt")
            )
        if copied is not None:
            output_df = output_df.unionByName(self.partitioning.label(copied))
        if observation is not None:
            output_df = output_df.observe(
                observation,
                F.to_json(F.flatten(F.collect_set(F.array(column)))).alias("written"),
            )
        return output_df.write.partitionBy(column)

    def _register(self, fields: dict[str, str]) -> None:
        partition_fields = {
            name: data_type
            for name, data_type in _PARTITION_COLUMNS.items()
            if name in fields
        }
        fields, partition_clause = fields | partition_fields, "".join(
            f"PARTITIONED BY ({name})" for name in partition_fields
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(fields)}) USING parquet {partition_clause} LOCATION '{self.path}'"
        )
