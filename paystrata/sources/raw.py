"""Reader for a directory of raw tables, each stored as a Parquet dataset of unprocessed rows."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import (
    ACCOUNT_HISTORY_FIELDS,
    ENTITIES,
    LINEAGE_FIELDS,
    Entity,
    to_ddl,
)
from paystrata.functions.times import start_of_day
from paystrata.session import configure

_FILE_LINE_FIELDS = {
    "source_file": "string",
    "line_no": "bigint",
    "line_text": "string",
    "ingested_at": "timestamp",
}


@dataclass(frozen=True)
class RawTables:
    """Reads raw tables under `folder` with explicit schemas, optionally limited to rows ingested before `cutoff`."""

    spark: SparkSession
    folder: str
    cutoff: date | None = None

    def __post_init__(self):
        configure(self.spark)

    def delivered_before(self, cutoff: date | None) -> Self:
        """Return a reader limited to rows ingested before `cutoff`. Pass None to read all rows."""
        return replace(self, cutoff=cutoff)

    def path(self, table_name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table_name}.parquet"

    def rows(self, entity: Entity) -> DataFrame:
        """Read an entity's raw rows, including duplicates and lineage columns."""
        return self._read(f"raw_{entity.name}", entity.fields | LINEAGE_FIELDS)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames for all four entities, keyed by table name."""
        return {f"raw_{entity.name}": self.rows(entity) for entity in ENTITIES}

    def account_history(self) -> DataFrame:
        """Read the versioned account table produced by previous loads."""
        return self._read("account_history", ACCOUNT_HISTORY_FIELDS)

    def transaction_file_lines(self) -> DataFrame:
        """Read landed transaction files, one row per line."""
        return self._read("transaction_file_lines", _FILE_LINE_FIELDS)

    def snapshot_file_lines(self) -> DataFrame:
        """Read landed snapshot files, one row per line, with each file's entity name."""
        return self._read(
            "snapshot_file_lines", _FILE_LINE_FIELDS | {"entity": "string"}
        )

    def _read(self, table_name: str, fields: dict[str, str]) -> DataFrame:
        df = self.spark.read.schema(to_ddl(fields)).parquet(self.path(table_name))
        return (
            df
            if self.cutoff is None
            else df.filter(F.col("ingested_at") < start_of_day(self.cutoff))
        )
