"""Medallion warehouse with tables and views addressed by layer and name."""

import re
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paystrata.files import glob_paths, qualify_path
from paystrata.scratch import create_scratch_dir
from paystrata.session import configure
from paystrata.sources.table import Partitioning, Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


@dataclass(frozen=True)
class Warehouse:
    """Stores each layer in the database `<catalog>_<layer>`, with its files under `<root>/<layer>`."""

    spark: SparkSession
    catalog: str
    root: str

    def __post_init__(self):
        _validate_identifier(self.catalog)
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory for the lifetime of the application."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex[:12]}",
            create_scratch_dir(spark, "warehouse"),
        )

    def release(self, attempt: int) -> "Warehouse":
        """Return the warehouse where a release attempt builds its gold tables for testing."""
        return Warehouse(
            self.spark,
            f"{self.catalog}_release{attempt}",
            f"{self.root}/releases/{attempt}",
        )

    def releases(self) -> list["Warehouse"]:
        """List the warehouses of all release attempts, including unpublished ones."""
        release_paths = glob_paths(self.spark, self.folder("releases", "[0-9]*"))
        return [self.release(int(path.rpartition("/")[2])) for path in release_paths]

    def ensure_layer(self, layer: str) -> str:
        """Create a layer's database if absent, and return its name."""
        layer = _validate_identifier(layer)
        database = f"{self.catalog}_{layer}"
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.folder(layer)}'"
            )
        return database

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a handle to a table or view, which need not exist yet."""
        layer = _validate_identifier(layer)
        name = _validate_identifier(name)
        return Table(
            self.spark,
            f"{self.ensure_layer(layer)}.{name}",
            self.folder(layer, name),
            partitioning,
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read an unpartitioned table or a view."""
        return self.table(layer, name).read()

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        return self.table(layer, name).overwrite(df).read()

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view over a SQL query."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table(layer, name).name} AS {query}"
        )

    def folder(self, *parts: str) -> str:
        """Return an absolute path under the warehouse root, such as for a table, checkpoint or saved model."""
        return qualify_path(self.spark, "/".join([self.root, *parts]))


def _validate_identifier(identifier: str) -> str:
    """Return the trimmed identifier, raising ValueError if it is unsafe for SQL statements or paths."""
    name = identifier.strip()
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{identifier!r} is not a valid name: use letters, digits and underscores"
        )
    return name
