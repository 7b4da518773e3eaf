"""Helpers for building small test DataFrames. All ids, names and amounts in the tests are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paystrata.entities import (
    ACCOUNTS,
    CUSTOMERS,
    LINEAGE_FIELDS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
)
from paystrata.plans.star import STAGED_TRANSACTIONS

NOON = datetime(2024, 1, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", UTC),
}
_DEFAULTS = {
    TRANSACTIONS.name: {
        "account_id": "A",
        "merchant_id": "M",
        "type": "purchase",
        "amount": 10.0,
        "channel": "mobile",
        "timestamp": NOON,
        "status": "approved",
        "is_fraud": False,
    },
    ACCOUNTS.name: {"customer_id": "C", "account_type": "checking", "status": "active"},
    MERCHANTS.name: {"category": "retail", "risk_score": 0.1, "is_foreign": False},
    CUSTOMERS.name: {"risk_segment": "low"},
}


def at(**offset: float) -> datetime:
    """Return the reference timestamp `NOON` shifted by the given offset."""
    return NOON + timedelta(**offset)


def make_arrow_table(fields: dict[str, str], rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing values are null, and naive timestamps are UTC."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """A DataFrame from tuples and a schema such as `key string, value double`."""
    fields = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(
        make_arrow_table(fields, [dict(zip(fields, row)) for row in rows])
    )


def delivered(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    """Build a raw DataFrame for an entity, with sequential ids from "0" and default values unless overridden."""
    defaults = _DEFAULTS[entity.name] | {
        "source_file": "drop.csv",
        "ingested_at": at(days=1),
    }
    records = [
        {entity.key: str(index)} | defaults | row for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        make_arrow_table(entity.fields | LINEAGE_FIELDS, records)
    )


def payments(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build staged transactions from rows keyed by raw column name."""
    return STAGED_TRANSACTIONS.apply(delivered(spark, TRANSACTIONS, *rows))


def write_landing_file(landing_dir: Path, name: str, *lines: str) -> Path:
    """Write a text file under a landing directory."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
