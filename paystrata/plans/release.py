"""Write-audit-publish for the gold layer: all six tables are published atomically, and only if their key tests pass.

Each attempt builds its tables in a separate warehouse. Readers query views in the gold layer, and appending one row to
the releases table switches them all, so a failed attempt leaves the previous release live. Publish a warehouse either
this way or with `run_gold`, but not both, because they use the same table names. Old releases are retained.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.entities import CUSTOMERS, MERCHANTS, TRANSACTIONS
from paystrata.functions.logic import null_as_zero
from paystrata.operators.stacking import union_with_label
from paystrata.plans.gold import build_gold, gold_tables, publish_views
from paystrata.session import run_concurrently
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, Warehouse

MODEL_PRIMARY_KEYS = {
    "dim_customers": CUSTOMERS.key,
    "dim_merchant": MERCHANTS.key,
    "fact_transactions": TRANSACTIONS.key,
}

_ATTEMPT_PARTITIONING = Partitioning.by_number("attempt_no")


def get_results_table(warehouse: Warehouse) -> Table:
    """Return the test results table: `candidate_rows`, `null_keys` and `duplicate_keys` per attempt and tested model."""
    return warehouse.table(GOLD, "release_tests", _ATTEMPT_PARTITIONING)


def get_failing_keys_table(warehouse: Warehouse) -> Table:
    """Return the table listing each null or duplicate `key_value` and its `occurrences` per attempt and tested model."""
    return warehouse.table(GOLD, "release_failing_keys", _ATTEMPT_PARTITIONING)


def get_live_release(warehouse: Warehouse) -> int | None:
    """Return the attempt number of the live release, or None if nothing has been published."""
    return _get_latest_attempt(warehouse.table(GOLD, "releases"))


def release_gold(
    warehouse: Warehouse, keys: Mapping[str, str] = MODEL_PRIMARY_KEYS
) -> bool:
    """Rebuild gold from silver and publish it if each model's primary key in `keys` is unique and non-null.

    Returns whether the attempt was published. Test results are stored either way.
    """
    attempts_table = warehouse.table(GOLD, "release_attempts")
    attempt = (_get_latest_attempt(attempts_table) or 0) + 1
    attempt_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(attempt).alias("attempt_no")
    )
    attempts_table.append(attempt_df)
    publish_views(warehouse)
    build_gold(warehouse, warehouse.release(attempt))
    if not _validate_attempt(warehouse, attempt, keys):
        return False
    register_release_views(warehouse, pending=attempt)
    warehouse.table(GOLD, "releases").append(attempt_df)
    register_release_views(warehouse)
    return True


def register_release_views(warehouse: Warehouse, pending: int | None = None) -> None:
    """Point the gold views at the live release. Sessions without a persistent metastore must call this first.

    With a `pending` attempt, the views keep serving the live release until that attempt is added to the releases table.
    """
    releases_table = warehouse.table(GOLD, "releases").create_if_absent(
        {"attempt_no": "int"}
    )
    queries_by_view: dict[str, list[str]] = {}
    for attempt in filter(None, [get_live_release(warehouse), pending]):
        where_clause = (
            f" WHERE {attempt} = (SELECT max(attempt_no) FROM {releases_table.name})"
            if pending
            else ""
        )
        for name, table in gold_tables(warehouse.release(attempt)).items():
            columns = ", ".join(f"`{column}`" for column in table.read().columns)
            queries_by_view.setdefault(name, []).append(
                f"SELECT {columns} FROM {table.name}{where_clause}"
            )
    for name, queries in queries_by_view.items():
        warehouse.publish_view(GOLD, name, " UNION ALL ".join(queries))


def _get_latest_attempt(table: Table) -> int | None:
    return table.read().agg(F.max("attempt_no")).first()[0] if table.exists() else None


def _validate_attempt(
    warehouse: Warehouse, attempt: int, keys: Mapping[str, str]
) -> bool:
    if not keys:
        return True
    candidate_dfs = {name: warehouse.release(attempt).read(GOLD, name) for name in keys}

    def write_attempt_partition(
        table: Table, dfs_by_model: dict[str, DataFrame]
    ) -> DataFrame:
        df = union_with_label(dfs_by_model, "model_name").select(
            F.lit(attempt).alias("attempt_no"), "*"
        )
        return table.overwrite_partitions(df).read([attempt])

    def find_failing_keys(name: str) -> DataFrame:
        key_counts = (
            candidate_dfs[name]
            .groupBy(F.col(keys[name]).cast("string").alias("key_value"))
            .agg(F.count("*").alias("occurrences"))
        )
        return key_counts.filter("key_value IS NULL OR occurrences > 1")

    failing_keys = write_attempt_partition(
        get_failing_keys_table(warehouse),
        {name: find_failing_keys(name) for name in keys},
    )

    def build_test_result(name: str) -> DataFrame:
        failure_counts = failing_keys.filter(F.col("model_name") == name).agg(
            null_as_zero(
                F.sum(F.when(F.isnull("key_value"), F.col("occurrences")))
            ).alias("null_keys"),
            F.count("key_value").alias("duplicate_keys"),
        )
        return failure_counts.select(
            candidate_dfs[name].agg(F.count("*")).scalar().alias("candidate_rows"), "*"
        )

    write_results = partial(
        write_attempt_partition,
        get_results_table(warehouse),
        {name: build_test_result(name) for name in keys},
    )
    return run_concurrently(warehouse.spark, failing_keys.isEmpty, write_results)[0]
