"""Tests for tables, the warehouse and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from paystrata.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from paystrata.session import run_concurrently
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, Warehouse
from tests.builders import make_df
from tests.comparison import assert_rows_equal

SCHEMA = "id string, day date, value int"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
EXISTING_ROWS = [
    ("a", MONDAY, 1),
    ("b", TUESDAY, 1),
    (None, TUESDAY, 1),
    ("c", WEDNESDAY, 1),
    ("d", None, 1),
]
DAILY_PARTITIONING = Partitioning.by_day("day")


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table(GOLD, "things", DAILY_PARTITIONING).overwrite(
        make_df(spark, SCHEMA, EXISTING_ROWS)
    )


def reopen_warehouse(warehouse):
    """Open the same warehouse files with an empty catalog to simulate a new session."""
    return Warehouse(warehouse.spark, f"{warehouse.catalog}_reopened", warehouse.root)


def test_upsert_moves_rows_and_leaves_other_partitions_untouched(
    spark, warehouse, table
):
    untouched_files = set(
        Path(urlparse(table.path).path).glob(f"*={WEDNESDAY}/*.parquet")
    )
    updates = [
        ("a", TUESDAY, 2),
        (None, TUESDAY, 2),
        ("d", TUESDAY, 2),
        ("new", TUESDAY, 2),
    ]
    expected = [*updates, ("b", TUESDAY, 1), ("c", WEDNESDAY, 1)]
    for _ in range(2):
        assert_rows_equal(
            table.upsert(make_df(spark, SCHEMA, updates), ["id"]).read(), expected
        )
    assert table.partitions() == [TUESDAY, WEDNESDAY]
    assert untouched_files and all(path.exists() for path in untouched_files)
    assert_rows_equal(
        reopen_warehouse(warehouse).table(GOLD, "things", DAILY_PARTITIONING).read(),
        expected,
    )


def test_upsert_repopulates_emptied_partition(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", TUESDAY, 2), ("d", TUESDAY, 2)]), ["id"])
    assert_rows_equal(
        table.upsert(make_df(spark, SCHEMA, EXISTING_ROWS), ["id"]).read(),
        EXISTING_ROWS,
    )


def test_failed_partition_overwrite_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("id") == "c", F.raise_error("lost")).otherwise(2)
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite_partitions(failing_df)
    assert_rows_equal(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("partitioning", [None, DAILY_PARTITIONING])
def test_failed_overwrite_leaves_existing_table_readable(
    spark, warehouse, partitioning
):
    table = warehouse.table(GOLD, "things", partitioning).overwrite(
        make_df(spark, SCHEMA, EXISTING_ROWS)
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            table.read().withColumn(
                "value", F.when(F.col("id") == "c", F.raise_error("lost")).otherwise(2)
            )
        )
    assert_rows_equal(reopen_warehouse(warehouse).read(GOLD, "things"), EXISTING_ROWS)
    assert_rows_equal(
        table.overwrite(table.read().select("day")).read(),
        [(day,) for _, day, _ in EXISTING_ROWS],
    )


def test_overwrite_interrupted_after_staging_completes_on_next_read(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(GOLD, "things").overwrite(spark.range(1))
    original_write = Table._write_afresh
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(
            Table,
            "_write_afresh",
            lambda self, df: original_write(
                self, df.filter("raise_error('lost' || value) IS NULL")
            ),
        )
        table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    assert_rows_equal(reopen_warehouse(warehouse).read(GOLD, "things"), EXISTING_ROWS)


def test_insert_only_upsert_does_not_rewrite_existing_files(spark, table):
    original_files = set(table.read().inputFiles())
    new_rows = [("x", MONDAY, 2), ("y", None, 2)]
    assert_rows_equal(
        table.upsert(make_df(spark, SCHEMA, new_rows), ["id"]).read(),
        EXISTING_ROWS + new_rows,
    )
    assert original_files < set(table.read().inputFiles())


def test_partial_initial_write_is_not_treated_as_existing_table(spark, warehouse):
    table = warehouse.table(GOLD, "things", DAILY_PARTITIONING)
    make_df(spark, SCHEMA, EXISTING_ROWS[:1]).write.parquet(
        f"{table.path}/{DAILY_PARTITIONING.column}={MONDAY}"
    )
    assert not table.exists()
    assert_rows_equal(
        table.upsert(make_df(spark, SCHEMA, EXISTING_ROWS), ["id"]).read(),
        EXISTING_ROWS,
    )


def test_overwrite_drops_old_partitions_and_append_keeps_them(spark, warehouse, table):
    table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS[:1])).append(
        make_df(spark, SCHEMA, EXISTING_ROWS[:2])
    )
    assert_rows_equal(table.read(), EXISTING_ROWS[:1] + EXISTING_ROWS[:2])
    assert_rows_equal(
        reopen_warehouse(warehouse).table(GOLD, "things", DAILY_PARTITIONING).read(),
        EXISTING_ROWS[:1] + EXISTING_ROWS[:2],
    )


def test_matching_finds_null_keys(spark, table):
    assert_rows_equal(
        table.matching(make_df(spark, "id string", [(None,), ("d",), ("d",), ("x",)])),
        [EXISTING_ROWS[2], EXISTING_ROWS[4]],
    )


def test_names_are_trimmed_and_validated(warehouse):
    assert (
        warehouse.table(" gold ", "things").name == f"{warehouse.catalog}_gold.things"
    )
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.table(GOLD, "../things")
    with pytest.raises(LookupError, match="gold.absent"):
        warehouse.read(GOLD, "absent")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_checkpointer_retains_two_checkpoints(spark):
    checkpointer = IterationCheckpointer(spark)
    state_df = spark.range(3)
    for _ in range(4):
        state_df, total = checkpointer.store_and_measure(
            state_df.selectExpr("id + 1 AS id"), F.sum("id")
        )
    assert total == 15
    assert (
        len(list(Path(urlparse(state_df.inputFiles()[0]).path).parents[1].iterdir()))
        == 2
    )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
