"""Tests for the bronze, silver and gold jobs across multiple runs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paystrata.cli import main
from paystrata.entities import ACCOUNTS, CUSTOMERS, MERCHANTS, TRANSACTIONS
from paystrata.plans.account_history import (
    merge_accounts,
    replay_account_snapshots,
    get_null_key_table,
)
from paystrata.plans.star import build_date_dimension, with_merchant_attributes
from paystrata.sources.table import Table
from tests.builders import NOON, at, delivered, write_landing_file, payments
from tests.comparison import assert_rows_equal

DAY, NEXT_DAY = NOON.date(), at(days=1).date()


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    drop(landing_dir, CUSTOMERS, "all", "C,ann,lee,,,2023-01-01,low")
    drop(
        landing_dir,
        ACCOUNTS,
        "all",
        "A,C,checking,active,2023-01-01,",
        ",C,savings,active,,",
    )
    drop(landing_dir, MERCHANTS, "all", "M, Retail ,5411,0.1,False")
    drop(
        landing_dir,
        TRANSACTIONS,
        "day1",
        make_csv_line("T1", NOON),
        make_csv_line("T1", NOON),
        make_csv_line("T2", at(hours=1), fraud=True),
    )
    return landing_dir


def drop(landing_dir, entity, file_stem, *lines):
    write_landing_file(
        landing_dir, f"{entity.name}/{file_stem}.csv", ",".join(entity.fields), *lines
    )


def make_csv_line(transaction_id, timestamp, fraud=False):
    return f"{transaction_id},A,M,purchase,10,WEB,{timestamp},approved,{fraud}"


def create_fact_df(spark, *rows):
    return with_merchant_attributes(
        payments(spark, *rows), delivered(spark, MERCHANTS, {"merchant_id": "M"})
    )


def test_cli_commands_persist_state_across_sessions(
    spark, warehouse, landing, tmp_path
):
    def run_command(name, *args):
        """Run a CLI command with a fresh catalog to simulate a new session without a metastore."""
        session_id = len(list(tmp_path.glob("result*")))
        output_path = str(tmp_path / f"result{session_id}")
        catalog = f"{warehouse.catalog}_{session_id}"
        main(
            [
                name,
                "--catalog",
                catalog,
                "--root",
                warehouse.root,
                "--output",
                output_path,
                *args,
            ]
        )
        return spark.read.parquet(output_path)

    source_args = (
        "--landing",
        str(landing),
        "--checkpoints",
        warehouse.folder("checkpoints"),
    )
    first_day = (DAY, "retail", "web", 2, 20.0, 1, 10.0, 0.5)
    assert_rows_equal(run_command("run", *source_args), [first_day])

    drop(landing, ACCOUNTS, "all", "A,C,checking,frozen,2023-01-01,")
    drop(
        landing,
        TRANSACTIONS,
        "day2",
        make_csv_line("late", NOON),
        make_csv_line("later", NOON),
        make_csv_line("T3", at(days=1)),
    )
    second_day = (NEXT_DAY, "retail", "web", 1, 10.0, 0, 0.0, 0.0)
    assert_rows_equal(
        run_command("bronze", *source_args),
        [("customers", 1), ("accounts", 1), ("merchants", 1), ("transactions", 6)],
    )
    assert_rows_equal(
        run_command("silver"),
        [("customers", 1), ("accounts", 2), ("merchants", 1), ("transactions", 5)],
    )
    assert_rows_equal(run_command("gold"), [first_day, second_day])

    with_late_rows = [(DAY, "retail", "web", 4, 40.0, 1, 10.0, 0.25), second_day]
    assert_rows_equal(run_command("backfill", str(DAY), str(NEXT_DAY)), with_late_rows)
    assert_rows_equal(run_command("gold"), with_late_rows)
    assert_rows_equal(run_command("gold", "--full-refresh"), with_late_rows)


def test_same_day_changes_create_zero_length_scd2_version(spark, warehouse):
    status_changes = [
        (NOON, "active"),
        (at(days=1), "frozen"),
        (at(days=1, hours=1), "closed"),
        (at(days=2), None),
    ]
    rows = [
        {"account_id": "A", "ingested_at": ingested_at, "status": status}
        for ingested_at, status in status_changes
    ]
    history = replay_account_snapshots(
        warehouse, delivered(spark, ACCOUNTS, *rows, {"account_id": None})
    ).read()
    expected = [
        ("active", DAY, NEXT_DAY, False),
        ("frozen", NEXT_DAY, NEXT_DAY, False),
        ("closed", NEXT_DAY, None, True),
    ]
    assert_rows_equal(
        history.select(
            "status", "effective_start_date", "effective_end_date", "is_current"
        ),
        expected,
    )
    assert get_null_key_table(warehouse).read().count() == 1


def test_null_key_rows_are_quarantined_once_when_file_is_reloaded(spark, warehouse):
    for day, file_name in enumerate(["a.csv", "a.csv", "b.csv"]):
        row = {
            "account_id": None,
            "source_file": file_name,
            "ingested_at": at(days=40 * day),
        }
        merge_accounts(warehouse, delivered(spark, ACCOUNTS, row))
    assert_rows_equal(
        get_null_key_table(warehouse).read().select("source_file"),
        [("a.csv",), ("b.csv",)],
    )


def test_build_date_dimension(spark):
    date_dim = build_date_dimension(spark)
    assert date_dim.count() == 1461
    assert_rows_equal(
        date_dim.filter("date_day = '2024-01-07'"),
        [(date(2024, 1, 7), 2024, 1, 1, "Jan", 7, 1)],
    )
