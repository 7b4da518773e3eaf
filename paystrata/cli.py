"""The command line: run a layer job, a backfill or a named query."""

import argparse
import importlib
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.backfill import backfill_from_bronze
from paystrata.plans.bronze import run_bronze
from paystrata.plans.end_to_end import run_all_layers
from paystrata.plans.erasure import erase_customers
from paystrata.plans.gold import run_gold
from paystrata.plans.release import (
    get_failing_keys_table,
    get_live_release,
    release_gold,
    get_results_table,
)
from paystrata.plans.silver import run_silver
from paystrata.plans.star import CALENDAR_END
from paystrata.session import create_local_session
from paystrata.sources.csv_files import Landing, Lineage
from paystrata.sources.warehouse import Warehouse

QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "risk",
    "reports",
    "streaming",
    "graph",
    "sketches",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"paystrata.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result = _run_command(_get_spark_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_spark_session() -> SparkSession:
    """Return the `spark-submit` session, detected via `PYSPARK_GATEWAY_PORT`, or else an active or new local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or create_local_session()


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "query":
        return discover_queries()[args.name](spark, args.data_dir)
    warehouse = Warehouse(spark, args.catalog, args.root)
    match args.command:
        case "bronze":
            return run_bronze(warehouse, _build_landing(args), args.checkpoints)
        case "silver":
            return run_silver(warehouse, args.run_date, args.null_safe)
        case "gold":
            return run_gold(
                warehouse, args.lookback, args.full_refresh, args.calendar_end
            )
        case "backfill":
            return backfill_from_bronze(warehouse, args.start, args.end)
        case "release":
            if not release_gold(warehouse):
                raise SystemExit(
                    f"Not published: see {get_failing_keys_table(warehouse).path}"
                )
            return get_results_table(warehouse).read([get_live_release(warehouse)])
        case "erase":
            return erase_customers(warehouse, spark.read.parquet(args.customer_ids))
        case _:
            settings = (args.lookback, args.calendar_end, args.null_safe)
            return run_all_layers(
                warehouse, _build_landing(args), args.checkpoints, *settings
            )


def _build_landing(args: argparse.Namespace) -> Landing:
    lineage = Lineage(args.lineage)
    paths = dict(args.path)
    return Landing(
        args.landing, lineage, args.multiline, args.files_per_batch, paths, args.rescue
    )


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _build_parser() -> argparse.ArgumentParser:
    output, warehouse, landing, history, model = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument(
        "--output",
        help="a new folder for the result as Parquet, instead of showing its first rows",
    )
    warehouse.add_argument(
        "--catalog", required=True, help="the prefix of the layers' databases"
    )
    warehouse.add_argument(
        "--root", required=True, help="the folder of the warehouse's files"
    )
    landing.add_argument(
        "--landing", required=True, help="the folder where CSV files arrive, by entity"
    )
    landing.add_argument(
        "--checkpoints",
        required=True,
        help="the folder that remembers which files were loaded",
    )
    landing.add_argument(
        "--lineage",
        choices=[kind.value for kind in Lineage],
        default=Lineage.LOAD_TIME.value,
    )
    landing.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    landing.add_argument(
        "--files-per-batch",
        type=int,
        help="load at most this many transaction files at a time",
    )
    landing.add_argument(
        "--path",
        nargs=2,
        action="append",
        default=[],
        help="an entity, and its own file or folder",
    )
    landing.add_argument(
        "--rescue",
        action="store_true",
        help="keep each row's file path and unreadable values",
    )
    history.add_argument(
        "--null-safe", action="store_true", help="also version changes to and from null"
    )
    model.add_argument(
        "--lookback",
        type=_days,
        default="0",
        help="also load rows this many days behind the newest",
    )
    model.add_argument(
        "--calendar-end",
        type=date.fromisoformat,
        default=CALENDAR_END,
        help="where dim_date stops",
    )

    parser = argparse.ArgumentParser(prog="paystrata", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command(
        "run",
        parents=[warehouse, landing, history, model, output],
        help="run bronze, silver and gold in order",
    )
    add_command(
        "bronze", parents=[warehouse, landing, output], help="load landed CSV files"
    )
    silver = add_command(
        "silver",
        parents=[warehouse, history, output],
        help="deduplicate, clean and version",
    )
    silver.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day on which account versions change",
    )
    gold = add_command(
        "gold", parents=[warehouse, model, output], help="publish the dimensional model"
    )
    gold.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact from all of silver",
    )
    add_command(
        "release",
        parents=[warehouse, output],
        help="rebuild gold out of sight, and publish it if its keys are sound",
    )
    erase = add_command(
        "erase",
        parents=[warehouse, output],
        help="erase customers' names and contacts from all layers",
    )
    erase.add_argument(
        "customer_ids", help="a Parquet table with the column customer_id"
    )
    backfill = add_command(
        "backfill",
        parents=[warehouse, output],
        help="derive a range of days again from bronze",
    )
    backfill.add_argument("start", type=date.fromisoformat, help="the first day")
    backfill.add_argument("end", type=date.fromisoformat, help="the day after the last")
    query = add_command(
        "query", parents=[output], help="run a named query on a folder of raw tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    add_command("list", help="list the named queries")
    return parser
