"""Command-line interface. Run `python -m tillhouse --help` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import everyday
from tillhouse.analytics import queries as analytics
from tillhouse.audit import queries as audit
from tillhouse.masterdata import queries as masterdata
from tillhouse.models import queries as models
from tillhouse.operators.expectations import Rules
from tillhouse.plans import queries as plans
from tillhouse.plans.corrections import replay_quarantine, withdraw_files
from tillhouse.plans.refresh import (
    Layer,
    refresh,
    refresh_from_silver,
    compute_table_totals,
)
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.schema import SALES_SCHEMA, SILVER
from tillhouse.session import build_session
from tillhouse.sources import queries as sources
from tillhouse.sources.inference import infer_folder_schema
from tillhouse.sources.lines import FORMATS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import IngestJob
from tillhouse.streaming.refresh import JOBS, start_refresh_job, refresh_incrementally

INGEST_FLAGS = {
    "track_runs": "add the run number and the file's landing time to each record",
    "add_new_columns": "widen bronze when files bring new columns",
    "skip_loaded_files": "take over a bronze table: skip the files that it names already",
    "keep_malformed": "keep lines that cannot be read cleanly in malformed_records",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (sources, plans, audit, masterdata, analytics, everyday, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    source_parser, target_parser, trigger_parser, state_parser, rules_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source_parser.add_argument("landing", help="the folder in which sales files land")
    target_parser.add_argument("target", help="the folder that holds the tables")
    target_parser.add_argument(
        "--database", help="the catalog database to publish the tables in"
    )
    trigger_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    state_parser.add_argument(
        "--state-partitions", type=int, help="fixed by a stream's first run"
    )
    rules_parser.add_argument(
        "--rule",
        nargs=2,
        action="append",
        metavar=("NAME", "CONDITION"),
        help="a further SQL condition that silver records must meet; may be repeated",
    )

    load_parser = argparse.ArgumentParser(
        add_help=False, parents=[source_parser, target_parser]
    )
    load_parser.add_argument("--formats", nargs="+", choices=FORMATS, default=FORMATS)
    load_parser.add_argument(
        "--lineage", action=argparse.BooleanOptionalAction, default=True
    )
    schema_group = load_parser.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--infer-schema",
        action="store_true",
        help="also load further columns, typed by value",
    )
    schema_group.add_argument(
        "--own-schema",
        action="store_true",
        help="take all columns and types from the files",
    )
    for flag, help_text in INGEST_FLAGS.items():
        load_parser.add_argument(
            f"--{flag.replace('_', '-')}", action="store_true", help=help_text
        )

    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[load_parser, trigger_parser], help="load new files"
    )
    ingest_parser.set_defaults(command=_ingest)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[load_parser, state_parser, rules_parser],
        help="update all tables",
    )
    mode_group = refresh_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--through", type=str.upper, choices=Layer.__members__, default="STAR"
    )
    mode_group.add_argument(
        "--incremental", action="store_true", help="process only the new records"
    )
    refresh_parser.set_defaults(command=_refresh)

    withdraw_parser = subparsers.add_parser(
        "withdraw", parents=[target_parser], help="take faulty files out"
    )
    withdraw_parser.add_argument(
        "files", nargs="+", help="their paths below the landing folder"
    )
    withdraw_parser.set_defaults(command=_withdraw)

    replay_parser = subparsers.add_parser(
        "replay", parents=[target_parser, rules_parser], help="recover rejected records"
    )
    replay_parser.set_defaults(command=_replay)

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[target_parser, trigger_parser, state_parser, rules_parser],
        help="run a stream",
    )
    follow_parser.add_argument("job", choices=JOBS)
    follow_parser.set_defaults(command=_follow)

    query_parser = subparsers.add_parser("query", help="run a query on a data folder")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _ingest(args: argparse.Namespace) -> None:
    warehouse, options = _resolve_warehouse_and_options(args)
    IngestJob(args.landing, warehouse, **options).start(args.every).awaitTermination()


def _refresh(args: argparse.Namespace) -> None:
    warehouse, options = _resolve_warehouse_and_options(args)
    options["rules"] = _resolve_rules(args)
    if args.incremental:
        partitions = args.state_partitions
        tables = refresh_incrementally(args.landing, warehouse, partitions, **options)
    else:
        tables = refresh(args.landing, warehouse, Layer[args.through], **options)
    compute_table_totals(tables).show(truncate=False)


def _withdraw(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(args)
    files_df = warehouse.spark.createDataFrame(zip(args.files), "filesource string")
    compute_table_totals(withdraw_files(warehouse, files_df)).show(truncate=False)


def _replay(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(args)
    replay_quarantine(warehouse, _resolve_rules(args)).groupBy("status").count().show()
    refresh_from_silver(warehouse, warehouse.read(SILVER))


def _follow(args: argparse.Namespace) -> None:
    options = args.every, args.state_partitions, _resolve_rules(args)
    start_refresh_job(_open_warehouse(args), args.job, *options).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    for name, function in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(function)}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.target, args.database)


def _resolve_rules(args: argparse.Namespace) -> Rules:
    return SILVER_RULES | dict(args.rule) if args.rule else SILVER_RULES


def _resolve_warehouse_and_options(args: argparse.Namespace) -> tuple[Warehouse, dict]:
    warehouse = _open_warehouse(args)
    options = {
        name: getattr(args, name) for name in ("formats", "lineage", *INGEST_FLAGS)
    }
    if args.infer_schema or args.own_schema:
        declared_schema = SALES_SCHEMA if args.infer_schema else None
        schema = infer_folder_schema(
            args.landing, warehouse, declared_schema, args.formats
        )
        options["schema"] = schema
    return warehouse, options
