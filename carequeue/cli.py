"""Command-line interface. Results contain personal data, so rows are written to files and never printed."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from carequeue.audits.parity import check_parity
from carequeue.jobs import all_jobs, parameters
from carequeue.session import build_session
from carequeue.settings import Settings
from carequeue.sources.csv_dumps import load_csv_dump, open_loads
from carequeue.sources.database import Database, Snapshot, open_snapshot
from carequeue.sources.export import FORMATS, export
from carequeue.sources.folding import (
    build_warehouse_from_relations,
    open_folded,
    read_mapping,
)
from carequeue.sources.manifests import DeliveryError
from carequeue.sources.receipt import INTACT, verify_delivery
from carequeue.sources.retention import retention_report
from carequeue.sources.schemas import SCHEMAS, SourceError
from carequeue.sources.warehouse import Warehouse
from carequeue.streaming.bookings import live_bookings, live_overdue_referrals
from carequeue.streaming.bundles import live_bundles
from carequeue.streaming.extract import (
    live_cohort,
    live_order_volume,
    live_unscheduled_orders,
)
from carequeue.streaming.live import read_source_stream

_SOURCE_READERS = {
    "parquet": Warehouse.from_folder,
    "orc": lambda spark, path: Warehouse.from_folder(spark, path, "orc"),
    "catalog": Warehouse.from_catalog,
    "snapshot": open_snapshot,
    "arranged": Warehouse.from_store,
    "csv-loads": open_loads,
    "folded": open_folded,
}

_LIVE_TABLES = {
    "cohort": live_cohort,
    "unscheduled_orders": live_unscheduled_orders,
    "order_volume": live_order_volume,
    "bookings": live_bookings,
    "overdue_referrals": live_overdue_referrals,
    "bundles": live_bundles,
}

# Maps each streaming input parameter of a live table to its source table.
_FEED_TABLES = {
    "referrals": "referral",
    "appointments": "sched_appt",
    "orders": "order_proc",
}


def _settings(options: argparse.Namespace) -> Settings:
    settings = Settings.from_file(options.settings) if options.settings else Settings()
    return (
        replace(settings, run_date=options.run_date) if options.run_date else settings
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if not options.source:
        raise SystemExit("--source is needed")
    return _SOURCE_READERS[options.source_kind](spark, options.source)


def _output_result(name: str, result: DataFrame, options: argparse.Namespace) -> None:
    if options.export:
        export(result, options.export, options.format)
        print(f"{name}: written to {options.export}")
    else:
        print(f"{name}: {result.count()} rows")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    if options.store and "output" not in parameters(job):
        raise SystemExit(
            f"{options.job} keeps nothing between runs; use --export for its result"
        )
    available_kwargs = {"settings": _settings(options), "output": options.store}
    spark = build_session(options.master)
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in parameters(job)
    }
    result = job(spark, _open_warehouse(spark, options), **job_kwargs)
    _output_result(options.job, result, options)


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    build_live_table = _LIVE_TABLES[options.table]
    param_names = parameters(build_live_table)
    source_tables = {
        name: table for name, table in _FEED_TABLES.items() if name in param_names
    }
    inputs = {
        name: read_source_stream(spark, table, f"{options.feeds}/{table}")
        for name, table in source_tables.items()
    }
    if "db" in param_names:
        inputs.update(db=_open_warehouse(spark, options), settings=_settings(options))
    table = build_live_table(**inputs, folder=options.store)
    _output_result(options.table, table.catch_up(), options)
    if options.every:
        table.start(options.every).awaitTermination()


def _load_csv(options: argparse.Namespace) -> None:
    result = load_csv_dump(
        build_session(options.master),
        options.table,
        options.dump,
        f"{options.store}/{options.table}",
    )
    print(
        f"{options.table}: {result.loaded.count()} records loaded, {result.rejected.count()} rejected"
    )


def _take_snapshot(options: argparse.Namespace) -> None:
    database = Database(
        **tomllib.loads(Path(options.connection).read_text(encoding="utf-8"))
    )
    Snapshot(build_session(options.master), database, options.store).take()
    print(f"snapshot complete in {options.store}")


def _compact_tables(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    relations = _SOURCE_READERS[options.source_kind](spark, options.source).as_stored
    build_warehouse_from_relations(
        spark, relations, read_mapping(options.mapping), options.store
    )
    print(f"tables folded into {options.store}")


def _run_parity_check(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    _output_result(
        "differences",
        check_parity(
            spark, options.old, _open_warehouse(spark, options), _settings(options)
        ),
        options,
    )


def _print_report(report: DataFrame) -> list[Row]:
    """Print a file-level report and return its rows. The report contains only metadata, never file contents."""
    rows = report.collect()
    for row in [report.columns, *rows]:
        print(*("" if value is None else value for value in row), sep="\t")
    return rows


def _verify(options: argparse.Namespace) -> None:
    parts = _print_report(
        verify_delivery(build_session(options.master), options.delivery)
    )
    if any(part.verdict != INTACT for part in parts):
        raise SystemExit("the delivery is not as it was sent")


def _report_retention(options: argparse.Namespace) -> None:
    _print_report(retention_report(build_session(options.master), options.store))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", help="the folder or catalog database that holds the source tables"
    )
    common_parser.add_argument(
        "--source-kind", choices=_SOURCE_READERS, default="parquet"
    )
    common_parser.add_argument("--settings", help="a TOML file of site settings")
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day to report on; today if not given",
    )
    common_parser.add_argument(
        "--export",
        help="a new folder for the result; without it, the rows are only counted",
    )
    common_parser.add_argument("--format", choices=FORMATS, default="parquet")

    parser = argparse.ArgumentParser(prog="carequeue", description=__doc__)
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="show all batch jobs").set_defaults(
        action=_list_jobs
    )

    run = commands.add_parser("run", parents=[common_parser], help="run a batch job")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "--store", help="the folder for the job's stages, lasting table or model"
    )
    run.set_defaults(action=_run_job)

    stream = commands.add_parser(
        "stream", parents=[common_parser], help="bring a live table up to date"
    )
    stream.add_argument("table", choices=_LIVE_TABLES)
    stream.add_argument(
        "--feeds",
        required=True,
        help="the folder with a subfolder of arriving files per source table",
    )
    stream.add_argument(
        "--store",
        required=True,
        help="the folder for the table and the stream's progress",
    )
    stream.add_argument(
        "--every", help="then keep running at this interval, such as '5 minutes'"
    )
    stream.set_defaults(action=_run_stream)

    load = commands.add_parser("load-csv", help="load a source table from a CSV dump")
    load.add_argument("table", choices=SCHEMAS)
    load.add_argument("dump")
    load.add_argument("--store", required=True, help="the folder for all loaded tables")
    load.set_defaults(action=_load_csv)

    snapshot = commands.add_parser(
        "snapshot", help="copy the source tables out of a database, or resume doing so"
    )
    snapshot.add_argument(
        "connection", help="a TOML file with the JDBC url and its properties"
    )
    snapshot.add_argument("--store", required=True, help="the folder for this snapshot")
    snapshot.set_defaults(action=_take_snapshot)

    fold = commands.add_parser(
        "fold", help="make the source tables out of a site's separate relations"
    )
    fold.add_argument(
        "mapping", help="a TOML file that says which relations make up each table"
    )
    fold.add_argument(
        "--source",
        required=True,
        help="the folder or catalog database that holds the relations",
    )
    fold.add_argument(
        "--source-kind", choices=("parquet", "orc", "catalog"), default="parquet"
    )
    fold.add_argument("--store", required=True, help="the folder for all folded tables")
    fold.set_defaults(action=_compact_tables)

    compare = commands.add_parser(
        "compare",
        parents=[common_parser],
        help="compare the worklist with an older tool's extract",
    )
    compare.add_argument("old", help="the Parquet files of that extract")
    compare.set_defaults(action=_run_parity_check)

    verify = commands.add_parser(
        "verify", help="check a received export against its manifest"
    )
    verify.add_argument("delivery", help="the folder with the files and their manifest")
    verify.set_defaults(action=_verify)

    retention = commands.add_parser(
        "retention", help="list every copy of staged data in a store, changing nothing"
    )
    retention.add_argument(
        "store", help="the folder of a staged extract or of single stages"
    )
    retention.set_defaults(action=_report_retention)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("carequeue").setLevel(logging.INFO)
    try:
        options.action(options)
    except SourceError as error:
        raise SystemExit(f"the sources cannot be used: {error}") from error
    except DeliveryError as error:
        raise SystemExit(f"the delivery is refused: {error}") from error
