"""The command line. Every command exits with 1 when its work fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom import defaults, schemas
from orderloom.errors import ConfigurationError, KeyViolationError, OrderloomError
from orderloom.filesystem import join_path, escape_glob
from orderloom.functions.dates import validate_month
from orderloom.jobs import JOBS
from orderloom.plans.reports import latest_month
from orderloom.reports.dashboard import Dashboard
from orderloom.reports.management import warehouse_report, write_warehouse_report
from orderloom.session import build_session
from orderloom.sources.inputs import Inputs
from orderloom.sources.jdbc import Database
from orderloom.warehouse.build import ProcessedFolder, build_star_schema
from orderloom.warehouse.catalog import Warehouse
from orderloom.warehouse.database import publish_warehouse
from orderloom.warehouse.load import FAILED, load_processed, load_report
from orderloom.warehouse.refresh import headline_figures, refresh_warehouse

_PREVIEW_ROWS = 30


def _show(frame: DataFrame) -> None:
    frame.show(_PREVIEW_ROWS, truncate=60)


def _write_report(warehouse: Warehouse, output: str, month: str | None) -> None:
    report = write_warehouse_report(warehouse, output, month)
    _show(report.orderBy(report.section.desc(), "position"))
    if month := month or latest_month(report):
        _show(headline_figures(warehouse, month))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the nine raw inputs into 18 processed CSV tables."""
    _show(build_star_schema(spark, args.input, args.processed))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the processed tables' keys and load them into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    processed = ProcessedFolder(spark, args.processed)
    loads = load_processed(
        warehouse, processed, quarantine=args.quarantine, resume=args.resume
    )
    _show(load_report(warehouse, loads))
    for load in loads:
        if load.status == FAILED:
            raise KeyViolationError(
                f"{load.violating_rows} rows of {load.table_name} break a key"
            )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a month's management report from the warehouse."""
    _write_report(Warehouse(spark, args.warehouse), args.output, args.month)


def _figures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a month's trend, best sellers and best products from the warehouse; write nothing."""
    warehouse = Warehouse(spark, args.warehouse)
    month = args.month or latest_month(warehouse.read(schemas.MONTHLY_KPIS))
    if month is None:
        raise ConfigurationError(
            f"The warehouse in {warehouse.folder} has no month to report"
        )
    report = warehouse_report(
        spark, warehouse, None, month, args.trend_months, args.ranking_size
    )
    rows = args.trend_months + 2 * args.ranking_size
    report.orderBy(report.section.desc(), "position").show(rows, truncate=False)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the six dashboard datasets from the warehouse."""
    dashboard = Dashboard(spark, args.output)
    dashboard.publish(Warehouse(spark, args.warehouse))
    _show(dashboard.control_totals())


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the warehouse's tables and show its first rows."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.completed_load()
    warehouse.register()
    spark.catalog.setCurrentDatabase(warehouse.database)
    _show(spark.sql(args.query))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the warehouse's twelve tables to a relational database, with keys and indexes."""
    publish_warehouse(Warehouse(spark, args.warehouse), Database.at(args.jdbc_url))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, load with orphans set aside, and write the management report."""
    warehouse = refresh_warehouse(spark, args.input, args.output)
    _write_report(warehouse, join_path(args.output, "reports"), args.month)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on raw inputs and store its result under OUTPUT/results."""
    job = JOBS[args.job]
    accepted = list(inspect.signature(job).parameters)[2:]
    parameters = {name: _parse_parameter_value(text) for name, text in args.set}
    if unknown := sorted(set(parameters) - set(accepted)):
        raise ConfigurationError(f"{args.job} has no parameter {', '.join(unknown)}")
    if "output" in accepted:
        parameters["output"] = args.output
    result = job(spark, Inputs.from_folder(spark, args.input), **parameters)
    path = join_path(args.output, "results", args.job)
    result.write.parquet(path, mode="overwrite")
    _show(spark.read.parquet(escape_glob(path)))


def _parse_parameter_value(text: str) -> object:
    """Numbers, booleans and lists are written as JSON; anything else is text."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    repeated = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    month = {"help": "YYYY-MM; by default the latest with orders"}

    def command(handler, *folders: str) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        sub.add_argument("--conf", help="a Spark setting", **repeated)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return sub

    command(_build, "input", "processed")
    load = command(_load, "processed", "warehouse")
    load.add_argument(
        "--quarantine", action="store_true", help="set orphans aside, do not fail"
    )
    load.add_argument(
        "--resume", action="store_true", help="keep what a stopped load finished"
    )
    load.add_argument(
        "--database", help="the catalog database to register the tables in"
    )
    command(_report, "warehouse", "output").add_argument("--month", **month)
    figures = command(_figures, "warehouse")
    figures.add_argument("--month", **month)
    figures.add_argument("--trend-months", type=int, default=defaults.TREND_MONTHS)
    figures.add_argument("--ranking-size", type=int, default=defaults.RANKING_SIZE)
    command(_dashboard, "warehouse", "output")
    command(_sql, "warehouse").add_argument("query", metavar="QUERY")
    command(_publish, "warehouse").add_argument("--jdbc-url", required=True)
    command(_refresh, "input", "output").add_argument("--month", **month)
    run = command(_run, "input", "output")
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `orderloom jobs`"
    )
    run.add_argument("--set", help="a parameter of the job", **repeated)
    commands.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        handler=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.handler is None:
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        if getattr(args, "month", None) is not None:
            validate_month(args.month)
        args.handler(build_session(dict(args.conf)), args)
    except OrderloomError as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0
