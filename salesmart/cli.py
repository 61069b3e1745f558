"""Command-line interface with one subcommand per job. Failed jobs exit with status 1."""

from __future__ import annotations

import inspect
import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import refresh
from salesmart.plans.cleanup import clean_labels
from salesmart.plans.consolidate import consolidate, restore_star, wide_export
from salesmart.plans.end_to_end import feeds_to_report, raw_to_report
from salesmart.plans.load import DeliveryRejected, load_strict, load_with_quarantine
from salesmart.plans.mirror import mirror_star
from salesmart.plans.monthly_wide import MonthlyWide
from salesmart.plans.report import kpi_briefing, publish_report
from salesmart.registry import discover_queries
from salesmart.schema import CUSTOMER_FEED, SALE_FEED
from salesmart.session import build_session
from salesmart.sources.csv_files import MissingColumnsError
from salesmart.sources.delivery import Delivery
from salesmart.sources.jdbc import Database
from salesmart.sources.tables import StarSchemaSource, TableFolder
from salesmart.sources.versioned import VersionedTable
from salesmart.sources.warehouse import Warehouse, WarehouseError
from salesmart.streaming.hourly_revenue import HourlyRevenue
from salesmart.streaming.job import read_sale_stream
from salesmart.streaming.leaderboard import WeeklyLeaderboard
from salesmart.streaming.monthly_trend import MonthlyTrend
from salesmart.streaming.quality_monitor import QualityMonitor
from salesmart.streaming.quick_voids import QuickVoids
from salesmart.streaming.visits import CustomerVisits
from salesmart.streaming.wide_append import WideAppend

log = logging.getLogger(__name__)

# Database credentials come from the environment, which keeps them out of process listings.
_CREDENTIAL_VARIABLES = {
    "user": "SALESMART_DB_USER",
    "password": "SALESMART_DB_PASSWORD",
}

_STAR_STREAMS = {
    "wide-append": WideAppend,
    "monthly-trend": MonthlyTrend,
    "hourly-revenue": HourlyRevenue,
    "quality-monitor": QualityMonitor,
}
_FEED_STREAMS = {
    "leaderboard": WeeklyLeaderboard,
    "visits": CustomerVisits,
    "quick-voids": QuickVoids,
}
_MAX_DISPLAY_ROWS = 100
_TABLES_HELP = "a warehouse's folder, or a folder of <table>.parquet"


class UsageError(ValueError):
    """Raised when an option required by the job is missing."""


# Errors with self-explanatory messages, logged without a stack trace.
_USER_FACING_ERRORS = (
    DeliveryRejected,
    FileNotFoundError,
    MissingColumnsError,
    UsageError,
    WarehouseError,
)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.create(spark, args.name, args.warehouse)


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(
        spark, args.jdbc, credentials, args.connections, spanish=args.spanish_database
    )


def _resolve_source(spark: SparkSession, args: Namespace) -> StarSchemaSource:
    if args.tables:
        return TableFolder(spark, args.tables)
    if args.jdbc:
        return _open_database(spark, args)
    raise UsageError("This job needs --warehouse, --tables or --jdbc")


def _read_feeds(spark: SparkSession, args: Namespace) -> list[DataFrame | None]:
    return [
        spark.read.schema(schema).parquet(path) if path else None
        for path, schema in (
            (args.sale_feed, SALE_FEED),
            (args.customer_feed, CUSTOMER_FEED),
        )
    ]


def run_create(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse and its five tables if they do not exist."""
    _create_warehouse(spark, args).describe().orderBy("table_name", "position").show(
        _MAX_DISPLAY_ROWS
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse tables with the data from a CSV delivery."""
    warehouse = _create_warehouse(spark, args)
    delivery = Delivery(spark, args.delivery)
    if args.quarantine or args.resume:
        load_with_quarantine(delivery, warehouse, resume=args.resume)
    else:
        load_strict(delivery, warehouse)
    warehouse.row_counts().show()


def run_consolidate(spark: SparkSession, args: Namespace) -> None:
    """Denormalize the star schema to CSV, log data quality warnings and print the output path."""
    consolidate(_resolve_source(spark, args), args.output, args.spanish)
    print(wide_export(spark, args.output).location.path)


def run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the warehouse tables from a consolidated CSV."""
    warehouse = _create_warehouse(spark, args)
    restore_star(args.consolidated, warehouse)
    warehouse.row_counts().show()


def run_clean_labels(spark: SparkSession, args: Namespace) -> None:
    """Normalize labels that differ only in case, padding or Unicode form, and show the changes."""
    label_mapping_df = clean_labels(_create_warehouse(spark, args))
    label_mapping_df.filter("spelling <> standard_label").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def run_briefing(spark: SparkSession, args: Namespace) -> None:
    """Print the headline KPIs, yearly totals, rankings and breakdowns."""
    for section, section_df in kpi_briefing(spark, args.consolidated, args.top).items():
        print(section)
        section_df.show(max(args.top, _MAX_DISPLAY_ROWS), truncate=False)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the nine tables of the executive report and print the output path."""
    report = publish_report(
        spark, args.consolidated, args.output, args.top, args.spanish
    )
    print(report.location.path)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: create, load with quarantine, consolidate and report."""
    report = raw_to_report(
        Delivery(spark, args.delivery), args.name, args.output, args.spanish
    )
    print(report.location.path)


def run_mirror(spark: SparkSession, args: Namespace) -> None:
    """Copy the star schema tables from a folder into the database at --jdbc."""
    if not (args.jdbc and args.tables):
        raise UsageError("This job needs --jdbc and either --warehouse or --tables")
    mirror_star(TableFolder(spark, args.tables).extract(), _open_database(spark, args))


def run_apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge the customer and sale feeds into the warehouse."""
    warehouse = _create_warehouse(spark, args)
    wide_table = MonthlyWide(spark, args.wide) if args.wide else None
    refresh.apply_changes(warehouse, *_read_feeds(spark, args), wide_table)


def run_update(spark: SparkSession, args: Namespace) -> None:
    """Merge the feeds, update the wide table and its CSV, and publish a new report."""
    warehouse = _create_warehouse(spark, args)
    report = feeds_to_report(
        warehouse, args.output, *_read_feeds(spark, args), args.spanish
    )
    print(report.location.path)


def run_rebuild_wide(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the monthly wide table using the current dimension values."""
    MonthlyWide(spark, args.wide).rebuild(_resolve_source(spark, args).extract())


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream sale events from a folder, continuously or until all available files are processed."""
    if args.job in _FEED_STREAMS:
        job = _FEED_STREAMS[args.job](spark, args.output)
    elif args.tables:
        job = _STAR_STREAMS[args.job](
            spark, args.output, TableFolder(spark, args.tables)
        )
    else:
        raise UsageError(f"{args.job} needs --warehouse or --tables")
    events_df = read_sale_stream(spark, args.inbox, args.files_per_batch)
    job.start(events_df, args.interval).awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query, and show or save its result."""
    result_df = discover_queries()[args.query](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def run_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that a table, or the output of consolidate, no longer uses."""
    export = wide_export(spark, args.table)
    for path in (
        export if export.exists() else VersionedTable(spark, args.table)
    ).obsolete_paths():
        print(path)


def _list_queries() -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _add_name_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--name", default="sales", help="the warehouse's name in the catalog"
    )


def _add_warehouse_options(command: ArgumentParser) -> None:
    _add_name_option(command)
    command.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _add_tables_option(command: ArgumentParser) -> None:
    command.add_argument("--tables", "--warehouse", help=_TABLES_HELP)


def _add_source_options(command: ArgumentParser) -> None:
    _add_tables_option(command)
    command.add_argument(
        "--jdbc", metavar="URL", help="a database with the star's tables"
    )
    command.add_argument(
        "--connections", type=int, default=8, help="connections for each table"
    )
    command.add_argument(
        "--spanish-database",
        action="store_true",
        help="the database uses the Spanish names",
    )


def _add_delivery_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--delivery", required=True, help="the folder with the five CSV files"
    )


def _add_feed_options(command: ArgumentParser) -> None:
    command.add_argument("--sale-feed", help="Parquet files of sale events")
    command.add_argument("--customer-feed", help="Parquet files of customer events")


def _add_consolidated_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--consolidated", required=True, help="the output of consolidate"
    )


def _add_csv_output_options(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="the folder to write to")
    command.add_argument("--spanish", action="store_true", help="write Spanish headers")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description="Sales analytics on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *shared_options: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in shared_options:
            add_options(subparser)
        return subparser

    add_command("create", run_create, _add_warehouse_options)

    load_parser = add_command(
        "load", run_load, _add_warehouse_options, _add_delivery_option
    )
    load_parser.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and go on"
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="finish a stopped --quarantine load"
    )

    add_command(
        "consolidate", run_consolidate, _add_source_options, _add_csv_output_options
    )

    briefing_parser = add_command("briefing", run_briefing, _add_consolidated_option)
    briefing_parser.add_argument(
        "--top", type=int, default=5, help="the length of the rankings"
    )

    report_parser = add_command(
        "report", run_report, _add_consolidated_option, _add_csv_output_options
    )
    report_parser.add_argument(
        "--top", type=int, default=10, help="the length of the rankings"
    )

    add_command(
        "all", run_all, _add_name_option, _add_delivery_option, _add_csv_output_options
    )
    add_command(
        "update",
        run_update,
        _add_warehouse_options,
        _add_feed_options,
        _add_csv_output_options,
    )
    add_command(
        "restore", run_restore, _add_warehouse_options, _add_consolidated_option
    )
    add_command("clean-labels", run_clean_labels, _add_warehouse_options)
    add_command("mirror", run_mirror, _add_source_options)

    changes_parser = add_command(
        "apply-changes", run_apply_changes, _add_warehouse_options, _add_feed_options
    )
    changes_parser.add_argument(
        "--wide", help="a monthly wide table to keep current as well"
    )

    rebuild_parser = add_command("rebuild-wide", run_rebuild_wide, _add_source_options)
    rebuild_parser.add_argument(
        "--wide", required=True, help="the monthly wide table's folder"
    )

    stream_parser = add_command("stream", run_stream, _add_tables_option)
    stream_parser.add_argument("job", choices=[*_STAR_STREAMS, *_FEED_STREAMS])
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which event files appear"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for checkpoint and tables"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every, say, '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "query", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--tables", "--warehouse", required=True, help=_TABLES_HELP
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")

    obsolete_parser = add_command("obsolete", run_obsolete)
    obsolete_parser.add_argument(
        "table", help="a table's folder, such as <warehouse>/fact_sales"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        args.run(build_session(args.master), args)
    except _USER_FACING_ERRORS as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished in %.0f s", args.command, time.monotonic() - start_time)
    return 0
