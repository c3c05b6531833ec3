"""Build, maintain, validate and query a data lake of ride events.

Commands print the first rows of their result, or write the full result to --out. The exit code is
1 if the result has a FAIL status, so schedulers can detect it, and 2 if a table is missing.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.columns import single_row_dataframe
from curblake.operators.arrivals import compute_delay_histogram
from curblake.operators.landing import parse_events_strict
from curblake.operators.storage import TEST_DATE, audit_file_sizes
from curblake.operators.trips import (
    SOURCE_YEAR,
    assign_drivers,
    filter_by_pickup_year,
    sample_per_source,
)
from curblake.plans import builds, checks, compaction
from curblake.plans.bronze import land_with_delivery_faults, load_bronze
from curblake.plans.gold import build_gold, gold_views, read_dashboard
from curblake.plans.lake import SILVER_SORT_COLUMNS, Lake
from curblake.plans.queue_folder import land_folder
from curblake.plans.rollback import rollback_ingest_day
from curblake.plans.silver import build_silver, load_ingest_days, repair_silver
from curblake.queries.catalog import all_queries
from curblake.session import build_session, local_session
from curblake.sources.inputs import stream_files
from curblake.sources.landed import read_landed_files
from curblake.sources.queue import export_queue, scan_queue_files
from curblake.sources.scratch import materialize
from curblake.sources.table import Table
from curblake.sources.trips import read_trip_sources
from curblake.sources.zones import read_zone_csv
from curblake.streaming.layers import stream_queue_folder, stream_through_layers
from curblake.streaming.unpaid import unpaid_view

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

ARGUMENTS = {
    "lake": {"help": "root folder of the lake"},
    "table": {"help": "folder of a silver table"},
    "target": {"help": "folder to write to"},
    "statement": {
        "help": "Spark SQL over bronze, silver, daily_metrics, fact_trips and so on"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of the input tables"},
    "day": {"type": date.fromisoformat, "help": "an arrival day"},
    "--into": {"help": "write to this new folder and leave the table as it is"},
    "--model": {"help": "a new folder in which a query that trains a model saves it"},
    "--trips-root": {
        "help": "the folder of all trip files; ids then depend only on paths below it"
    },
    "--trips": {
        "nargs": "+",
        "required": True,
        "help": "monthly Parquet files of trip records",
    },
    "--year": {
        "type": int,
        "default": SOURCE_YEAR,
        "help": "the year of the pickups to take",
    },
    "--sample": {"type": int, "help": "take this many trips from each monthly file"},
    "--drivers": {"help": "Parquet table of the drivers to assign to the trips"},
    "--queue": {"required": True, "help": "folder with .jsonl files at any depth"},
    "--bronze": {
        "required": True,
        "help": "folder of ingest_date=... folders of Parquet files",
    },
    "--time-column": {
        "default": "event_timestamp",
        "help": "the files' name for the event time",
    },
    "--lines": {"required": True, "help": "Parquet table of received queue lines"},
    "--zones": {"required": True, "help": "CSV file of the zones"},
    "--first": {"type": date.fromisoformat, "help": "first arrival day"},
    "--last": {"type": date.fromisoformat, "help": "last arrival day"},
    "--date": {
        "type": date.fromisoformat,
        "default": TEST_DATE,
        "help": "the day to read",
    },
    "--layers": {
        "nargs": "+",
        "choices": list(checks.LAYER_TOTALS),
        "default": ["silver"],
    },
    "--manifest": {"help": "a JSON file of totals to use instead of the lake's own"},
    "--strict": {"action": "store_true", "help": "stop at a malformed payload value"},
    "--every": {"help": 'keep running at this interval, such as "1 minute"'},
}


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the whole lake from trip records and reconcile it."""
    return builds.build_from_trips(Lake(spark, args.lake), _sample_trips(spark, args))


def enqueue(spark: SparkSession, args: Namespace) -> None:
    """Generate only the manifest and the JSON Lines queue from trip records."""
    builds.enqueue_trips(Lake(spark, args.lake), _sample_trips(spark, args))


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new JSON Lines files from a queue directory into bronze and quarantine bad lines."""
    return single_row_dataframe(
        spark, **land_folder(Lake(spark, args.lake), args.queue)._asdict()
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream new JSON Lines files from a queue directory through all layers."""
    lake = Lake(spark, args.lake)
    process_batch = partial(builds.advance, views=[unpaid_view(lake)])
    stream_queue_folder(lake, args.queue, process_batch, args.every).awaitTermination()


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back one ingest date from bronze, silver and gold."""
    rollback_ingest_day(Lake(spark, args.lake), args.day)


def rehearse(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze from JSON Lines, simulating late, duplicate and out-of-order events."""
    lines = scan_queue_files(spark, args.queue, gzipped_too=True)
    land_with_delivery_faults(Lake(spark, args.lake), parse_events_strict(lines))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze with a copy of the events ingested by another tool."""
    load_bronze(
        Lake(spark, args.lake), read_landed_files(spark, args.bronze, args.time_column)
    )


def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from bronze."""
    lake = Lake(spark, args.lake)
    build_silver(lake.silver, lake.bronze.recover().existing().read())


def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both gold tables from silver."""
    lake = Lake(spark, args.lake)
    build_gold(lake, args.strict)


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the queue backlog, rebuild silver and gold, and reconcile against the source."""
    lines = spark.read.schema(schemas.QUEUE_LINES).parquet(args.lines)
    return builds.catch_up(Lake(spark, args.lake), lines, _trips(spark, args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream new files of queue lines through all layers, updating each incrementally."""
    lake = Lake(spark, args.lake)
    lines = stream_files(spark, args.lines, schemas.QUEUE_LINES)
    stream_through_layers(
        lake, lines, [unpaid_view(lake)], args.every
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge a range of bronze ingest dates into silver and gold."""
    lake = Lake(spark, args.lake)
    bronze = lake.bronze.recover().existing().read()
    load_ingest_days(lake.silver, bronze, args.first, args.last, gold_views(lake))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fragmented date partitions of a silver table."""
    if args.into:
        compaction.compact_into(_open_silver_table(spark, args), args.into)
    else:
        compaction.compact(_open_silver_table(spark, args))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of a silver table with each event in its correct date partition."""
    table = _open_silver_table(spark, args)
    repair_silver(table.read(file_name=F.col("_metadata.file_name")), args.target)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export silver events as JSON Lines for replay, keeping each trip in a single file."""
    export_queue(Lake(spark, args.lake).silver.existing().read(), args.target)


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the number and size of the data files in each layer."""
    return audit_file_sizes(Lake(spark, args.lake).listing())


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit a silver table for rows in the wrong partition, small files and single-day reads."""
    return checks.audit_silver(spark, args.table, args.date, args.time_column)


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the lake's trip and revenue totals against its manifest."""
    return checks.reconcile_lake(Lake(spark, args.lake), args.layers, args.manifest)


def lateness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a histogram of arrival delays for silver events."""
    return compute_delay_histogram(Lake(spark, args.lake).silver.existing().read())


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute all dashboard metrics from the stored gold tables."""
    return read_dashboard(Lake(spark, args.lake), read_zone_csv(spark, args.zones))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on the lake's tables."""
    Lake(spark, args.lake).register_tables()
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    options = {"model_path": args.model} if args.model else {}
    return all_queries()[args.name](spark, args.data, **options)


COMMANDS: dict[Command, Sequence[str]] = {
    build: ["lake", "--trips", "--trips-root", "--year", "--sample", "--drivers"],
    enqueue: ["lake", "--trips", "--trips-root", "--year", "--sample", "--drivers"],
    land: ["lake", "--queue"],
    follow: ["lake", "--queue", "--every"],
    withdraw: ["lake", "day"],
    rehearse: ["lake", "--queue"],
    adopt: ["lake", "--bronze", "--time-column"],
    silver: ["lake"],
    gold: ["lake", "--strict"],
    catch_up: ["lake", "--lines", "--trips", "--trips-root", "--year"],
    stream: ["lake", "--lines", "--every"],
    backfill: ["lake", "--first", "--last"],
    compact: ["table", "--into"],
    repair: ["table", "target"],
    export: ["lake", "target"],
    files: ["lake"],
    audit: ["table", "--date", "--time-column"],
    reconcile: ["lake", "--layers", "--manifest"],
    lateness: ["lake"],
    dashboard: ["lake", "--zones"],
    sql: ["lake", "statement"],
    query: ["name", "data", "--model"],
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments, setting ``command`` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(prog="curblake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--out", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=200, help="how many rows to print"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> int:
    """Execute a parsed command and return its exit code."""
    try:
        result = args.command(spark, args)
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 2
    if result is None:
        return 0
    status_columns = [F.col(name) for name in result.columns if name.endswith("status")]
    if args.out:
        result.write.parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        # Cache check results so that evaluating their status does not recompute them.
        result = result.cache() if status_columns else result
        result.show(args.show, truncate=False)
    return int(not result.filter(F.lit("FAIL").isin(status_columns)).isEmpty())


def main(argv: Sequence[str] | None = None) -> int:
    """Run the ``curblake`` CLI."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curblake").setLevel(logging.INFO)
    return run(local_session(args.local) if args.local else build_session(), args)


def _trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return filter_by_pickup_year(
        read_trip_sources(spark, args.trips, args.trips_root), args.year
    )


def _sample_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    trips = _trips(spark, args)
    if args.sample:
        trips = materialize(sample_per_source(trips, args.sample))
    if args.drivers:
        trips = assign_drivers(
            trips, spark.read.schema(schemas.DRIVERS).parquet(args.drivers)
        )
    return trips


def _open_silver_table(spark: SparkSession, args: Namespace) -> Table:
    return Table.open(spark, args.table, "event_date", SILVER_SORT_COLUMNS)
