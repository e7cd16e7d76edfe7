"""Load CSV records, maintain the trips table and run reports on Spark."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline import schemas
from meterline.catalog import QUERIES
from meterline.plans.copies import StoreCopies
from meterline.plans.layouts import LAYOUTS
from meterline.plans.tuning import compare_layouts
from meterline.records.errors import ExtractError, StageError, stage
from meterline.records.etl import (
    DEFAULT_ENVIRONMENT,
    compute_run_counts,
    log_run,
    run_etl,
)
from meterline.records.incremental import RecordStore
from meterline.records.reload import LatestRecords
from meterline.reports.listings import sorted_by_fare
from meterline.reports.queries import REPORT_YEAR, REPORT_ZONE
from meterline.session import build_session
from meterline.sources.csv_files import file_lines
from meterline.sources.csv_sources import CsvSource, NamedFiles, open_source
from meterline.sources.datasets import read_parquet, stream_parquet
from meterline.sources.scratch import temporary_folder
from meterline.sources.table import Load
from meterline.streaming.records import RecordLoader, RejectRateMonitor
from meterline.streaming.revenue import HourlyRevenue, LiveZoneRevenue
from meterline.streaming.trips import LatestTrips, start_append_stream
from meterline.trips.csv_export import export_trips, exported_lines
from meterline.trips.csv_import import import_trips
from meterline.trips.generator import generate_random_trips
from meterline.trips.store import TripStore

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

_LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")
_MAX_DISPLAY_ROWS = 50


def etl(spark: SparkSession, args: Arguments) -> None:
    """Validate CSV files into clean, reject and file tables, replacing those of the last run."""
    print(
        json.dumps(
            asdict(run_etl(spark, args.source, args.target, args.environment).counts)
        )
    )


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Like etl, but for exactly the named files; each missing or unreadable one is reported."""
    source = NamedFiles.at(spark, *args.files)
    print(json.dumps(asdict(run_etl(spark, source, args.target).counts)))


def load_new(spark: SparkSession, args: Arguments) -> None:
    """Add the CSV files that no earlier run has finished."""
    added = RecordStore(spark, args.target).load_new_files(
        _open_csv_source(spark, args)
    )
    if added:
        log_run(added, compute_run_counts(added))
    else:
        logger.info("There are no new files")


def reload(spark: SparkSession, args: Arguments) -> None:
    """Merge CSV files so that each path holds only its newest version's records."""
    LatestRecords(spark, args.target).merge(_open_csv_source(spark, args))


def generate(spark: SparkSession, args: Arguments) -> None:
    """Create a trip store and fill it with random trips."""
    trips = generate_random_trips(spark, args.rows, args.seed)
    TripStore(spark, args.target).create(trips, ids_are_unique=True)


def create(spark: SparkSession, args: Arguments) -> None:
    """Create a trip store from a Parquet table of trips."""
    TripStore(spark, args.target).create(_read_source(spark, args, schemas.TRIPS))


def append(spark: SparkSession, args: Arguments) -> None:
    """Insert trips without ids into a trip store, under consecutive serial ids."""
    with _open_store_with_sync(spark, args.target) as store:
        store.append(_read_source(spark, args, schemas.NEW_TRIPS), args.load)


def insert_batches(spark: SparkSession, args: Arguments) -> None:
    """Insert each batch of a feed into a trip store whole, or set it aside."""
    with _open_store_with_sync(spark, args.target) as store:
        outcomes = store.insert_batches(
            _read_source(spark, args, schemas.TRIP_FEED), args.load
        )
    outcomes.groupBy("outcome").count().show()


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge a feed of new trips and corrections into a trip store."""
    with _open_store_with_sync(spark, args.target) as store:
        store.upsert(_read_source(spark, args, schemas.TRIP_FEED), args.load)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of a trip store or of one copy, and print the paths left unused."""
    with _open_store_with_sync(spark, args.target) as store:
        table = StoreCopies(store)[args.layout].table if args.layout else store.table
        table.compact(args.after_version)
    print("\n".join(table.unused_paths()))


def create_copy(spark: SparkSession, args: Arguments) -> None:
    """Give a trip store a lasting arranged copy, unless it has that one."""
    print(
        json.dumps(
            {"changed": _open_store_copies(spark, args.target)[args.layout].create()}
        )
    )


def drop_copy(spark: SparkSession, args: Arguments) -> None:
    """Take an arranged copy of a trip store out of use, if there is one."""
    print(
        json.dumps(
            {"changed": _open_store_copies(spark, args.target)[args.layout].drop()}
        )
    )


def refresh_copies(spark: SparkSession, args: Arguments) -> None:
    """Bring the arranged copies of a trip store up to date, as after a stream or a stop."""
    _open_store_copies(spark, args.target).refresh()


def list_zone(spark: SparkSession, args: Arguments) -> None:
    """List one zone of a trip store from the highest fare down, from a copy if one is current."""
    _write_or_show(
        sorted_by_fare(_open_store_copies(spark, args.source).picked_up_at(args.zone)),
        args,
    )


def import_csv(spark: SparkSession, args: Arguments) -> None:
    """Read trip CSV files into a typed, keyed table, setting aside the lines that do not fit."""
    read_lines = exported_lines if args.multiline else file_lines
    with temporary_folder(spark, "import") as scratch:
        imported = import_trips(read_lines(spark, args.source, scratch), args.target)
    print(
        json.dumps(
            {"loaded": imported.trips.count(), "refused": imported.refused.count()}
        )
    )


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Write trips as CSV files, with a ten-row sample beside them."""
    print(
        json.dumps(asdict(export_trips(_load_trips(spark, args.source), args.target)))
    )


def tuning_report(spark: SparkSession, args: Arguments) -> None:
    """Time the frequent queries on every layout, and check that none changes a result."""
    compare_layouts(_load_trips(spark, args.source), args.year, args.zone).show(
        truncate=False
    )


def stream_records(spark: SparkSession, args: Arguments) -> None:
    """Validate and load CSV files as they land in a folder."""
    RecordLoader(spark, args.target).watch(
        args.source, args.interval
    ).awaitTermination()


def stream_reject_rates(spark: SparkSession, args: Arguments) -> None:
    """Keep the hourly share of skipped records current."""
    records = stream_parquet(spark, args.source, schemas.RAW_RECORDS)
    RejectRateMonitor(spark, args.target).start(
        records, args.interval
    ).awaitTermination()


def stream_append(spark: SparkSession, args: Arguments) -> None:
    """Insert arriving trips into a trip store."""
    store = TripStore(spark, args.target)
    trips = _stream_new_trips(spark, args)
    start_append_stream(store, trips, interval=args.interval).awaitTermination()


def stream_upsert(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of each fed trip's newest version current."""
    feed = stream_parquet(spark, args.source, schemas.TRIP_FEED)
    LatestTrips(spark, args.target).start(feed, args.interval).awaitTermination()


def stream_zone_revenue(spark: SparkSession, args: Arguments) -> None:
    """Keep the revenue of each zone current, starting from stored trips."""
    stored = _load_trips(spark, args.stored)
    trips = _stream_new_trips(spark, args)
    LiveZoneRevenue(spark, args.target).start(
        stored, trips, args.interval
    ).awaitTermination()


def stream_hourly_revenue(spark: SparkSession, args: Arguments) -> None:
    """Keep the revenue of each pickup hour and zone current."""
    trips = _stream_new_trips(spark, args)
    HourlyRevenue(spark, args.target).start(trips, args.interval).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder, and store its result or show the first rows."""
    _write_or_show(QUERIES[args.name](spark, args.source), args)


@contextmanager
def _open_store_with_sync(spark: SparkSession, path: str) -> Iterator[TripStore]:
    """A trip store whose arranged copies follow what the block does to it."""
    store = TripStore(spark, path)
    yield store
    StoreCopies(store).refresh()


def _open_store_copies(spark: SparkSession, path: str) -> StoreCopies:
    store = TripStore(spark, path)
    if not store.exists():
        raise ExtractError(f"{path} holds no trip store")
    return StoreCopies(store)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _open_csv_source(spark: SparkSession, args: Arguments) -> CsvSource:
    with stage(ExtractError):
        return open_source(spark, args.source)


def _read_source(spark: SparkSession, args: Arguments, schema: StructType) -> DataFrame:
    return read_parquet(spark, [args.source], schema)


def _stream_new_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_parquet(spark, args.source, schemas.NEW_TRIPS)


def _load_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips of a trip store or of a plain Parquet table."""
    store = TripStore(spark, path)
    return (
        store.read() if store.exists() else read_parquet(spark, [path], schemas.TRIPS)
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named after its function."""
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--log-level",
        type=str.upper,
        choices=_LOG_LEVELS,
        default=os.getenv("LOG_LEVEL", "INFO"),
    )
    parser.add_argument("--log-file", help="also append the log to this file")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def command(
        job: Job, paths: Sequence[str] = ("source", "target")
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        return options

    options, source = command(etl, ["target"]), os.getenv("DATA_FILEPATH")
    options.add_argument(
        "--source", metavar="PATH", default=source, required=not source
    )
    options.add_argument(
        "--environment", default=os.getenv("PIPELINE_ENV", DEFAULT_ENVIRONMENT)
    )
    command(load_files, ["target"]).add_argument("files", nargs="+", metavar="FILE")
    for job in (load_new, reload, create, export_csv):
        command(job)
    options = command(generate, ["target"])
    options.add_argument("--rows", type=int, default=500_000)
    options.add_argument("--seed", type=int, default=0)
    for job in (append, insert_batches, upsert):
        command(job).add_argument(
            "--load", type=Load, help="a name that makes a rerun harmless"
        )
    options = command(compact, ["target"])
    options.add_argument("--after-version", type=int, default=0)
    options.add_argument("--layout", choices=LAYOUTS, help="compact this copy instead")
    for job in (create_copy, drop_copy):
        command(job, ["target"]).add_argument("layout", choices=LAYOUTS)
    command(refresh_copies, ["target"])
    options = command(list_zone, ["source"])
    options.add_argument("--zone", default=REPORT_ZONE)
    options.add_argument("--output", metavar="PATH", help="a new folder for the result")
    command(import_csv).add_argument(
        "--multiline", action="store_true", help="let quoted text span LF-ended lines"
    )
    options = command(tuning_report, ["source"])
    options.add_argument("--year", type=int, default=REPORT_YEAR)
    options.add_argument("--zone", default=REPORT_ZONE)
    streams = (stream_records, stream_reject_rates, stream_append, stream_upsert)
    for job in (*streams, stream_hourly_revenue, stream_zone_revenue):
        options = command(job)
        options.add_argument(
            "--interval", help="such as '1 minute'; else catch up and end"
        )
        if job is stream_zone_revenue:
            options.add_argument("--stored", required=True, metavar="PATH")
    options = command(query, ["source"])
    options.add_argument("name", choices=QUERIES, metavar="name")
    options.add_argument("--output", metavar="PATH", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, function in QUERIES.items():
            print(f"{name:30}{function.__doc__}")
        return 0
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("meterline").setLevel(args.log_level)
    try:
        args.job(
            SparkSession.getActiveSession() or build_session(master=args.master), args
        )
    except StageError as error:
        logger.error("%s", error)
        return 1
    return 0
