"""Command-line interface for running a full job or a single stage from a scheduler."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import zone_date
from strata.plans import LOAD_ZONE
from strata.plans.bikes import job as bikes
from strata.plans.bikes import queries as bike_queries
from strata.plans.bikes.feeds import BIKES
from strata.plans.brewery import job as brewery
from strata.plans.brewery import queries as brewery_queries
from strata.plans.catalog import job as catalog
from strata.plans.catalog import queries as catalog_queries
from strata.plans.catalog.endpoints import CATALOG
from strata.plans.housekeeping import queries as housekeeping_queries
from strata.plans.housekeeping.compaction import compact
from strata.plans.housekeeping.inventory import build_inventory
from strata.plans.housekeeping.retention import Archive, read_landed_rows
from strata.plans.shop import job as shop
from strata.plans.shop import queries as shop_queries
from strata.plans.shop.audit import audit_layers
from strata.plans.shop.tables import ORDERS, TABLES
from strata.runtime import build_session, cached, transient_scratch
from strata.sources.envelopes import Provider
from strata.sources.landing import find_empty_files, read_landed_files
from strata.sources.warehouse import NUM_KEY_BUCKETS, LAYERS, Warehouse
from strata.streaming import queries as stream_queries
from strata.streaming.bikes import FeedIngest, FeedUptime, StationHours, StationsNow
from strata.streaming.orders import DeliveryBands
from strata.streaming.runner import consume_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

QUERY_MODULES = (
    bike_queries,
    brewery_queries,
    catalog_queries,
    shop_queries,
    housekeeping_queries,
    stream_queries,
)

QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

HISTORY_JOBS = {
    "bikes": bikes.BikeJob,
    "brewery": brewery.BreweryJob,
    "catalog": catalog.CatalogJob,
}
BIKE_STREAMS = {
    "ingest": FeedIngest,
    "stations": StationsNow,
    "hours": StationHours,
    "uptime": FeedUptime,
}

# Partition columns encoded in the subdirectories of each landing directory.
BIKE_PARTITION_COLUMNS = ("feed", "area")
CATALOG_PARTITION_COLUMNS = ("endpoint",)

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Unknown names are rejected before a session is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command in ("bikes", "catalog") and bool(args.stage) != bool(args.feed):
        parser.error("a single stage needs both the stage and what to run it for")
    if args.command == "shop" and (args.stage in ("silver", "gold")) != bool(
        args.table
    ):
        parser.error("--table goes with --stage silver or gold, and only with those")
    if (
        "reads_landing" in args
        and args.stage in (None, args.reads_landing)
        and not args.landing
    ):
        parser.error(
            f"--landing is needed for a whole run and for the {args.reads_landing} stage"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    spark = spark or build_session(f"strata {args.command}")
    with transient_scratch(spark):
        args.run(spark, args)


def run_bikes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take newly landed bike-share files through bronze, silver and gold."""
    job = bikes.BikeJob(_get_warehouse(spark, args))
    if args.stage in (None, "bronze"):
        _load_new_files(job, BIKES, BIKE_PARTITION_COLUMNS, args)
    if args.stage is None:
        job.advance()
    elif args.stage != "bronze":
        job.run_stage(args.stage, args.feed)


def run_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take newly landed catalogue files through bronze and silver."""
    job = catalog.CatalogJob(_get_warehouse(spark, args))
    if args.stage in (None, "bronze"):
        _load_new_files(job, CATALOG, CATALOG_PARTITION_COLUMNS, args)
    if args.stage is None:
        job.advance(args.number or job.next_run())
    elif args.stage != "bronze":
        job.run_stage(args.stage, args.feed, run=args.number or job.next_run())


def run_brewery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check, clean and store landed brewery listings, and count them by country and type."""
    job = brewery.BreweryJob(_get_warehouse(spark, args))
    if args.stage:
        job.run_stage(args.stage, args.date or _get_current_date(spark), args.landing)
    else:
        job.run(args.landing, until=args.date)


def run_shop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the shop's CSV extracts through bronze, silver and gold."""
    job = shop.ShopJob(
        _get_warehouse(spark, args), args.date or _get_current_date(spark)
    )
    if args.stage:
        job.run_stage(args.stage, args.table, args.landing)
    else:
        job.run(args.landing)


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a job's tables in line with all the history that the warehouse holds, or restore lost ones from it."""
    HISTORY_JOBS[args.name](_get_warehouse(spark, args)).backfill()


def stream_bikes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the stream of landed bike-share files."""
    files_df = read_landed_files(
        spark, args.landing, BIKE_PARTITION_COLUMNS, stream=True
    )
    stream = BIKE_STREAMS[args.name](_get_warehouse(spark, args))
    if isinstance(stream, FeedIngest):
        stream.run(
            files_df,
            args.every,
            missed=lambda: find_empty_files(
                spark, args.landing, BIKE_PARTITION_COLUMNS
            ),
        )
    else:
        stream.run(files_df, args.every)


def stream_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the orders per punctuality band current from the growing table of order loads."""
    DeliveryBands(_get_warehouse(spark, args)).run(
        ORDERS.input.read_stream(spark, args.data), args.every
    )


def run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add landed files to the archive and expire its old ones."""
    archive = Archive(_get_warehouse(spark, args))
    archive.add(read_landed_rows(spark, args.data))
    archive.expire(args.date or _get_current_date(spark)).groupBy(
        "source", "expired"
    ).count().orderBy("source", "expired").show()


def run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Account for the shop's orders and payments from bronze to gold, and fail if the layers disagree."""
    audit_layers(_get_warehouse(spark, args)).read().orderBy(
        "table_name", "fate"
    ).show()


def run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the closed days of a table that is partitioned by day."""
    _show_all(
        compact(
            _get_warehouse(spark, args).table(args.layer, args.table),
            args.date or _get_current_date(spark),
        )
    )


def show_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the warehouse's tables for SQL and list them."""
    _show_all(build_inventory(_get_warehouse(spark, args), args.prefix))


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over the raw tables; show its first rows, or write all of them."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _load_new_files(
    job: bikes.BikeJob | catalog.CatalogJob,
    provider: Provider,
    partition_cols: Sequence[str],
    args: argparse.Namespace,
) -> None:
    """Incrementally load new files into bronze. A checkpoint tracks processed files, so they are never moved."""

    def load_batch(files_df: DataFrame) -> None:
        if args.feed:
            job.run_stage("bronze", args.feed, files_df)
        else:
            job.load_bronze(files_df)

    files_df = read_landed_files(job.spark, args.landing, partition_cols, stream=True)
    files_df = (
        provider.files_of(files_df, provider.feed(args.feed)) if args.feed else files_df
    )
    checkpoint = job.warehouse.checkpoint_path(f"{args.command}_{args.feed or 'all'}")
    consume_stream(
        files_df,
        checkpoint,
        load_batch,
        missed=lambda: find_empty_files(job.spark, args.landing, partition_cols),
    )


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.key_buckets)


def _show_all(report_df: DataFrame) -> None:
    """Print all rows of a small report (one row per table or day)."""
    with cached(report_df):
        report_df.orderBy(*report_df.columns).show(report_df.count(), truncate=False)


def _get_current_date(spark: SparkSession) -> dt.date:
    return spark.range(1).select(zone_date(F.current_timestamp(), LOAD_ZONE)).first()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strata", description="Layered analytics jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "warehouse": {"required": True, "help": "root folder of the warehouse"},
        "key-buckets": {
            "type": int,
            "default": NUM_KEY_BUCKETS,
            "help": "for new upserted tables; about one per gigabyte",
        },
        "landing": {"help": "folder of the landed files"},
        "data": {"required": True, "help": "folder of the raw Parquet tables"},
        "date": {
            "type": dt.date.fromisoformat,
            "help": f"day of the run; by default today in {LOAD_ZONE}",
        },
        "every": {
            "help": "keep polling at this interval, such as '20 minutes', instead of stopping when caught up"
        },
    }

    def add_command(
        name: str, handler: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        if "warehouse" in options:
            subparser.add_argument("--key-buckets", **shared_options["key-buckets"])
        return subparser

    def add_job(
        name: str, handler: Command, stages: Sequence[str], *options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "warehouse", "landing", *options)
        subparser.add_argument("--stage", choices=stages, help="run only this stage")
        subparser.set_defaults(reads_landing=stages[0])
        return subparser

    add_job("bikes", run_bikes, LAYERS).add_argument("--feed", choices=BIKES.names)
    catalog_parser = add_job("catalog", run_catalog, catalog.STAGES)
    catalog_parser.add_argument("--endpoint", dest="feed", choices=CATALOG.names)
    catalog_parser.add_argument(
        "--number",
        type=int,
        help="number of the run; by default the next in the run log",
    )
    add_job("brewery", run_brewery, brewery.STAGES, "date")
    add_job("shop", run_shop, LAYERS, "date").add_argument(
        "--table", choices=[*TABLES, *shop.GOLD_TABLES]
    )
    add_command("backfill", run_backfill, "warehouse").add_argument(
        "name", choices=HISTORY_JOBS
    )

    bike_stream_parser = add_command("stream-bikes", stream_bikes, "warehouse", "every")
    bike_stream_parser.add_argument("name", choices=BIKE_STREAMS)
    bike_stream_parser.add_argument(
        "--landing", required=True, **shared_options["landing"]
    )
    add_command("stream-orders", stream_orders, "warehouse", "data", "every")

    add_command("archive", run_archive, "warehouse", "data", "date")
    add_command("audit", run_audit, "warehouse")
    compaction_parser = add_command("compact", run_compaction, "warehouse", "date")
    compaction_parser.add_argument("layer", choices=LAYERS)
    compaction_parser.add_argument("table")
    add_command("inventory", show_inventory, "warehouse").add_argument(
        "--prefix", default="", help="for database names"
    )
    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    return parser
