"""Load crawled book shops into a warehouse and run analytical queries on it.

A store or star schema location is a directory or a JDBC URL. Database credentials are read from
the environment variables SHELFSTAR_DB_USER and SHELFSTAR_DB_PASSWORD.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shelfstar.model import RAW_PRODUCTS, STAR_TABLES, STORE_TABLES
from shelfstar.plans.analysis.report import write_price_list
from shelfstar.plans.analysis.star import StarSchema
from shelfstar.plans.loads.databases import copy_tables, set_up
from shelfstar.plans.loads.migration import migrate
from shelfstar.plans.loads.records import load_records, merge_latest_books
from shelfstar.plans.loads.repairs import remove_repeated_facts, synchronize_star
from shelfstar.plans.loads.strict import ingest_strictly
from shelfstar.plans.quality.constraints import IntegrityError
from shelfstar.plans.records.snapshots import write_stock_snapshots
from shelfstar.plans.stages import STAGES, Settings, run_stages
from shelfstar.queries import QUERIES
from shelfstar.session import build_session
from shelfstar.sources import ParquetStore, open_store
from shelfstar.sources.folders import write_version
from shelfstar.streaming import crawls, facts, records
from shelfstar.streaming.feeds import Feed

_LOCATIONS = {
    "archive": "folder with the crawls and their fetches",
    "records": "folder with the scraped records",
    "store": "the normalized store",
    "star": "the star",
    "report": "folder for the versions of the report",
    "output": "folder for the results",
    "source": "store to copy from",
    "target": "store to copy to",
    "feed": "folder that Parquet files arrive in",
    "checkpoint": "shared folder for the stream's progress",
}

# Each streaming job's start function, followed by the location arguments it takes after the feed.
_STREAMS = {
    "ingest": (crawls.start_ingest, "archive", "store"),
    "products": (crawls.start_product_extraction, "output"),
    "fetch-health": (crawls.start_fetch_watch, "output"),
    "books": (records.start_book_load, "output"),
    "offers": (records.start_offer_tracking, "output"),
    "facts": (facts.start_fact_load, "store", "star"),
    "category-totals": (facts.start_category_totals, "star", "output"),
    "cheapest": (facts.start_cheapest_tracking, "star", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _run_pipeline:
        options.stages = options.stages or list(STAGES)
        required = {name for stage in options.stages for name in STAGES[stage]}
        if missing := sorted(
            f"--{name}" for name in required if getattr(options, name) is None
        ):
            parser.error(f"these stages also need {', '.join(missing)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfstar").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except IntegrityError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Ingest the archive, load the star schema and write the report, or run selected stages."""
    settings = Settings(
        archive=options.archive,
        store=options.store,
        star=options.star,
        report=options.report,
        since=options.since,
        append_facts=options.append_facts,
        atomic=options.atomic,
        check_integrity=not options.skip_checks,
    )
    run_stages(spark, settings, options.stages)


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create any missing tables in the store and the star schema."""
    set_up(open_store(spark, options.store), open_store(spark, options.star)).show(
        truncate=False
    )


def _strict_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load each crawl independently, stopping at its first error."""
    ingest_strictly(
        open_store(spark, options.archive), ParquetStore(spark, options.output)
    )


def _load_records(spark: SparkSession, options: Namespace) -> None:
    """Load scraped records into the store."""
    raw_df = open_store(spark, options.records).read(RAW_PRODUCTS)
    load_records(raw_df, open_store(spark, options.store))


def _refresh_books(spark: SparkSession, options: Namespace) -> None:
    """Update the books in a Parquet store with their latest scraped values."""
    raw_df = open_store(spark, options.records).read(RAW_PRODUCTS)
    merge_latest_books(raw_df, ParquetStore(spark, options.store)).groupBy(
        "action"
    ).count().show()


def _update_snapshots(spark: SparkSession, options: Namespace) -> None:
    """Update the daily stock snapshots per category from the scraped records."""
    raw_df = open_store(spark, options.records).read(RAW_PRODUCTS)
    write_stock_snapshots(raw_df, ParquetStore(spark, options.output))


def _sync_star(spark: SparkSession, options: Namespace) -> None:
    """Sync a Parquet star schema with the store's current values, preserving its keys."""
    synchronize_star(
        open_store(spark, options.store), ParquetStore(spark, options.star)
    )


def _repair_facts(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the fact table of a Parquet star schema."""
    deduplicated_df = remove_repeated_facts(ParquetStore(spark, options.star))
    deduplicated_df.selectExpr("coalesce(sum(removed), 0) AS removed").show()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the star schema as a single sorted price list."""
    print(
        write_price_list(
            StarSchema.read(open_store(spark, options.star)), options.output
        )
    )


def _copy(spark: SparkSession, options: Namespace) -> None:
    """Copy store or star schema tables between directories and databases."""
    source = open_store(spark, options.source)
    tables = [table for table in STORE_TABLES + STAR_TABLES if source.exists(table)]
    copy_tables(source, open_store(spark, options.target), tables)


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate a store or star schema to a database that enforces constraints; quarantine bad rows."""
    source = open_store(spark, options.source)
    target = open_store(spark, options.target)
    tables = [table for table in STORE_TABLES + STAR_TABLES if source.exists(table)]
    migrate(source, target, ParquetStore(spark, options.output), tables)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a feed."""
    start_stream, *locations = _STREAMS[options.job]
    feed = Feed(
        options.feed, options.checkpoint, options.files_per_batch, options.interval
    )
    stores = (
        (ParquetStore if name == "output" else open_store)(
            spark, getattr(options, name)
        )
        for name in locations
    )
    start_stream(feed, *stores).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query without modifying its input tables."""
    result_df = QUERIES[options.name](spark, options.location)
    if options.output:
        print(write_version(result_df, options.output))
    else:
        result_df.show(options.rows, truncate=60)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *locations: str) -> ArgumentParser:
        subparser = _add_subcommand(commands.add_parser, name, handler, locations)
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run_pipeline)
    for name in ("archive", "store", "star", "report"):
        run.add_argument(f"--{name}", help=_LOCATIONS[name])
    run.add_argument(
        "--stage", dest="stages", action="append", choices=STAGES, help="default: all"
    )
    run.add_argument(
        "--since",
        type=_parse_timestamp,
        help="skip crawls started before this ISO time",
    )
    run.add_argument(
        "--append-facts", action="store_true", help="give every link a fresh fact"
    )
    run.add_argument(
        "--atomic", action="store_true", help="commit the star load as a whole"
    )
    run.add_argument(
        "--skip-checks", action="store_true", help="report despite broken keys"
    )

    add_command("setup", _create_tables, "store", "star")
    add_command("strict-ingest", _strict_ingest, "archive", "output")
    add_command("load-records", _load_records, "records", "store")
    add_command("refresh-books", _refresh_books, "records", "store")
    add_command("snapshots", _update_snapshots, "records", "output")
    add_command("sync-star", _sync_star, "store", "star")
    add_command("repair-facts", _repair_facts, "star")
    add_command("export", _export, "star", "output")
    add_command("copy", _copy, "source", "target")
    add_command("migrate", _migrate, "source", "target", "output")

    jobs = add_command("stream", _run_stream).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, (start_stream, *locations) in _STREAMS.items():
        job = _add_subcommand(
            jobs.add_parser, name, start_stream, ["feed", "checkpoint", *locations]
        )
        job.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        job.add_argument(
            "--interval", help="such as '1 minute'; default: end when caught up"
        )

    queries = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in QUERIES.items():
        query = _add_subcommand(queries.add_parser, name, query_fn, [])
        query.add_argument(
            "location", help="folder or database with the tables that it reads"
        )
        query.add_argument("--output", help="folder to write all rows to, as Parquet")
        query.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _add_subcommand(
    add_parser: Callable[..., ArgumentParser],
    name: str,
    handler: Callable,
    locations: Sequence[str],
) -> ArgumentParser:
    """Add a subcommand with ``handler``'s docstring as help and ``locations`` as required options."""
    description = inspect.getdoc(handler).replace("``", "")
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    for location in locations:
        parser.add_argument(f"--{location}", required=True, help=_LOCATIONS[location])
    return parser
