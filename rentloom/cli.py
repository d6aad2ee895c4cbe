"""Run the rental-market jobs, streams and queries. Locations are local paths or URIs that Spark can read."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rentloom.catalog import get_named_queries
from rentloom.plans.extract.geocodes import ALTERNATE, PRIMARY, build_location_lookup
from rentloom.plans.ingest.backfill import backfill
from rentloom.plans.ingest.geocoding import Quota, geocode_pending
from rentloom.plans.ingest.loads import ingest
from rentloom.plans.ingest.pages import ingest_from_pages
from rentloom.plans.ingest.relational import ingest_into_database
from rentloom.plans.ingest.replay import replay_rents
from rentloom.plans.ingest.screening import REJECTED_CARDS, REJECTED_PAGE_CARDS
from rentloom.plans.ingest.store import describe_store, initialize_store
from rentloom.plans.mart import schedule
from rentloom.plans.mart.export import RENT_EXTRACT, export_star
from rentloom.plans.mart.publish import publish
from rentloom.plans.mart.refresh import (
    MART_TABLES,
    describe_mart,
    merge_changes,
    refresh,
)
from rentloom.session import build_session
from rentloom.sources.database import Database
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.sources.web import make_http_fetch
from rentloom.streaming.facts import start_mart_sync, start_rent_facts
from rentloom.streaming.geocoding import start_geocode_matches
from rentloom.streaming.ingest import start_ingest
from rentloom.streaming.listings import start_latest_listings, start_price_drops
from rentloom.streaming.monitoring import start_scrape_health, start_scrape_sessions
from rentloom.streaming.pages import start_page_cards
from rentloom.tables import (
    AREA_DIM,
    DATE_DIM,
    GEOCODE_PRIMARY,
    PRICES,
    PROPERTY_FACT,
    RESULT_PAGES,
    SCRAPED_CARDS,
    STORE_TABLES,
    Table,
)

_GEOCODERS = {
    "primary": (PRIMARY,),
    "alternate": (ALTERNATE,),
    "both": (PRIMARY, ALTERNATE),
}
_CARD_STREAMS = {
    "latest-listings": start_latest_listings,
    "price-drops": start_price_drops,
    "scrape-health": start_scrape_health,
    "scrape-sessions": start_scrape_sessions,
}
_STREAMS = ("ingest", "page-cards", "rent-facts", "geocode-matches", *_CARD_STREAMS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rentloom").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name:31}{_get_doc_summary(query)}")
    else:
        args.run(
            spark
            or build_session(
                args.master, dict(pair.split("=", 1) for pair in args.conf)
            ),
            args,
        )


def _create_store(spark: SparkSession, args: Namespace) -> None:
    """Create the store's tables, either empty or seeded from historical data."""
    store = Warehouse(spark, args.store)
    initialize_store(
        store, TableFolder(spark, args.history) if args.history else None, args.strict
    )
    describe_store(store).show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load listing cards, rates and closing prices from the landing zone into the store."""
    ingest(spark, args.landing, args.store, _GEOCODERS[args.geocoder], args.since)


def _ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Load listings parsed from landed result pages, plus rates and closing prices, into the store."""
    ingest_from_pages(
        spark, args.landing, args.store, _GEOCODERS[args.geocoder], args.since
    )


def _ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Load listing cards, rates and closing prices from the landing zone into a relational database."""
    properties = json.loads(args.connection.read_text())
    database = Database(spark, properties.pop("url"), properties)
    if args.create_tables:
        for table in STORE_TABLES:
            database.create(table)
    landing = TableFolder(spark, args.landing, args.since)
    records = Warehouse(spark, args.records)
    ingest_into_database(landing, database, records, _GEOCODERS[args.geocoder]).show()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill multiple landed runs with the same result as loading them sequentially."""
    landing = TableFolder(spark, args.landing)
    store = Warehouse(spark, args.store).require(*STORE_TABLES)
    backfill(
        store,
        landing.read(SCRAPED_CARDS),
        build_location_lookup(landing, _GEOCODERS[args.geocoder]),
    ).show()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay rejected rents whose listings now exist in the store."""
    store = Warehouse(spark, args.store).require(*STORE_TABLES)
    for reject_table in filter(store.has, (REJECTED_CARDS, REJECTED_PAGE_CARDS)):
        replay_rents(store, reject_table).groupBy("outcome").count().show()


def _geocode(spark: SparkSession, args: Namespace) -> None:
    """Geocode unresolved addresses and write the responses to the landing zone."""
    landing, (geocoder,) = TableFolder(spark, args.landing), _GEOCODERS[args.geocoder]
    table = geocoder.responses
    responses = landing.read(table) if landing.has(table) else table.empty(spark)
    fetch = make_http_fetch(args.url_file.read_text().strip())
    quota = Quota(args.calls_per_second, args.calls_per_run)
    fetched = geocode_pending(
        landing.read(SCRAPED_CARDS),
        responses,
        fetch,
        landing.path(table),
        quota,
        geocoder,
    )
    fetched.groupBy("http_status").count().show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Create or rebuild the mart from the store, and publish it."""
    if args.incremental:
        merge_changes(
            Warehouse(spark, args.store).require(*STORE_TABLES),
            Warehouse(spark, args.mart),
        )
    else:
        refresh(spark, args.store, args.mart, args.renew_areas)
    _publish(spark, args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the mart's current tables to the fixed paths that a dashboard reads."""
    mart = Warehouse(spark, args.mart)
    publish(mart)
    describe_mart(mart).show()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest and then refresh the mart, retrying a failed task once."""
    delay = timedelta(minutes=args.retry_minutes)
    geocoders = _GEOCODERS[args.geocoder]
    schedule.run(
        spark,
        args.landing,
        args.store,
        args.mart,
        delay,
        args.since,
        geocoders,
        args.from_pages,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's CSV extract and print its fixed output path."""
    mart = Warehouse(spark, args.mart).require(*MART_TABLES)
    print(
        export_star(
            *map(mart.read, (PROPERTY_FACT, DATE_DIM, AREA_DIM)), args.target
        ).path(RENT_EXTRACT)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming query that keeps the target tables up to date."""
    landing = TableFolder(spark, args.landing)
    target = Warehouse(spark, args.target)

    def read_stream(table: Table) -> DataFrame:
        return landing.stream(table, args.files_per_batch)

    if args.name == "ingest":
        store = target.require(*STORE_TABLES)
        locations = build_location_lookup(landing, _GEOCODERS[args.geocoder])
        query = start_ingest(
            read_stream(SCRAPED_CARDS), locations, store, args.interval
        )
    elif args.name == "page-cards":
        query = start_page_cards(
            read_stream(RESULT_PAGES), TableFolder(spark, args.target), args.interval
        )
    elif (
        args.name == "rent-facts" and (store := Warehouse(spark, args.landing)).version
    ):
        query = start_mart_sync(store, target, args.interval)
    elif args.name == "rent-facts":
        query = start_rent_facts(
            read_stream(PRICES), args.landing, target, args.interval
        )
    elif args.name == "geocode-matches":
        query = start_geocode_matches(
            read_stream(SCRAPED_CARDS),
            read_stream(GEOCODE_PRIMARY),
            target,
            args.interval,
        )
    else:
        query = _CARD_STREAMS[args.name](
            read_stream(SCRAPED_CARDS), target, args.interval
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and either show its first rows or write the full result."""
    result = get_named_queries()[args.name](spark, args.location)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a store or mart that its current version no longer references."""
    for folder in Warehouse(spark, args.location).unused_folders():
        print(folder)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rentloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default, the one that spark-submit sets"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *locations: str, choices: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of: %(choices)s"
            )
        for location in locations:
            subparser.add_argument(location)
        return subparser

    options = add_command("create-store", _create_store, "store")
    options.add_argument(
        "--history", help="folder with the stored tables and area codes to take over"
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="also refuse overlong text and orphaned prices",
    )

    ingest_parser = add_command("ingest", _ingest, "landing", "store")
    database_parser = add_command(
        "ingest-database", _ingest_database, "landing", "records"
    )
    database_parser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file: url, user, password, ...",
    )
    database_parser.add_argument(
        "--create-tables", action="store_true", help="first create the store's tables"
    )
    pages_parser = add_command("ingest-pages", _ingest_pages, "landing", "store")
    run_parser = add_command("run", _run, "landing", "store", "mart")
    run_parser.add_argument(
        "--retry-minutes",
        type=float,
        default=schedule.DEFAULT_RETRY_DELAY / timedelta(minutes=1),
    )
    run_parser.add_argument(
        "--from-pages",
        action="store_true",
        help="start from result pages, not from cards",
    )
    for options in (ingest_parser, database_parser, pages_parser, run_parser):
        options.add_argument(
            "--since",
            type=date.fromisoformat,
            help="skip landed runs before this date, YYYY-MM-DD",
        )
    backfill_parser = add_command("backfill", _backfill, "landing", "store")
    add_command("replay", _replay, "store")

    options = add_command("geocode", _geocode, "landing")
    options.add_argument(
        "--url-file",
        type=Path,
        required=True,
        help="file with the URL, with {request} in it",
    )
    options.add_argument(
        "--geocoder", choices=("primary", "alternate"), default="primary"
    )
    options.add_argument(
        "--calls-per-second", type=float, default=Quota.calls_per_second
    )
    options.add_argument("--calls-per-run", type=int)

    options = add_command(
        "refresh", _refresh, "store", "mart"
    ).add_mutually_exclusive_group()
    options.add_argument(
        "--renew-areas",
        action="store_true",
        help="also rebuild the static area dimension",
    )
    options.add_argument(
        "--incremental",
        action="store_true",
        help="recompute only the dates that changed",
    )
    add_command("publish", _publish, "mart")
    add_command("export", _export, "mart", "target")

    stream_parser = add_command(
        "stream", _stream, "landing", "target", choices=_STREAMS
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream stops when it has caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    for options in (
        ingest_parser,
        database_parser,
        pages_parser,
        run_parser,
        backfill_parser,
        stream_parser,
    ):
        options.add_argument(
            "--geocoder",
            choices=_GEOCODERS,
            default="primary",
            help="whose locations to use",
        )

    subparsers.add_parser("queries", help="List the named queries.")
    options = add_command(
        "query", _query, "location", choices=list(get_named_queries())
    )
    options.add_argument("--output", help="new folder for the whole result, as Parquet")
    add_command("unused", _unused, "location")
    return parser
