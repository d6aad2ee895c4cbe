"""Load the store directly from raw result pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentloom.plans.extract.geocodes import PRIMARY, Geocoder, build_location_lookup
from rentloom.plans.extract.pages import extract_distinct_page_cards
from rentloom.plans.ingest.loads import (
    LoadResult,
    commit_loads,
    load_listings,
    validate_finance,
)
from rentloom.plans.ingest.screening import REJECTED_PAGE_CARDS, CardBatch
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.session import checkpoint, run_concurrently
from rentloom.sources.folder import TableFolder, TableSource
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import PROPERTIES, RESULT_PAGES, STORE_TABLES, Table

PAGE_LOG = Table(
    "page_log",
    {
        "version": "bigint",
        "pages_scanned": "bigint",
        "cards": "bigint",
        "properties_loaded": "bigint",
        "prices_loaded": "bigint",
    },
    key=("version",),
)


def ingest_pages(
    landing: TableSource, store: Warehouse, geocoders: Sequence[Geocoder] = (PRIMARY,)
) -> tuple[LoadResult, LoadResult]:
    """Extract the cards from all landed pages and load their properties and prices.

    Cards are keyed by page and position instead of a card ID. The HTML is parsed only once.
    """
    pages = landing.read(RESULT_PAGES)
    cards, locations, pages_scanned = run_concurrently(
        store.spark,
        lambda: checkpoint(extract_distinct_page_cards(pages)),
        lambda: build_location_lookup(landing, geocoders),
        pages.select("page_id").distinct().count,
    )
    property_load, price_load = load_listings(
        store, CardBatch(cards, ("page_id", "pos"), REJECTED_PAGE_CARDS), locations
    )
    entry = (
        store.version + 1,
        pages_scanned,
        cards.count(),
        property_load.rows_loaded,
        price_load.rows_loaded,
    )
    with store.transaction():
        store.append(PAGE_LOG, PAGE_LOG.literal(store.spark, [entry]))
    return property_load, price_load


def ingest_from_pages(
    spark: SparkSession,
    landing_location: str,
    store_location: str,
    geocoders: Sequence[Geocoder] = (PRIMARY,),
    since: date | None = None,
) -> list[LoadResult]:
    """Ingest properties, prices, rates and closes, reading result pages instead of scraped cards."""
    store = Warehouse(spark, store_location).require(*STORE_TABLES)
    landing = TableFolder(spark, landing_location, since)
    listing_loads = ingest_pages(landing, store, geocoders)
    return [*listing_loads, *commit_loads(store, validate_finance(landing, store))]


def pages_to_store(spark: SparkSession, location: str) -> DataFrame:
    """Load the landed pages into a clone of the store; return the inserted prices joined to their properties."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    existing = store.read(PROPERTIES).withColumn("new_property", lit(False))
    property_load, price_load = ingest_pages(tables, store)
    return price_load.added.join(
        existing.unionByName(property_load.added.withColumn("new_property", lit(True))),
        "prop_id",
    )
