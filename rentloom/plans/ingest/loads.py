"""The ingest job and its four table loads. Each load inserts only new keys, so it is safe to rerun."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit

from rentloom.plans.extract.geocodes import (
    ALTERNATE,
    PRIMARY,
    Geocoder,
    build_location_lookup,
    with_locations,
)
from rentloom.plans.ingest.screening import (
    CardBatch,
    ValidationResult,
    validate_cards,
    validate_closes,
    validate_rates,
)
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.session import run_concurrently
from rentloom.sources.folder import TableFolder, TableSource
from rentloom.sources.warehouse import Warehouse, WriteListener
from rentloom.tables import (
    CLOSE_BARS,
    CLOSES,
    PRICES,
    PROPERTIES,
    RATE_DOWNLOADS,
    RATES,
    SCRAPED_CARDS,
    STORE_TABLES,
    Table,
)

logger = logging.getLogger(__name__)

# One row per load; ``version`` is the store version in which it was committed.
LOAD_LOG = Table(
    "load_log",
    {
        "version": "bigint",
        "loaded_at": "timestamp",
        "table_name": "string",
        "rows_before": "bigint",
        "rows_loaded": "bigint",
        "rows_after": "bigint",
        "last_date": "date",
    },
    key=("version", "table_name"),
)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one table. ``added`` holds the inserted rows as written."""

    table: Table
    rows_before: int
    rows_loaded: int
    last_date: date | None
    added: DataFrame

    @property
    def rows_after(self) -> int:
        """The table's row count after the load."""
        return self.rows_before + self.rows_loaded


def log_load(
    store: Warehouse,
    table: Table,
    rows_before: int,
    rows_loaded: int,
    last_date: date | None = None,
) -> None:
    """Append an entry to the load log within the caller's transaction."""
    entry = (
        store.version + 1,
        current_timestamp(),
        table.name,
        rows_before,
        rows_loaded,
        rows_before + rows_loaded,
        last_date,
    )
    store.append(LOAD_LOG, LOAD_LOG.literal(store.spark, [entry]))


def write_load(store: Warehouse, validation: ValidationResult) -> LoadResult:
    """Insert rows with new keys, quarantine the rejects and log the counts, within the caller's transaction."""
    table = validation.table
    existing = store.read(validation.table)
    max_date = F.max(table.date_column) if table.date_column else lit(None)
    (rows_before, max_existing), added, _ = run_concurrently(
        store.spark,
        existing.agg(count("*"), max_date).first,
        lambda: store.append_absent(
            table, validation.accepted, validation.accepted_within
        ),
        lambda: store.append_absent(
            validation.reject_table, validation.rejected, validation.rejected_within
        ),
    )
    rows_loaded, max_added = added.agg(count("*"), max_date).first()
    load = LoadResult(
        table,
        rows_before,
        rows_loaded,
        max(filter(None, (max_existing, max_added)), default=None),
        added,
    )
    log_load(store, table, rows_before, rows_loaded, load.last_date)
    return load


def commit_loads(
    store: Warehouse, validations: Sequence[ValidationResult]
) -> list[LoadResult]:
    """Run each load in its own transaction, committing its rows, rejects and log entry atomically.

    Loads are written concurrently and committed in order, stopping at the first failure.
    """

    def try_write_load(
        draft: Warehouse, validation: ValidationResult
    ) -> LoadResult | Exception:
        try:
            return write_load(draft, validation)
        except Exception as error:
            return error

    drafts = [store.draft(index) for index in range(len(validations))]
    loads = run_concurrently(
        store.spark,
        *(partial(try_write_load, *pair) for pair in zip(drafts, validations)),
    )
    for draft, load in zip(drafts, loads):
        if isinstance(load, Exception):
            raise load
        with store.transaction():
            store.adopt(draft)
        logger.info(
            "Loaded %d rows into %s, which now has %d",
            load.rows_loaded,
            load.table.name,
            load.rows_after,
        )
    return loads


def validate_finance(
    landing: TableSource, store: TableSource
) -> tuple[ValidationResult, ValidationResult]:
    """Validate the landed rates and closing prices."""
    return validate_rates(
        landing.read(RATE_DOWNLOADS), store.read(RATES)
    ), validate_closes(landing.read(CLOSE_BARS))


def validate_landing(
    landing: TableSource, store: TableSource, geocoders: Sequence[Geocoder]
) -> list[ValidationResult]:
    """Validate all landed data. The results must be loaded in the order returned, as prices depend on properties."""
    batch = CardBatch(landing.read(SCRAPED_CARDS))
    spark = batch.cards.sparkSession

    def validate_listings() -> tuple[ValidationResult, ValidationResult]:
        locations, _ = run_concurrently(
            spark,
            lambda: build_location_lookup(landing, geocoders),
            lambda: batch.sightings,
        )
        return validate_cards(batch, locations, store.read(PROPERTIES))

    card_results, finance_results = run_concurrently(
        spark, validate_listings, lambda: validate_finance(landing, store)
    )
    return [*card_results, *finance_results]


def ingest(
    spark: SparkSession,
    landing_location: str,
    store_location: str,
    geocoders: Sequence[Geocoder] = (PRIMARY,),
    since: date | None = None,
    on_written: WriteListener | None = None,
) -> list[LoadResult]:
    """Load properties, prices, rates and closes into the store from all landed runs, or those ``since`` a date.

    Each table is committed atomically. Invalid input goes to the store's reject tables and never fails the
    job. To resume after an interruption, rerun with the same arguments.
    """
    store = Warehouse(spark, store_location, on_written=on_written).require(
        *STORE_TABLES
    )
    landing = TableFolder(spark, landing_location, since)
    return commit_loads(store, validate_landing(landing, store, geocoders))


def load_listings(
    store: Warehouse, batch: CardBatch, locations: DataFrame
) -> list[LoadResult]:
    """Load a batch of cards: first its properties, then the prices that depend on them."""
    return commit_loads(store, validate_cards(batch, locations, store.read(PROPERTIES)))


def ingest_to_store(spark: SparkSession, location: str) -> DataFrame:
    """Run the ingest job on a clone of the store, and return the load counts per table."""
    store_location = shallow_clone_store(TableFolder(spark, location)).location
    ingest(spark, location, store_location)
    return Warehouse(spark, store_location).read(LOAD_LOG).drop("version", "loaded_at")


def load_properties(spark: SparkSession, location: str) -> DataFrame:
    """Geocode the landed cards, insert new listings into a clone of the property table and return it."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    _load_properties(tables, store, build_location_lookup(tables))
    return store.read(PROPERTIES)


def load_properties_with_fallback(spark: SparkSession, location: str) -> DataFrame:
    """Load properties with the alternate geocoder as a fallback; return the new rows with the geocoder used."""
    tables = TableFolder(spark, location)
    locations = build_location_lookup(tables, [PRIMARY, ALTERNATE])
    load = _load_properties(tables, shallow_clone_store(tables), locations)
    return with_locations(
        load.added, locations.select("request", "geocoder"), PROPERTIES.key
    )


def load_prices(spark: SparkSession, location: str) -> DataFrame:
    """Insert the first rent per listing and landed run into a clone of the price table, and return it."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    load_listings(
        store, CardBatch(tables.read(SCRAPED_CARDS)), build_location_lookup(tables)
    )
    return store.read(PRICES)


def load_rates(spark: SparkSession, location: str) -> DataFrame:
    """Insert downloaded rates from the latest stored date onward into a clone of the rate table, and return it."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    commit_loads(
        store, [validate_rates(tables.read(RATE_DOWNLOADS), store.read(RATES))]
    )
    return store.read(RATES)


def load_closes(spark: SparkSession, location: str) -> DataFrame:
    """Insert the latest close of each history pull into a clone of the close table, and return it."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    commit_loads(store, [validate_closes(tables.read(CLOSE_BARS))])
    return store.read(CLOSES)


def _load_properties(
    landing: TableSource, store: Warehouse, locations: DataFrame
) -> LoadResult:
    property_validation, _ = validate_cards(
        CardBatch(landing.read(SCRAPED_CARDS)), locations, store.read(PROPERTIES)
    )
    return commit_loads(store, [property_validation])[0]
