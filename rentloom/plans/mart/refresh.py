"""Full and incremental mart refreshes. Commits are atomic, so readers never see a partial refresh."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rentloom.operators.constraints import count_violations, raise_on_violations
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.history import History, get_run_dates
from rentloom.plans.ingest.loads import load_listings
from rentloom.plans.ingest.screening import CardBatch
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.plans.mart import views
from rentloom.plans.mart.live import register_views
from rentloom.session import checkpoint, run_concurrently, new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import TableCatalog, Warehouse
from rentloom.tables import (
    AREA_DIM,
    CURRENT_PROPERTIES,
    DATE_DIM,
    PRICES,
    PROPERTIES,
    PROPERTY_FACT,
    SCRAPED_CARDS,
)

logger = logging.getLogger(__name__)

MART_TABLES = (AREA_DIM, DATE_DIM, PROPERTY_FACT, CURRENT_PROPERTIES)

# Key in `mart.marks` for the store version the mart was last refreshed from; the value is 0 if unknown.
_STORE_VERSION = "store_version"
_MEASURES = ("avg_price", "median_price", "num_properties")


def rebuild_mart(
    history: History, mart: Warehouse, store_version: int = 0, renew_areas: bool = False
) -> None:
    """Overwrite the date dimension, facts and snapshot, validate their keys, and commit them in one transaction.

    The area dimension is static: it is written on the first build, and rewritten only if ``renew_areas`` is set.
    """
    with mart.transaction():
        if renew_areas or not mart.has(AREA_DIM):
            mart.replace(AREA_DIM, views.build_area_dim(history))
        mart.replace(DATE_DIM, views.build_date_dim(history))
        run_concurrently(
            mart.spark,
            lambda: mart.replace(PROPERTY_FACT, views.rent_facts(history)),
            lambda: mart.replace(
                CURRENT_PROPERTIES, views.build_snapshot(history, mart.read(DATE_DIM))
            ),
        )
        raise_on_violations(count_violations(MART_TABLES, mart.read))
        mart.marks[_STORE_VERSION] = store_version
    logger.info("Published version %d of the mart at %s", mart.version, mart.location)


def refresh(
    spark: SparkSession,
    store_location: str,
    mart_location: str,
    renew_areas: bool = False,
) -> Warehouse:
    """Fully refresh the mart from the store, creating it if necessary, and return it."""
    store = TableCatalog(spark, store_location)
    mart = Warehouse(spark, mart_location)
    rebuild_mart(History.of(store), mart, store.warehouse.version, renew_areas)
    return mart


def merge_changes(store: Warehouse, mart: Warehouse) -> DataFrame:
    """Incrementally refresh the mart from the store, recomputing and upserting facts only for dates that changed.

    Returns the facts for those dates, each with its ``action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    if not mart.marks.get(_STORE_VERSION):
        raise ValueError(
            f"The mart at {mart.location} needs a full refresh from the store first"
        )
    changed_dates = _get_changed_dates(
        store, Warehouse(store.spark, store.location, mart.marks[_STORE_VERSION])
    )
    is_affected = col("price_date").isin(changed_dates)
    old_facts = mart.read(PROPERTY_FACT).select(
        *PROPERTY_FACT.key, struct(*_MEASURES).alias("old")
    )
    if changed_dates:
        history = History.of(store)
        affected_history = history.where(is_affected)
        with mart.transaction():
            mart.append_absent(DATE_DIM, views.build_date_dim(affected_history))
            run_concurrently(
                mart.spark,
                lambda: mart.upsert(
                    PROPERTY_FACT,
                    checkpoint(views.rent_facts(affected_history)),
                    within=is_affected,
                ),
                lambda: mart.replace(
                    CURRENT_PROPERTIES,
                    views.build_snapshot(history, mart.read(DATE_DIM)),
                ),
            )
            raise_on_violations(count_violations(MART_TABLES, mart.read))
            mart.marks[_STORE_VERSION] = store.version
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*_MEASURES), "unchanged")
        .otherwise("updated")
    )
    merged_facts = (
        mart.read(PROPERTY_FACT)
        .where(is_affected)
        .join(old_facts, list(PROPERTY_FACT.key), "left")
    )
    return merged_facts.select(*PROPERTY_FACT.columns, action.alias("action"))


def sync_mart(store: Warehouse, mart: Warehouse) -> None:
    """Refresh the mart incrementally, or rebuild it in full if it has no recorded store version."""
    if mart.marks.get(_STORE_VERSION):
        merge_changes(store, mart)
    else:
        rebuild_mart(History.of(store), mart, store.version)


def describe_mart(mart: Warehouse) -> DataFrame:
    """Return the ``row_count`` and ``last_date`` of each table that a refresh overwrites."""
    table_stats = (
        mart.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.max("price_date").alias("last_date"),
        )
        for table in (DATE_DIM, PROPERTY_FACT, CURRENT_PROPERTIES)
    )
    return reduce(DataFrame.unionByName, table_stats)


def _get_changed_dates(store: Warehouse, old_store: Warehouse) -> list[date]:
    """Return the dates whose facts may differ between two versions of the store."""
    changed_prices = store.read_changes(PRICES, old_store)
    # Only streaming ingestion updates a property, when a late-arriving card has an earlier address for it.
    updated_properties = old_store.read_changes(PROPERTIES, store).subtract(
        store.read_changes(PROPERTIES, old_store)
    )
    if not updated_properties.isEmpty():
        changed_prices = changed_prices.unionByName(
            store.read(PRICES).join(updated_properties, "prop_id", "left_semi")
        )
    return get_run_dates(changed_prices)


def create_mart(spark: SparkSession, location: str) -> DataFrame:
    """Create a mart, register its views, run the initial load, and return fact and price row counts per area."""
    store = TableCatalog(spark, location)
    mart = Warehouse(spark, new_scratch_folder(spark, "mart"))
    register_views(store)
    rebuild_mart(History.of(store), mart)
    area_counts = (
        mart.read(PROPERTY_FACT)
        .groupBy("area_code")
        .agg(count("*").alias("fact_rows"), F.sum("num_properties").alias("price_rows"))
    )
    return mart.read(AREA_DIM).join(area_counts, "area_code", "left").fillna(0)


def refresh_mart(spark: SparkSession, location: str) -> DataFrame:
    """Run a full refresh into a new mart and return the rent facts it wrote."""
    return refresh(spark, location, new_scratch_folder(spark, "mart")).read(
        PROPERTY_FACT
    )


def refresh_mart_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Build a mart, load the scraped cards into a clone of the store, and merge only the resulting changes."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    mart = refresh(spark, store.location, new_scratch_folder(spark, "mart"))
    load_listings(
        store, CardBatch(tables.read(SCRAPED_CARDS)), build_location_lookup(tables)
    )
    return merge_changes(store, mart)
