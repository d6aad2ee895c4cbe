"""Backfill multiple landed runs in one batch, with the same result as loading them sequentially."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.history import date_partition_filter
from rentloom.plans.ingest.loads import log_load, write_load
from rentloom.plans.ingest.screening import RAW_CARD, CardBatch, validate_cards
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.session import checkpoint, run_concurrently
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import PROPERTIES, SCRAPED_CARDS, Table

logger = logging.getLogger(__name__)

BACKFILL_LOG = Table(
    "backfill_log",
    {
        "run_date": "date",
        "cards": "bigint",
        "properties_loaded": "bigint",
        "prices_loaded": "bigint",
        "properties_after": "bigint",
        "prices_after": "bigint",
    },
    key=("run_date",),
)

# Cards processed in each completed run, and late-arriving cards that first landed after it completed.
BACKFILLED_CARDS = Table(
    "backfilled_cards", {"card_id": "bigint", "run_date": "date"}, key=("card_id",)
)
LATE_CARDS = Table("late_cards", {"card_id": "bigint", **RAW_CARD}, key=("card_id",))


def backfill(store: Warehouse, cards: DataFrame, locations: DataFrame) -> DataFrame:
    """Load the runs in ``cards`` that haven't been backfilled yet, and return their new log entries.

    Sequential loading differs from batch loading in only one way: a rent is rejected if its property can't be
    stored until a later run. Each new property is therefore tagged with the run that would have inserted it,
    so any number of runs can be loaded in a single pass and transaction.

    Completed runs are never reloaded. Their late-arriving cards are quarantined in ``late_cards`` and counted
    in the load log; a regular ingest will load them.
    """
    is_completed = date_partition_filter(store.read(BACKFILL_LOG), "run_date")
    batch = CardBatch(cards.where(~is_completed))
    existing_ids = store.read(PROPERTIES).select("prop_id")
    property_validation, price_validation = validate_cards(
        batch, locations, existing_ids, run_by_run=True
    )
    new_properties = checkpoint(
        property_validation.accepted.join(existing_ids, "prop_id", "left_anti")
    )

    with store.transaction():
        _quarantine_late_cards(store, cards.where(is_completed))
        property_load, processed_cards = run_concurrently(
            store.spark,
            lambda: write_load(
                store, replace(property_validation, accepted=new_properties)
            ),
            lambda: store.append(
                BACKFILLED_CARDS, BACKFILLED_CARDS.conform(batch.cards).distinct()
            ),
        )
        price_load = write_load(store, price_validation)
        counts = (
            processed_cards.groupBy("run_date").agg(count("*").alias("cards")),
            new_properties.groupBy("run_date").agg(
                count("*").alias("properties_loaded")
            ),
            price_load.added.groupBy(col("price_date").alias("run_date")).agg(
                count("*").alias("prices_loaded")
            ),
        )
        run_counts = reduce(
            lambda left, right: left.join(right, "run_date", "left"), counts
        ).fillna(0)
        cumulative_window = Window.orderBy("run_date")
        running_totals = {
            "properties_after": property_load.rows_before
            + F.sum("properties_loaded").over(cumulative_window),
            "prices_after": price_load.rows_before
            + F.sum("prices_loaded").over(cumulative_window),
        }
        return store.append(BACKFILL_LOG, run_counts.withColumns(running_totals))


def backfill_runs(spark: SparkSession, location: str) -> DataFrame:
    """Backfill all landed runs into a clone of the store, and return the load counts per run."""
    tables = TableFolder(spark, location)
    return backfill(
        shallow_clone_store(tables),
        tables.read(SCRAPED_CARDS),
        build_location_lookup(tables),
    )


def _quarantine_late_cards(store: Warehouse, completed_run_cards: DataFrame) -> None:
    unprocessed_cards = completed_run_cards.join(
        store.read(BACKFILLED_CARDS), "card_id", "left_anti"
    )
    late_cards = LATE_CARDS.conform(
        unprocessed_cards.withColumn("reason", lit("run_finished"))
    ).distinct()
    rows_before = store.read(LATE_CARDS).count()
    rows_loaded = store.append_absent(LATE_CARDS, late_cards).count()
    if rows_loaded:
        log_load(store, LATE_CARDS, rows_before, rows_loaded)
        logger.warning(
            "Set aside %d cards that landed after their run was finished", rows_loaded
        )
