"""Replay rents that were rejected for an unknown listing, once that listing is in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rentloom.operators.joins import lookup_join
from rentloom.operators.ranking import keep_first_per_key
from rentloom.plans.extract.cards import with_parsed_fields
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.history import date_partition_filter
from rentloom.plans.ingest.backfill import backfill
from rentloom.plans.ingest.screening import REJECTED_CARDS, UNKNOWN_PROPERTY
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.session import checkpoint
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import PRICES, PROPERTIES, SCRAPED_CARDS, Table

REPLAY_LOG = Table(
    "replay_log",
    {"version": "bigint", "rents_loaded": "bigint", "rents_waiting": "bigint"},
    key=("version",),
)


def get_pending_cards(
    store: Warehouse, reject_table: Table = REJECTED_CARDS
) -> DataFrame:
    """Return the cards rejected for an unknown listing, with their parsed ``prop_id`` and ``price``."""
    return with_parsed_fields(
        store.read(reject_table).where(col("reason") == UNKNOWN_PROPERTY)
    )


def release_pending_cards(
    store: Warehouse, listings: DataFrame, reject_table: Table = REJECTED_CARDS
) -> DataFrame:
    """Delete and return the pending cards for ``listings`` from the reject table, within the caller's transaction."""
    prop_ids = listings.select("prop_id").distinct()
    cards = checkpoint(
        lookup_join(
            get_pending_cards(store, reject_table),
            prop_ids,
            ["prop_id"],
            reject_table.key,
            "left_semi",
        )
    )
    if not cards.isEmpty():
        store.upsert(
            reject_table,
            reject_table.empty(store.spark),
            cards.select(*reject_table.key),
            date_partition_filter(cards, "run_date"),
        )
    return cards


def replay_rents(store: Warehouse, reject_table: Table = REJECTED_CARDS) -> DataFrame:
    """Load pending rents whose listing now exists, keeping their original dates. No landed data is read.

    Returns each pending rent that was missing from the price table, with its first card, its ``cards`` count and
    its ``outcome`` (``loaded`` or ``waiting``). Prices, rejects and ``replay_log`` are updated in one transaction.
    """
    id_cols = [name for name in reject_table.key if name != "table_name"]
    cards = get_pending_cards(store, reject_table).select(
        "prop_id", col("run_date").alias("price_date"), *id_cols, "price"
    )
    existing_ids = store.read(PROPERTIES).select(
        "prop_id", lit("loaded").alias("outcome")
    )
    rents = keep_first_per_key(cards, PRICES.key, id_cols, cards=count("*")).join(
        existing_ids, "prop_id", "left"
    )
    rents = checkpoint(rents.fillna({"outcome": "waiting"}))
    existing_prices = store.read(PRICES).where(
        date_partition_filter(rents, "price_date")
    )
    new_rents = checkpoint(rents.join(existing_prices, list(PRICES.key), "left_anti"))
    counts = dict(new_rents.groupBy("outcome").count().collect())
    with store.transaction():
        store.append(PRICES, new_rents.where("outcome = 'loaded'"))
        release_pending_cards(store, rents.where("outcome = 'loaded'"), reject_table)
        entry = store.version + 1, counts.get("loaded", 0), counts.get("waiting", 0)
        store.append(REPLAY_LOG, REPLAY_LOG.literal(store.spark, [entry]))
    return new_rents


def replay_rejected_rents(spark: SparkSession, location: str) -> DataFrame:
    """Backfill a clone of the store, then replay the rejected rents whose listing was inserted by a later run."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    backfill(store, tables.read(SCRAPED_CARDS), build_location_lookup(tables))
    return replay_rents(store)
