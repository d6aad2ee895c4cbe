"""Streaming ingestion of properties and prices, producing the same result as a single batch load.

The earliest card per key takes precedence, but cards can arrive out of order. Streamed rows therefore track their
source card in lineage columns, which other readers ignore, and are overwritten when an earlier card arrives.
Rows without lineage were written by other jobs and are never updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from rentloom.operators.ranking import keep_first_per_key
from rentloom.plans.extract.cards import get_first_prices
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.history import date_partition_filter
from rentloom.plans.ingest.replay import release_pending_cards
from rentloom.plans.ingest.screening import REJECTED_CARDS, CardBatch, validate_cards
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.session import checkpoint, run_concurrently
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.streaming.runner import MAX_FOLDERS, start_transactional_sink, merge
from rentloom.tables import PRICES, PROPERTIES, SCRAPED_CARDS, Table

_STREAMED_PROPERTIES = replace(
    PROPERTIES, columns={**PROPERTIES.columns, "run_date": "date", "card_id": "bigint"}
)
_STREAMED_PRICES = replace(PRICES, columns={**PRICES.columns, "card_id": "bigint"})


def start_ingest(
    cards: DataFrame,
    locations: DataFrame,
    store: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of cards into ``store``, using the ``locations`` available at startup.

    Each batch commits its properties, prices and rejects atomically, so readers never see an orphaned price.
    A price whose property can't be stored yet is quarantined in the rejects table and loaded once the property is.
    """

    def process_batch(batch_df: DataFrame) -> None:
        batch = CardBatch(batch_df)
        stored_properties = store.read(_STREAMED_PROPERTIES).select(
            "prop_id", *batch.order
        )
        existing_properties = checkpoint(
            stored_properties.join(
                batch.sightings.select("prop_id").distinct(), "prop_id", "left_semi"
            )
        )
        properties, prices = validate_cards(batch, locations, existing_properties)
        released_cards = release_pending_cards(
            store, properties.accepted.join(existing_properties, "prop_id", "left_anti")
        )
        incoming_prices = checkpoint(
            keep_first_per_key(
                prices.accepted.unionByName(get_first_prices(released_cards)),
                PRICES.key,
                ["card_id"],
            )
        )
        partition_filter = date_partition_filter(incoming_prices, "price_date")
        existing_prices = store.read(_STREAMED_PRICES).where(partition_filter)
        rejected = properties.rejected.union(prices.rejected)
        run_concurrently(
            store.spark,
            lambda: _upsert_earliest(
                store,
                _STREAMED_PROPERTIES,
                properties.accepted,
                existing_properties,
                batch.order,
            ),
            lambda: _upsert_earliest(
                store,
                _STREAMED_PRICES,
                incoming_prices,
                existing_prices,
                ["card_id"],
                partition_filter,
            ),
            lambda: store.append_absent(
                REJECTED_CARDS, rejected, prices.rejected_within
            ),
        )
        store.compact(REJECTED_CARDS, MAX_FOLDERS)

    projected_cards = cards.select(
        "card_id", "run_date", "id_text", "price_text", "address"
    )
    return start_transactional_sink(
        "ingest", projected_cards, store, process_batch, interval, stateful=False
    )


def stream_ingest_listings(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed cards into a clone of the store; return the inserted prices with address and postcode."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    initial_snapshot = Warehouse(spark, store.location)
    start_ingest(
        tables.stream(SCRAPED_CARDS), build_location_lookup(tables), store
    ).awaitTermination()
    inserted_prices = store.read_changes(PRICES, initial_snapshot)
    return inserted_prices.join(
        store.read(PROPERTIES).select("prop_id", "address", "postcode"), "prop_id"
    )


def _upsert_earliest(
    store: Warehouse,
    table: Table,
    incoming: DataFrame,
    existing: DataFrame,
    order_by: Sequence[str],
    partition_filter: Column | None = None,
) -> None:
    """Upsert the ``incoming`` rows that have a new key or precede the ``existing`` streamed row by ``order_by``."""
    existing_lineage = existing.select(*table.key, struct(*order_by).alias("holder"))
    is_earlier = col("holder.card_id").isNotNull() & (struct(*order_by) < col("holder"))
    upserts = checkpoint(
        incoming.join(existing_lineage, list(table.key), "left").where(
            col("holder").isNull() | is_earlier
        )
    )
    merge(
        store,
        table,
        upserts,
        partition_filter,
        replacing=upserts.where(is_earlier).select(*table.key),
    )
