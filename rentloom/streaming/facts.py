"""Update the rent facts incrementally as price rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentloom.operators import quantiles
from rentloom.plans.history import History, with_all_areas_rows, date_partition_filter
from rentloom.plans.mart import views
from rentloom.plans.mart.refresh import sync_mart
from rentloom.session import checkpoint, run_concurrently, new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import TableCatalog, Warehouse
from rentloom.streaming.runner import start_transactional_sink, merge, with_trigger
from rentloom.tables import (
    AREA_CODES,
    AREA_DIM,
    DATE_DIM,
    PRICES,
    PROPERTIES,
    PROPERTY_FACT,
    Table,
)

RENT_HISTOGRAM = Table(
    "rent_histogram",
    {
        "price_date": "date",
        "area_code": "string",
        "price": "int",
        quantiles.FREQUENCY: "bigint",
    },
    key=("price_date", "area_code", "price"),
    date_column="price_date",
    partitioned=True,
    summary=True,
)


def start_mart_sync(
    store: Warehouse, mart: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep a mart in sync with a store, recomputing only the dates affected by each committed version.

    Uncommitted files are ignored. The mart records the last synced version, so replays are idempotent.
    """

    def process_batch(versions_df: DataFrame, batch_id: int) -> None:
        sync_mart(Warehouse(store.spark, store.location), mart)

    writer = (
        store.require(PRICES, PROPERTIES, AREA_CODES)
        .stream_versions()
        .writeStream.foreachBatch(process_batch)
    )
    return (
        with_trigger(writer, interval)
        .option("checkpointLocation", f"{mart.location}/_streams/store_versions")
        .start()
    )


def start_rent_facts(
    prices: DataFrame,
    store_location: str,
    target: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the facts for every date with new rows in the price stream. Each price must arrive exactly once.

    A median can't be updated incrementally, so a rent histogram is stored alongside the facts. Each batch is
    merged into it, and exact facts are derived from it without rereading earlier prices. Properties and
    areas are reloaded from ``store_location`` for each batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store = TableCatalog(target.spark, store_location)
        batch_history = History(
            batch_df, store.read(PROPERTIES), store.read(AREA_CODES)
        )
        dates = checkpoint(views.build_date_dim(batch_history))
        date_filter = date_partition_filter(dates, "price_date")
        combined_df = (
            target.read(RENT_HISTOGRAM)
            .where(date_filter)
            .unionByName(views.rent_histogram(batch_history))
        )
        histogram = checkpoint(
            quantiles.merged(combined_df, PROPERTY_FACT.key, "price")
        )
        facts = views.build_facts_from_histogram(with_all_areas_rows(histogram))
        date_keys = dates.select("price_date")
        run_concurrently(
            target.spark,
            lambda: merge(target, RENT_HISTOGRAM, histogram, date_filter, date_keys),
            lambda: merge(target, PROPERTY_FACT, facts, date_filter, date_keys),
            lambda: target.replace(
                DATE_DIM,
                target.read(DATE_DIM).union(DATE_DIM.conform(dates)).distinct(),
            ),
            lambda: target.has(AREA_DIM)
            or target.replace(AREA_DIM, views.build_area_dim(batch_history)),
        )

    return start_transactional_sink(
        "rent_facts", prices, target, process_batch, interval, stateful=False
    )


def stream_rent_facts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the stored prices into a rent fact table and return it."""
    target = Warehouse(spark, new_scratch_folder(spark, "stream"))
    start_rent_facts(
        TableFolder(spark, location).stream(PRICES), location, target
    ).awaitTermination()
    return target.read(PROPERTY_FACT)
