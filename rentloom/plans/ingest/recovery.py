"""Use fault injection on a clone of the store to verify that an interrupted ingest can be safely rerun."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, lit

from rentloom.plans.ingest.loads import ingest
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse, WriteListener
from rentloom.tables import PRICES, PROPERTIES, Table

# Counting distinct listings uses memory for every price row, regardless of how well the rows compress on disk.
PRICES_PER_TASK = 500_000


class InjectedFailure(Exception):
    """Raised to simulate a job failure during a recovery check."""


def fail_after_writing(table: Table) -> WriteListener:
    """Return a listener that injects a worst-case failure: after ``table`` is written but before it is committed."""

    def listener(written_table: Table) -> None:
        if written_table.name == table.name:
            raise InjectedFailure(f"Stopped after writing {table.name}")

    return listener


def ingest_resume_after_stop(spark: SparkSession, location: str) -> DataFrame:
    """Interrupt an ingest between its property and price commits, rerun it, and return price totals per date.

    Raises if the interrupted job's uncommitted prices were visible, or if the rerun reloaded a property.
    """
    tables = TableFolder(spark, location)
    store_location = shallow_clone_store(tables).location
    with suppress(InjectedFailure):
        ingest(spark, location, store_location, on_written=fail_after_writing(PRICES))

    loads = {load.table: load for load in ingest(spark, location, store_location)}
    if (
        loads[PROPERTIES].rows_loaded
        or loads[PRICES].rows_before != tables.read(PRICES).count()
    ):
        raise RuntimeError(
            f"The storage at {store_location} didn't keep the stopped ingest's commits apart"
        )

    return compute_price_totals(
        Warehouse(spark, store_location).read(PRICES), tables.read(PROPERTIES)
    )


def compute_price_totals(prices: DataFrame, properties: DataFrame) -> DataFrame:
    """Aggregate ``prices`` by date: row count, distinct listings, rows unmatched in ``properties`` and price sum.

    Rows are repartitioned by listing, with the partition count scaled to the row count, so each task only
    shuffles its partial aggregates.
    """
    default_partitions = int(
        prices.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(prices.count() // PRICES_PER_TASK + 1, default_partitions)
    existing_ids = properties.select(
        "prop_id", lit(True).alias("was_stored")
    ).repartition(num_partitions, "prop_id")
    return (
        prices.repartition(num_partitions, "prop_id")
        .join(existing_ids.hint("merge"), "prop_id", "left")
        .groupBy("price_date")
        .agg(
            count("*").alias("price_rows"),
            countDistinct("prop_id").alias("properties"),
            count_if(col("was_stored").isNull()).alias("new_property_rows"),
            F.sum("price").alias("price_sum"),
        )
    )
