"""Publish the mart to stable paths, so dashboards pick up each refresh without being reconfigured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from rentloom.operators.constraints import count_violations, raise_on_violations
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.ingest.loads import load_listings
from rentloom.plans.ingest.screening import CardBatch
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.plans.mart.live import compute_control_totals
from rentloom.plans.mart.refresh import MART_TABLES, refresh
from rentloom.session import new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.outlet import FileSink
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import SCRAPED_CARDS

PUBLISHED = "published"


def publish(mart: Warehouse) -> FileSink:
    """Copy the four mart tables to ``published/<table>.parquet`` under the mart location, if key constraints pass."""
    dfs_by_table = {table: mart.require(table).read(table) for table in MART_TABLES}
    sink = FileSink(mart.spark, f"{mart.location}/{PUBLISHED}")
    sink.publish(
        dfs_by_table,
        check=lambda staging: raise_on_violations(
            count_violations(MART_TABLES, staging.read)
        ),
    )
    return sink


def publish_mart_tables(spark: SparkSession, location: str) -> DataFrame:
    """Publish a new mart, then republish it after a load and a refresh.

    Returns control totals for both stages, computed directly from the published Parquet files.
    """
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    mart_location = new_scratch_folder(spark, "mart")

    def refresh_and_summarise(stage: str) -> DataFrame:
        sink = publish(refresh(spark, store.location, mart_location))
        return compute_control_totals(
            {table.name: spark.read.parquet(sink.path(table)) for table in MART_TABLES},
            stage,
        )

    initial_totals = refresh_and_summarise("created")
    load_listings(
        store, CardBatch(tables.read(SCRAPED_CARDS)), build_location_lookup(tables)
    )
    path = format_string(f"{PUBLISHED}/%s.parquet", "name").alias("published_as")
    totals = initial_totals.union(refresh_and_summarise("refreshed"))
    return totals.select(
        "stage",
        col("name").alias("table_name"),
        path,
        "row_count",
        "last_date",
        "price_sum",
    )
