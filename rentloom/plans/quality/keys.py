"""Primary and foreign key checks: existing violations, and those that appending the landed input would cause."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, explode, lit

from rentloom.operators.constraints import count_violations
from rentloom.plans.extract.cards import (
    get_cards_with_valid_id,
    get_cards_with_valid_price,
)
from rentloom.plans.extract.finance import rate_lines
from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.ingest.screening import CardBatch, validate_addresses
from rentloom.session import checkpoint, new_scratch_folder
from rentloom.sources.folder import TableSource
from rentloom.sources.warehouse import TableCatalog, Warehouse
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

# Key columns that don't apply to a table are null.
DUPLICATE_KEYS = Table(
    "repeated_keys",
    {
        "table_name": "string",
        "prop_id": "bigint",
        "key_date": "date",
        "copies": "bigint",
        "is_stored": "boolean",
    },
    key=("table_name", "prop_id", "key_date"),
)

_LOADED_TABLES = (PROPERTIES, PRICES, RATES, CLOSES)


def count_landed_keys(landing: TableSource, store: TableSource) -> DataFrame:
    """Count landed records per primary key (``copies``), and flag keys already in the store (``is_stored``)."""
    cards = get_cards_with_valid_id(landing.read(SCRAPED_CARDS)).withColumnRenamed(
        "run_date", "price_date"
    )
    valid_rates = rate_lines(landing.read(RATE_DOWNLOADS)).where("is_valid")
    bars = landing.read(CLOSE_BARS).withColumn("close_date", col("bar_ts").cast("date"))
    price_keys = cards.groupBy(*PRICES.key).agg(
        countDistinct("card_id").alias("copies")
    )
    key_counts_by_table = {
        PROPERTIES: price_keys.groupBy(*PROPERTIES.key).agg(
            F.sum("copies").alias("copies")
        ),
        PRICES: price_keys,
        RATES: valid_rates.groupBy(*RATES.key).agg(
            countDistinct("download_id", "line_no").alias("copies")
        ),
        CLOSES: bars.groupBy(*CLOSES.key).agg(countDistinct("bar_id").alias("copies")),
    }

    def flag_stored_keys(table: Table) -> DataFrame:
        stored_keys = store.read(table).select(*table.key, lit(True).alias("is_stored"))
        key_counts = key_counts_by_table[table].join(
            stored_keys, list(table.key), "left"
        )
        return key_counts.select(
            lit(table.name).alias("table_name"),
            (col("prop_id") if "prop_id" in table.key else lit(None)).alias("prop_id"),
            (col(table.date_column) if table.date_column else lit(None)).alias(
                "key_date"
            ),
            "copies",
            col("is_stored").isNotNull().alias("is_stored"),
        )

    return reduce(DataFrame.unionByName, map(flag_stored_keys, _LOADED_TABLES))


def audit_keys(
    landing: TableSource, store: TableSource, audit_warehouse: Warehouse
) -> DataFrame:
    """Write duplicate keys and their counts to ``audit_warehouse``, and return key statistics per table."""
    key_counts = checkpoint(count_landed_keys(landing, store))
    is_duplicate = col("copies") > 1
    with audit_warehouse.transaction():
        audit_warehouse.replace(DUPLICATE_KEYS, key_counts.where(is_duplicate))
    summary = key_counts.groupBy("table_name").agg(
        F.sum("copies").alias("candidate_rows"),
        count("*").alias("distinct_keys"),
        count_if(is_duplicate).alias("repeated_keys"),
        F.max("copies").alias("max_copies"),
        count_if("is_stored").alias("stored_keys"),
    )
    names = explode(lit([table.name for table in _LOADED_TABLES])).alias("table_name")
    return (
        audit_warehouse.spark.range(1, numPartitions=1)
        .select(names)
        .join(summary, "table_name", "left")
        .fillna(0)
    )


def find_orphan_prices(
    cards: DataFrame, locations: DataFrame, stored_properties: DataFrame
) -> DataFrame:
    """Return listings with a valid rent whose parent property is neither stored nor loadable from any card."""
    loadable_ids = (
        validate_addresses(CardBatch(cards), locations)
        .where("defect IS NULL")
        .select("prop_id")
        .distinct()
    )
    return (
        get_cards_with_valid_price(cards)
        .groupBy("prop_id", "run_date")
        .agg(countDistinct("card_id").alias("cards"))
        .groupBy("prop_id")
        .agg(
            F.sum("cards").alias("cards"),
            count("*").alias("price_dates"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
        )
        .join(
            loadable_ids.union(stored_properties.select("prop_id")),
            "prop_id",
            "left_anti",
        )
    )


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count the landed primary keys that are duplicated or already stored, per store table."""
    catalog = TableCatalog(spark, location)
    return audit_keys(
        catalog, catalog, Warehouse(spark, new_scratch_folder(spark, "findings"))
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Summarise, per listing, the landed rents that would reference a missing property."""
    catalog = TableCatalog(spark, location)
    return find_orphan_prices(
        catalog.read(SCRAPED_CARDS),
        build_location_lookup(catalog),
        catalog.read(PROPERTIES),
    )


def check_store(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored rows that violate each primary key, not-null, length and foreign key constraint."""
    return count_violations(STORE_TABLES, TableCatalog(spark, location).read)
