"""Spark SQL mart views that query the store directly, without materialising the mart.

A DataFrame is bound to the files that existed when it was created. A SQL view is re-resolved on every query,
so it includes all loads committed since it was defined, including those from other jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from rentloom.plans.extract.geocodes import build_location_lookup
from rentloom.plans.history import ALL_AREAS
from rentloom.plans.ingest.loads import load_listings
from rentloom.plans.ingest.screening import CardBatch
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.session import checkpoint
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import AREA_CODES, PRICES, PROPERTIES, SCRAPED_CARDS

# As in `rentloom.operators.quantiles`, aggregate from a histogram so no task holds a full day's rents in memory.
_FACTS = """
    SELECT price_date, area_code, int(sum(price * frequency) DIV sum(nvl2(price, frequency, NULL))) AS avg_price,
        int(percentile(price, 0.5, frequency)) AS median_price, sum(frequency) AS num_properties
    FROM (
        SELECT price_date, area_code, price, count(*) AS frequency
        FROM (SELECT price_date, explode(array({areas})) AS area_code, price FROM store_sightings)
        WHERE area_code IS NOT NULL
        GROUP BY price_date, area_code, price)
    GROUP BY price_date, area_code"""

_SIGHTINGS = """
    SELECT prop_id, address, postcode, latitude, longitude, area_code, price, price_date
    FROM store_prices JOIN store_properties USING (prop_id)
    LEFT JOIN store_area_codes ON area_code = substring_index(postcode, ' ', 1)"""

VIEWS = {
    "area_fact": _FACTS.format(areas="area_code"),
    "all_fact": _FACTS.format(areas=f"'{ALL_AREAS}'"),
    "property_fact": _FACTS.format(areas=f"area_code, '{ALL_AREAS}'"),
    "date_dim": """
        SELECT price_date, date_format(price_date, 'MMMM') AS month_name, year(price_date) AS year_number
        FROM store_prices GROUP BY price_date""",
    "current_properties": "SELECT * FROM store_sightings WHERE price_date = (SELECT max(price_date) FROM store_prices)",
}


def register_views(store: TableCatalog) -> None:
    """Register ``VIEWS`` as temporary views, backed by ``store_*`` views over the committed rows of ``store``."""
    source_views = {
        f"store_{table.name}": store.live_query(table)
        for table in (PRICES, PROPERTIES, AREA_CODES)
    }
    for name, query in {**source_views, "store_sightings": _SIGHTINGS, **VIEWS}.items():
        store.warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def compute_control_totals(
    dfs_by_name: Mapping[str, DataFrame], stage: str
) -> DataFrame:
    """Compute and checkpoint control totals for each mart table or view, to compare one ``stage`` with another.

    Returns ``row_count``, ``last_date``, ``listings`` and ``price_sum`` per ``name``. A total is null if its source
    column is missing.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        def coalesce_existing(*columns: str, data_type: str = "bigint"):
            return coalesce(
                *(column for column in columns if column in df.columns),
                lit(None).cast(data_type),
            )

        return df.agg(
            lit(stage).alias("stage"),
            lit(name).alias("name"),
            count("*").alias("row_count"),
            F.max(coalesce_existing("price_date", data_type="date")).alias("last_date"),
            F.sum(coalesce_existing("num_properties")).alias("listings"),
            F.sum(coalesce_existing("median_price", "price")).alias("price_sum"),
        )

    return checkpoint(
        reduce(DataFrame.union, map(compute_totals, dfs_by_name, dfs_by_name.values()))
    )


def live_mart_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the mart views once on a clone of the store; return control totals before and after loading cards."""
    tables = TableFolder(spark, location)
    store = shallow_clone_store(tables)
    register_views(TableCatalog(spark, store.location))
    totals_before = compute_control_totals(
        {name: spark.table(name) for name in VIEWS}, "before"
    )
    load_listings(
        store, CardBatch(tables.read(SCRAPED_CARDS)), build_location_lookup(tables)
    )
    totals_after = compute_control_totals(
        {name: spark.table(name) for name in VIEWS}, "after"
    )
    return totals_before.union(totals_after).withColumnRenamed("name", "view_name")
