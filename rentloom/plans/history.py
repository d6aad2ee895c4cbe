"""Joins and filters over the store's listings, rents and areas, shared by the mart and the reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, min_by

from rentloom.functions.geo import postal_area
from rentloom.operators.joins import lookup_join
from rentloom.sources.folder import TableSource
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import AREA_CODES, PRICES, PROPERTIES

# Area code and district labels for market-wide totals.
ALL_AREAS = "all"
ALL_DISTRICTS = "all districts"


@dataclass(frozen=True)
class History:
    """The price, property and area-code tables.

    A listing has at most one price row per day, so joins and windows on ``prop_id`` can't be skewed.
    """

    prices: DataFrame
    properties: DataFrame
    area_codes: DataFrame

    @classmethod
    def of(cls, store: TableSource) -> History:
        """Read the history tables from ``store``."""
        return cls(store.read(PRICES), store.read(PROPERTIES), store.read(AREA_CODES))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> History:
        """Read the history from ``location``, either a store or a plain folder of its tables."""
        return cls.of(TableCatalog(spark, location))

    def where(self, condition: Column) -> History:
        """Return a copy with the price rows filtered by ``condition``."""
        return replace(self, prices=self.prices.where(condition))

    def latest(self, dates: DataFrame | None = None) -> History:
        """Filter to the most recent run. Listings absent from that run are no longer on the market.

        Pass a table of all price ``dates``, if available, to avoid scanning the prices.
        """
        return self.where(
            col("price_date")
            == latest_run_date(self.prices if dates is None else dates)
        )

    def with_real_rents(self) -> History:
        """Filter to positive prices, since null or zero rents carry no market information."""
        return self.where(col("price") > 0)

    @property
    def listings(self) -> DataFrame:
        """Prices joined to their properties."""
        return self.prices.join(self.properties, "prop_id")

    @cached_property
    def sightings(self) -> DataFrame:
        """Prices joined to their properties, with ``area_code`` and ``district`` where the area lookup matches."""
        # Join areas last: Spark overestimates a join's size and would otherwise treat prices as the smaller side.
        return self._with_listed_areas(
            self.prices.join(self._postal_properties, "prop_id")
        )

    @cached_property
    def properties_with_areas(self) -> DataFrame:
        """Properties with ``area_code`` and ``district``, both null if the postal area isn't in ``area_codes``."""
        return self._with_listed_areas(self._postal_properties)

    @property
    def _postal_properties(self) -> DataFrame:
        return self.properties.withColumn("area", postal_area(col("postcode")))

    def _with_listed_areas(self, df: DataFrame) -> DataFrame:
        area_lookup = self.area_codes.withColumn("area", col("area_code"))
        return lookup_join(df, area_lookup, ["area"], ["prop_id"]).drop("area")


def latest_run_date(prices: DataFrame) -> Column:
    """Return the maximum ``price_date`` as a scalar subquery that Spark can use for partition pruning."""
    return prices.agg(F.max("price_date")).scalar()


def get_run_dates(prices: DataFrame) -> list[date]:
    """Return the distinct price dates in ascending order. Collecting is safe, with at most one row per day."""
    return sorted(
        row.price_date for row in prices.select("price_date").distinct().collect()
    )


def date_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a partition-pruning predicate that restricts ``column`` to the dates present in ``df``."""
    return col(column).isin(get_run_dates(df.select(col(column).alias("price_date"))))


def with_all_areas_rows(df: DataFrame) -> DataFrame:
    """Emit each row once with its own ``area_code``, if not null, and once with the ``all`` rollup code."""
    areas = explode(array("area_code", lit(ALL_AREAS)))
    return df.withColumn("area_code", areas).where(col("area_code").isNotNull())


def get_first_and_last_rents(prices: DataFrame) -> DataFrame:
    """Return each listing's first and last positive price, with their dates."""
    return (
        prices.where(col("price") > 0)
        .groupBy("prop_id")
        .agg(
            F.min("price_date").alias("first_date"),
            min_by("price", "price_date").alias("first_price"),
            F.max("price_date").alias("last_date"),
            max_by("price", "price_date").alias("last_price"),
        )
    )
