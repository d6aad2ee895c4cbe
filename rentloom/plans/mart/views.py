"""Queries that build the mart's fact and dimension tables from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, year

from rentloom.operators import quantiles
from rentloom.plans.history import (
    ALL_AREAS,
    ALL_DISTRICTS,
    History,
    with_all_areas_rows,
)
from rentloom.tables import AREA_DIM, CURRENT_PROPERTIES, PROPERTY_FACT


def rent_histogram(history: History) -> DataFrame:
    """Return price frequencies per date and listed area. Other rows are grouped under a null ``area_code``."""
    return quantiles.histogram(history.sightings, PROPERTY_FACT.key, "price")


def build_facts_from_histogram(histogram: DataFrame) -> DataFrame:
    """Aggregate a rent histogram to the mean and median in whole pounds and the listing count per date and area."""
    return histogram.groupBy(*PROPERTY_FACT.key).agg(
        quantiles.truncated_mean("price").cast("int").alias("avg_price"),
        quantiles.median("price").cast("int").alias("median_price"),
        quantiles.row_count().alias("num_properties"),
    )


def build_area_facts(history: History) -> DataFrame:
    """Build the rent facts per date and listed area."""
    return build_facts_from_histogram(
        rent_histogram(history).where(col("area_code").isNotNull())
    )


def build_market_facts(history: History) -> DataFrame:
    """Build the market-wide rent facts per date, including listings in unlisted or unknown areas."""
    histogram = quantiles.histogram(history.listings, ["price_date"], "price")
    return build_facts_from_histogram(histogram.withColumn("area_code", lit(ALL_AREAS)))


def rent_facts(history: History) -> DataFrame:
    """Compute the union of :func:`build_area_facts` and :func:`build_market_facts` in one scan of the prices."""
    return build_facts_from_histogram(with_all_areas_rows(rent_histogram(history)))


def build_date_dim(history: History) -> DataFrame:
    """Build the date dimension: each distinct price date with its English month name and year."""
    return (
        history.prices.select("price_date")
        .distinct()
        .withColumns(
            {
                "month_name": date_format("price_date", "MMMM"),
                "year_number": year("price_date"),
            }
        )
    )


def build_area_dim(history: History) -> DataFrame:
    """Build the area dimension: the listed areas plus a rollup row for the whole market."""
    area_codes = history.area_codes
    return area_codes.unionByName(
        AREA_DIM.literal(area_codes.sparkSession, [(ALL_AREAS, ALL_DISTRICTS)])
    )


def build_snapshot(history: History, price_dates: DataFrame | None = None) -> DataFrame:
    """Return the listings from the latest run. ``area_code`` is null outside the listed areas."""
    return history.latest(price_dates).sightings.select(*CURRENT_PROPERTIES.columns)


def property_fact(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean, median and count of rents per date, for each listed area and for the whole market."""
    return rent_facts(History.open(spark, location))


def area_fact(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean, median and count of rents per date and listed area."""
    return build_area_facts(History.open(spark, location))


def all_fact(spark: SparkSession, location: str) -> DataFrame:
    """Return the market-wide mean, median and count of rents per date."""
    return build_market_facts(History.open(spark, location))


def date_dim(spark: SparkSession, location: str) -> DataFrame:
    """Return the mart's date dimension."""
    return build_date_dim(History.open(spark, location))


def current_properties(spark: SparkSession, location: str) -> DataFrame:
    """Return the listings active in the latest run, with location, rent and listed area."""
    return build_snapshot(History.open(spark, location))
