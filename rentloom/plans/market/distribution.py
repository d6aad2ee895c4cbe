"""Compare each rent with its daily distribution. Statistics are aggregated first, then joined back to the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rentloom.operators import quantiles
from rentloom.operators.joins import lookup_join
from rentloom.plans.history import ALL_AREAS, History, with_all_areas_rows
from rentloom.plans.mart.views import rent_histogram
from rentloom.session import checkpoint

_GROUP_COLUMNS = ["price_date", "area_code"]
_PRICE_COLUMNS = ["prop_id", "price_date", "area_code", "price"]


def with_medians(history: History) -> DataFrame:
    """Return each price row with the exact daily medians of its listed area and of the whole market."""
    histogram = with_all_areas_rows(rent_histogram(history))
    medians = checkpoint(
        histogram.groupBy(*_GROUP_COLUMNS).agg(
            quantiles.median("price").alias("area_median")
        )
    )
    market_medians = medians.where(col("area_code") == ALL_AREAS).selectExpr(
        "price_date", "area_median AS all_median"
    )
    prices = lookup_join(
        history.sightings.select(*_PRICE_COLUMNS),
        market_medians,
        ["price_date"],
        ["prop_id"],
    )
    return lookup_join(prices, medians, _GROUP_COLUMNS, ["prop_id"]).select(
        *_PRICE_COLUMNS, "area_median", "all_median"
    )


def find_outliers(
    history: History, iqr_factor: float = 3.0, min_prices: int = 8
) -> DataFrame:
    """Return rents more than ``iqr_factor`` interquartile ranges below Q1 or above Q3 for their area and date."""
    history = history.where(col("price").isNotNull())
    quartiles = (
        rent_histogram(history)
        .where(col("area_code").isNotNull())
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            quantiles.quantile("price", 0.25).alias("q1"),
            quantiles.quantile("price", 0.75).alias("q3"),
            quantiles.row_count().alias("prices"),
        )
        .where(col("prices") >= min_prices)
    )
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    direction = when(price < q1 - iqr_factor * (q3 - q1), "low").when(
        price > q3 + iqr_factor * (q3 - q1), "high"
    )
    return (
        lookup_join(
            history.sightings,
            checkpoint(quartiles),
            _GROUP_COLUMNS,
            ["prop_id"],
            "inner",
        )
        .select(*_PRICE_COLUMNS, q1, q3, direction.alias("direction"))
        .where(col("direction").isNotNull())
    )


def price_with_medians(spark: SparkSession, location: str) -> DataFrame:
    """Return each price row with the daily median rent of its area and of the whole market."""
    return with_medians(History.open(spark, location))


def rent_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return prices that are outliers for their area and date, such as weekly rents and sale prices."""
    return find_outliers(History.open(spark, location))
