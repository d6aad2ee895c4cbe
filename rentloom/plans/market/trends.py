"""Median rent trends by run, month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    grouping,
    lag,
    month,
    rank,
    trunc,
    unix_date,
    when,
    year,
)

from rentloom.operators import quantiles
from rentloom.plans.history import History
from rentloom.plans.mart.views import rent_facts

_GRAINS = {
    "month_district": ("year_number", "month_number", "district"),
    "month": ("year_number", "month_number"),
    "year_district": ("year_number", "district"),
    "year": ("year_number",),
    "total": (),
}


def compute_median_trends(facts: DataFrame, window_days: int = 28) -> DataFrame:
    """Return each area's median, its change since the area's previous run and its ``window_days`` moving average."""
    area_window = Window.partitionBy("area_code").orderBy(unix_date("price_date"))
    return facts.select(
        "price_date",
        "area_code",
        "median_price",
        lag("price_date").over(area_window).alias("previous_date"),
        (
            col("median_price").cast("bigint") - lag("median_price").over(area_window)
        ).alias("median_change"),
        avg("median_price")
        .over(area_window.rangeBetween(1 - window_days, 0))
        .alias("moving_median"),
    )


def compute_yoy_growth(history: History) -> DataFrame:
    """Compute year-over-year growth in monthly median rent for each known area, ranked within each month."""
    rents = history.with_real_rents().sightings.where(col("area_code").isNotNull())
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("area_code").orderBy(month_index).rangeBetween(-12, -12)
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc_nulls_last("ratio"))
    return (
        quantiles.histogram(
            rents,
            ["area_code", trunc("price_date", "month").alias("month_start")],
            "price",
        )
        .groupBy("area_code", "month_start")
        .agg(quantiles.median("price").alias("median_price"))
        .withColumn("median_year_ago", F.max("median_price").over(prior_year_window))
        .withColumn("ratio", col("median_price") / col("median_year_ago"))
        .withColumn(
            "growth_rank", when(col("ratio").isNotNull(), rank().over(rank_window))
        )
    )


def compute_rent_rollup(history: History) -> DataFrame:
    """Aggregate row count, distinct listings, and mean and median rent by year, month and district, with subtotals.

    A listing never changes district, so counting only its first row per month, per year and overall
    makes the distinct counts additive. Every grouping set can then be computed from a single histogram.
    """
    previous_date = lag("price_date").over(
        Window.partitionBy("prop_id").orderBy("price_date")
    )
    is_first_in_period = {
        unit: ~trunc("previous", unit).eqNullSafe(trunc("price_date", unit))
        for unit in ("month", "year")
    }
    histogram = (
        history.sightings.withColumn("previous", previous_date)
        .groupBy(
            year("price_date").alias("year_number"),
            month("price_date").alias("month_number"),
            "district",
            "price",
        )
        .agg(
            count("*").alias(quantiles.FREQUENCY),
            count_if(is_first_in_period["month"]).alias("new_in_month"),
            count_if(is_first_in_period["year"]).alias("new_in_year"),
            count_if(col("previous").isNull()).alias("new_in_total"),
        )
    )
    by_year, by_month, by_district = (
        grouping(name) == 0 for name in _GRAINS["month_district"]
    )
    period = when(by_month, "month").when(by_year, "year").otherwise("total")
    listing_count = (
        when(by_month, F.sum("new_in_month"))
        .when(by_year, F.sum("new_in_year"))
        .otherwise(F.sum("new_in_total"))
    )
    return (
        histogram.groupingSets(list(_GRAINS.values()), *_GRAINS["month_district"])
        .agg(
            concat_ws("_", period, when(by_district, "district")).alias("grain"),
            quantiles.row_count().alias("price_rows"),
            listing_count.alias("listings"),
            quantiles.mean("price").alias("avg_price"),
            quantiles.median("price").alias("median_price"),
        )
        .where(col("district").isNotNull() | ~col("grain").endswith("district"))
        .select(
            "grain",
            *_GRAINS["month_district"],
            "price_rows",
            "listings",
            "avg_price",
            "median_price",
        )
    )


def area_rent_trends(spark: SparkSession, location: str) -> DataFrame:
    """Return the median rent per area and run, with its run-over-run change and a four-week moving average."""
    return compute_median_trends(rent_facts(History.open(spark, location)))


def rent_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare each area's monthly median rent with the same month a year earlier, and rank the areas by growth."""
    return compute_yoy_growth(History.open(spark, location))


def monthly_rent_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up rents by year, month and district. Subtotals are computed from price rows to keep medians exact."""
    return compute_rent_rollup(History.open(spark, location))
