"""Dashboard metrics for current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, when

from rentloom.functions.geo import grid_cell_columns
from rentloom.operators import quantiles
from rentloom.operators.ranking import top_n
from rentloom.plans.history import History, get_run_dates


def compute_price_histogram(listings: DataFrame, bin_width: int = 200) -> DataFrame:
    """Count listings by rent rounded to the nearest multiple of ``bin_width``; ties round away from zero."""
    nearest_multiple = F.round(col("price") / bin_width).cast("bigint") * bin_width
    return listings.groupBy(nearest_multiple.alias("binned_price")).agg(
        count("*").alias("num_properties")
    )


def compute_district_averages(observations: DataFrame) -> DataFrame:
    """Compute the mean rent and listing count per district, combining all areas in the same district."""
    return (
        observations.where(col("district").isNotNull())
        .groupBy("district")
        .agg(avg("price").alias("avg_price"), count("*").alias("num_properties"))
    )


def aggregate_by_map_cell(listings: DataFrame) -> DataFrame:
    """Compute the listing count and the minimum, median and maximum rent per map cell."""
    return (
        quantiles.histogram(listings, grid_cell_columns(), "price")
        .groupBy("cell_y", "cell_x")
        .agg(
            quantiles.row_count().alias("num_properties"),
            F.min("price").alias("min_price"),
            quantiles.median("price").alias("median_price"),
            F.max("price").alias("max_price"),
        )
    )


def get_cheapest_listings(observations: DataFrame, per_district: int = 10) -> DataFrame:
    """Return the cheapest listings per district, ranked by rent and then by ID. Zero rents are excluded."""
    priced_listings = observations.where(
        col("district").isNotNull() & (col("price") > 0)
    )
    ranked = top_n(
        priced_listings, ["district"], ["price", "prop_id"], per_district, "price_rank"
    )
    return ranked.select("district", "price_rank", "prop_id", "address", "price")


def diff_latest_runs(history: History) -> DataFrame:
    """Return the listings that were added, removed or repriced between the last two runs."""
    old_date, new_date = (
        lit(day).cast("date")
        for day in [None, None, *get_run_dates(history.prices)][-2:]
    )
    is_old = col("price_date").eqNullSafe(old_date)
    is_new = col("price_date").eqNullSafe(new_date)
    change_type = (
        when(~col("was_listed"), "added")
        .when(~col("is_listed"), "removed")
        .when(~col("old_price").eqNullSafe(col("new_price")), "repriced")
    )
    return (
        history.prices.where(is_old | is_new)
        .groupBy("prop_id")
        .agg(
            bool_or(is_old).alias("was_listed"),
            bool_or(is_new).alias("is_listed"),
            F.max(when(is_old, col("price"))).alias("old_price"),
            F.max(when(is_new, col("price"))).alias("new_price"),
        )
        .withColumn("change_type", change_type)
        .where(col("change_type").isNotNull())
        .join(history.properties, "prop_id")
        .select("prop_id", "change_type", "address", "old_price", "new_price")
    )


def price_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of current rents in bins of 200 pounds."""
    return compute_price_histogram(History.open(spark, location).latest().listings)


def price_by_district(spark: SparkSession, location: str) -> DataFrame:
    """Return the average current rent per district."""
    return compute_district_averages(History.open(spark, location).latest().sightings)


def rent_map_grid(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate current rents on a 0.005-degree grid, so a map does not need to load every listing."""
    return aggregate_by_map_cell(History.open(spark, location).latest().listings)


def cheapest_by_district(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten cheapest current listings in each district."""
    return get_cheapest_listings(History.open(spark, location).latest().sightings)


def snapshot_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the listing-level changes between the last two snapshots."""
    return diff_latest_runs(History.open(spark, location))
