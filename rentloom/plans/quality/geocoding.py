"""Geocoding audits: disagreement between providers, and properties located outside their area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from rentloom.functions.geo import (
    COORDINATE_SCALE,
    distance_m,
    is_valid_coordinate,
    postal_area,
    to_fixed_point,
)
from rentloom.operators.joins import lookup_join
from rentloom.operators.quantiles import banded_median
from rentloom.plans.extract.geocodes import ALTERNATE, PRIMARY, get_first_locations
from rentloom.plans.history import History
from rentloom.session import checkpoint
from rentloom.sources.folder import TableFolder

_COORDINATE_COLUMNS = ("latitude", "longitude")


def compare_locations(primary: DataFrame, alternate: DataFrame) -> DataFrame:
    """Return both postcodes and the distance between results for each request that both providers geocoded."""
    points = [
        [col(f"{alias}.{axis}") for axis in _COORDINATE_COLUMNS] for alias in ("p", "a")
    ]
    return (
        primary.alias("p")
        .join(alternate.alias("a"), "request")
        .select(
            "request",
            col("p.postcode").alias("primary_postcode"),
            col("a.postcode").alias("alternate_postcode"),
            (postal_area(col("p.postcode")) == postal_area(col("a.postcode"))).alias(
                "same_area"
            ),
            when(
                is_valid_coordinate(*points[0]) & is_valid_coordinate(*points[1]),
                distance_m(*points[0], *points[1]),
            ).alias("distance_m"),
        )
    )


def find_location_outliers(history: History, max_distance_m: int = 3000) -> DataFrame:
    """Return properties in listed areas that are more than ``max_distance_m`` from their area's median point."""
    geocoded = history.properties_with_areas.where(
        col("area_code").isNotNull()
        & is_valid_coordinate(*map(col, _COORDINATE_COLUMNS))
    )
    coordinates = geocoded.select(
        "area_code",
        *(to_fixed_point(col(axis)).alias(axis) for axis in _COORDINATE_COLUMNS),
    )
    unpivoted = coordinates.unpivot(
        "area_code", list(_COORDINATE_COLUMNS), "axis", "units"
    )
    medians = banded_median(unpivoted, ["area_code", "axis"], "units")
    area_centres = medians.groupBy("area_code").agg(
        *(
            F.max(when(col("axis") == axis, col("median") / COORDINATE_SCALE)).alias(
                f"centre_{axis}"
            )
            for axis in _COORDINATE_COLUMNS
        )
    )
    distance = distance_m(
        *map(col, (*_COORDINATE_COLUMNS, "centre_latitude", "centre_longitude"))
    )
    return (
        lookup_join(
            geocoded, checkpoint(area_centres), ["area_code"], ["prop_id"], "inner"
        )
        .select("prop_id", "area_code", "address", distance.alias("distance_m"))
        .where(col("distance_m") > max_distance_m)
    )


def compute_postcode_coverage(history: History) -> DataFrame:
    """Count the price rows per date that are in listed areas, in unlisted areas or missing a postcode."""
    is_listed = col("area_code").isNotNull()
    has_postcode = col("postcode").isNotNull()
    categories = {
        "listed": is_listed,
        "unlisted": has_postcode & ~is_listed,
        "no_postcode": ~has_postcode,
        "area_only": col("postcode") == col("area_code"),
    }
    return (
        history.sightings.groupBy("price_date")
        .agg(
            count("*").alias("num_properties"),
            *(count_if(cond).alias(name) for name, cond in categories.items()),
        )
        .withColumn("listed_share", col("listed") / col("num_properties"))
    )


def geocoder_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Compare the two geocoders' first results for each address by distance and postal area."""
    landing = TableFolder(spark, location)
    return compare_locations(
        get_first_locations(landing, [PRIMARY]),
        get_first_locations(landing, [ALTERNATE]),
    )


def misplaced_properties(spark: SparkSession, location: str) -> DataFrame:
    """Find stored properties more than 3 km from the centre of their postal area, a sign of bad geocoding."""
    return find_location_outliers(History.open(spark, location))


def area_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Break down the gap between each date's area facts and ``all`` fact: unlisted areas and missing postcodes."""
    return compute_postcode_coverage(History.open(spark, location))
