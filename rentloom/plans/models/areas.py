"""Infer a property's postal area from the coordinates of properties with a known postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from rentloom.functions.geo import grid_cell_columns
from rentloom.operators.joins import lookup_join
from rentloom.plans.history import History
from rentloom.session import checkpoint

OTHER_AREA = "other"

# Cells per degree, ranging from a single global cell down to cells of about 70 metres.
_GRID_RESOLUTIONS = (0, 6, 25, 100, 400, 1600)


def infer_areas(training: DataFrame, properties: DataFrame) -> DataFrame:
    """Add an ``inferred_area`` to ``properties`` by majority vote of nearby ``training`` rows.

    The vote uses the finest enclosing grid cell that contains a training row. This approximates a
    nearest-neighbour classifier with one aggregation and one join. ``training`` must have a ``known_area``.
    """
    cell_key = ["grid", "cell_y", "cell_x"]
    grid_cells = inline(
        array(
            *(
                struct(lit(grid).alias("grid"), *grid_cell_columns(grid))
                for grid in _GRID_RESOLUTIONS
            )
        )
    )
    majority_areas = (
        training.select("known_area", grid_cells)
        .groupBy(*cell_key, "known_area")
        .count()
        .groupBy(*cell_key)
        .agg(F.max(struct("count", "known_area"))["known_area"].alias("majority"))
    )
    finest_majority = max_by("majority", when(col("majority").isNotNull(), col("grid")))
    return (
        lookup_join(
            properties.select("*", grid_cells),
            checkpoint(majority_areas),
            cell_key,
            ["prop_id"],
        )
        .groupBy(*properties.columns)
        .agg(coalesce(finest_majority, lit(OTHER_AREA)).alias("inferred_area"))
    )


def impute_missing_areas(history: History, holdout_modulus: int = 10) -> DataFrame:
    """Infer areas for properties without a postcode, and for a holdout set used to measure accuracy."""
    label = when(col("postcode").isNotNull(), coalesce("area_code", lit(OTHER_AREA)))
    properties = history.properties_with_areas.select(
        "prop_id", "latitude", "longitude", label.alias("known_area")
    )
    is_training = col("known_area").isNotNull() & (
        col("prop_id") % holdout_modulus != 0
    )
    return infer_areas(
        properties.where(is_training), properties.where(~is_training)
    ).drop("latitude", "longitude")


def infer_area_code(spark: SparkSession, location: str) -> DataFrame:
    """Impute the postal area where the geocoder returned no postcode, with a 10% holdout for validation."""
    return impute_missing_areas(History.open(spark, location))
