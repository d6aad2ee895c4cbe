"""Geospatial expressions for postcodes, grid cells and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    substring_index,
)

EARTH_RADIUS_M = 6_371_000

# Grid cells are 0.005 degrees per side, which covers a few streets.
CELLS_PER_DEGREE = 200

# Stored coordinates have eight decimal places.
COORDINATE_SCALE = 10**8


def postal_area(postcode: Column) -> Column:
    """Extract the outward code (the text before any space), e.g. ``SW2`` from both ``SW2 1AA`` and ``SW2``."""
    return substring_index(postcode, " ", 1)


def grid_cell(coordinate: Column, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Return the grid row or column index of a decimal coordinate. Boundary values fall in the higher cell."""
    return floor(coordinate * cells_per_degree).cast("int")


def grid_cell_columns(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Derive the ``cell_y`` and ``cell_x`` columns from ``latitude`` and ``longitude``."""
    return [
        grid_cell(col("latitude"), cells_per_degree).alias("cell_y"),
        grid_cell(col("longitude"), cells_per_degree).alias("cell_x"),
    ]


def to_fixed_point(coordinate: Column) -> Column:
    """Convert a stored coordinate to a fixed-point integer for exact arithmetic."""
    return (coordinate * COORDINATE_SCALE).cast("bigint")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle (haversine) distance between two points, rounded to the nearest metre."""
    lat_a = radians(latitude_a)
    lat_b = radians(latitude_b)
    delta_lon = radians(longitude_b) - radians(longitude_a)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin(delta_lon / 2) ** 2
    )
    metres = (
        2
        * EARTH_RADIUS_M
        * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, lit(0.0))))
    )
    return F.round(metres).try_cast("bigint")
