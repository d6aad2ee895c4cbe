"""Spatial rent analysis based on coordinates rather than postal areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, min_by, struct

from rentloom.functions.geo import grid_cell_columns, to_fixed_point
from rentloom.operators import quantiles
from rentloom.operators.components import with_components
from rentloom.operators.nearest import nearest_neighbours
from rentloom.plans.history import History
from rentloom.session import checkpoint

# In London a degree of longitude is 0.62 of a degree of latitude, or 31:50 as integer weights.
_EAST_WEIGHT, _NORTH_WEIGHT = 31, 50

# Cell ids are in row-major order; the row width exceeds the range of longitudes the store can hold.
_CELLS_PER_ROW = 2**20
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)


def find_comparables(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each listing's ``k`` nearest neighbours and their rents, breaking ties by lowest id."""
    points = listings.select(
        (to_fixed_point(col("longitude")) * _EAST_WEIGHT).alias("x"),
        (to_fixed_point(col("latitude")) * _NORTH_WEIGHT).alias("y"),
        struct("prop_id", "price").alias("item"),
    )
    return nearest_neighbours(checkpoint(points), k).select(
        "item.prop_id",
        col("rank").alias("neighbour_rank"),
        "item.price",
        col("neighbour.prop_id").alias("neighbour_id"),
        col("neighbour.price").alias("neighbour_price"),
    )


def find_hotspots(
    listings: DataFrame, premium_percent: int = 10, min_rows: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells whose median rent is at least ``premium_percent`` above the market median.

    Cells are adjacent if they share a side or corner. Each hotspot is identified by its southernmost cell,
    with ties going to the westernmost.
    """
    histogram = checkpoint(quantiles.histogram(listings, grid_cell_columns(), "price"))
    market_median = (
        quantiles.merged(histogram, [], "price").agg(quantiles.median("price")).scalar()
    )
    hotspot_cells = checkpoint(
        histogram.groupBy("cell_y", "cell_x")
        .agg(
            quantiles.row_count().alias("price_rows"),
            quantiles.median("price").alias("median_price"),
        )
        .where(col("price_rows") >= min_rows)
        .where(100 * col("median_price") >= (100 + premium_percent) * market_median)
        .withColumn(
            "cell", col("cell_y").cast("bigint") * _CELLS_PER_ROW + col("cell_x")
        )
    )
    neighbours = explode(
        array(*(col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = hotspot_cells.select(col("cell").alias("a"), neighbours.alias("b"))
    edges = edges.join(hotspot_cells.select(col("cell").alias("b")), "b", "left_semi")
    return with_components(
        hotspot_cells,
        "cell",
        edges,
        hotspot_y=min_by("cell_y", "cell"),
        hotspot_x=min_by("cell_x", "cell"),
        hotspot_cells=count("*"),
    ).drop("cell")


def nearest_comparables(spark: SparkSession, location: str) -> DataFrame:
    """Return the five nearest current listings to each current listing, for rent comparison."""
    return find_comparables(
        History.open(spark, location).latest().with_real_rents().listings
    )


def rent_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Return clusters of adjacent grid cells whose historical median rent is at least 10% above the market's."""
    return find_hotspots(History.open(spark, location).with_real_rents().listings)
