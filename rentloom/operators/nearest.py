"""Exact 2D k-nearest-neighbour search, for any point density and with no distance cutoff.

1. Points with identical coordinates are grouped into a *site* that keeps its ``k + 1`` smallest items, the only
   ones that can be returned as neighbours. Duplicate coordinates therefore add no search cost.
2. Sites are sorted along a Z-order curve. The distance to the k-th nearest of a site's neighbours on the curve
   gives a search radius that is guaranteed to contain its true neighbours and is usually a tight bound.
3. Each site probes at most nine surrounding cells in a grid whose cell width is close to its radius.
   Only sites in sparse areas use wide cells, so each cell is probed by a bounded number of sites and the
   cost is linear in the number of sites for each cell width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    expr,
    get,
    hypot,
    lag,
    lit,
    log2,
    posexplode,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from rentloom.operators.joins import lookup_join
from rentloom.operators.ranking import top_n
from rentloom.session import checkpoint

_COORDINATE_BITS = 44
_SITE_COLUMNS = ("x", "y")


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other points for each point as ``item``, 1-based ``rank`` and ``neighbour``.

    ``points`` must have integer coordinates ``x`` and ``y`` below 2**43 in magnitude and a unique,
    sortable ``item``. Distances are compared exactly, and ties are broken by ascending item.
    """
    sites = (
        top_n(points, _SITE_COLUMNS, ["item"], k + 1, "rank")
        .groupBy(*_SITE_COLUMNS)
        .agg(collect_list("item").alias("items"))
    )
    sites = checkpoint(_with_search_radius(sites, k))
    offset_x, offset_y = (
        (col(f"other_{axis}") - col(axis)).cast("decimal(14,0)")
        for axis in _SITE_COLUMNS
    )
    candidates = _join_sites_within_radius(sites).select(
        *_SITE_COLUMNS,
        (offset_x * offset_x + offset_y * offset_y).alias("distance"),
        explode("items").alias("item"),
    )
    nearest_by_site = (
        top_n(candidates, _SITE_COLUMNS, ["distance", "item"], k + 1, "rank")
        .groupBy(*_SITE_COLUMNS)
        .agg(sort_array(collect_list(struct("rank", "item")))["item"].alias("nearest"))
    )
    neighbours = F.slice(F.filter("nearest", lambda item: item != col("item")), 1, k)
    return (
        lookup_join(
            points, checkpoint(nearest_by_site), _SITE_COLUMNS, ["item"], "inner"
        )
        .select("item", posexplode(neighbours).alias("rank", "neighbour"))
        .withColumn("rank", col("rank") + 1)
    )


def _with_search_radius(sites: DataFrame, k: int) -> DataFrame:
    """Add a search ``radius`` containing at least ``k + 1`` items, and the corresponding grid ``level``."""
    z_ordered_sites = (
        sites.withColumn("curve", _z_order(col("x"), col("y")))
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
    )
    curve_window = Window.partitionBy("stretch").orderBy("curve")
    distances = [
        hypot(
            *(
                lag(axis, offset).over(curve_window) - col(axis)
                for axis in _SITE_COLUMNS
            )
        )
        for offset in range(-k, k + 1)
        if offset
    ]
    kth_distance = get(sort_array(array_compact(array(*distances))), k - 1)
    max_radius = lit(2 ** (_COORDINATE_BITS + 1))
    radius = when(size("items") > k, 1).otherwise(
        coalesce(ceil(kth_distance) + 1, max_radius)
    )
    return (
        checkpoint(z_ordered_sites)
        .select(*_SITE_COLUMNS, "items", radius.alias("radius"))
        .withColumn("level", ceil(log2("radius")).cast("int"))
    )


def _join_sites_within_radius(sites: DataFrame) -> DataFrame:
    """Join each site to the ``items`` of all sites within its search radius, including itself."""
    probes = sites.drop("items")
    for axis in _SITE_COLUMNS:
        cell_range = f"sequence(shiftright({axis} - radius, level), shiftright({axis} + radius, level))"
        probes = probes.withColumn(f"cell_{axis}", explode(expr(cell_range)))

    levels = sites.agg(collect_set("level")).first()[0]
    grid_index = sites.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        "level",
        *(
            expr(f"shiftright({axis}, level)").alias(f"cell_{axis}")
            for axis in _SITE_COLUMNS
        ),
        *(col(axis).alias(f"other_{axis}") for axis in _SITE_COLUMNS),
        "items",
    )
    candidates = lookup_join(
        grid_index,
        probes,
        ["level", "cell_x", "cell_y"],
        ["other_x", "other_y"],
        "inner",
    )
    offset_x, offset_y = (
        (col(f"other_{axis}") - col(axis)).cast("double") for axis in _SITE_COLUMNS
    )
    return candidates.where(
        sqrt(offset_x * offset_x + offset_y * offset_y) <= col("radius")
    )


def _z_order(x: Column, y: Column) -> Column:
    """Interleave the bits of both coordinates into a Z-order key with a high and a low word."""
    half_bits = _COORDINATE_BITS // 2

    def spread_bits(coordinate: Column, shift: int) -> Column:
        bits = shiftright(coordinate + 2 ** (_COORDINATE_BITS - 1), shift).bitwiseAND(
            2**half_bits - 1
        )
        # Parsing binary digits as base 4 moves bit i to position 2i.
        return conv(F.bin(bits), 4, 10).cast("bigint")

    return struct(
        (2 * spread_bits(x, half_bits) + spread_bits(y, half_bits)).alias("high"),
        (2 * spread_bits(x, 0) + spread_bits(y, 0)).alias("low"),
    )
