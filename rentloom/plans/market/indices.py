"""Rent indices that control for changes in the mix of listed properties."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    lag,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    trunc,
    when,
)

from rentloom.plans.history import History, get_first_and_last_rents
from rentloom.session import checkpoint
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import PRICES


def compute_chained_index(prices: DataFrame) -> DataFrame:
    """Compute a chained index (base 100) from the geometric mean rent ratio of listings in consecutive runs."""
    listing_window = Window.partitionBy("prop_id").orderBy("price_date")
    run_window = Window.orderBy("price_date")
    rent = when(col("price") > 0, col("price"))
    steps = (
        prices.select(
            "price_date",
            lag("price_date").over(listing_window).alias("seen_before"),
            log(rent / lag(rent).over(listing_window)).alias("log_ratio"),
        )
        .groupBy("price_date", "seen_before")
        .agg(count("log_ratio").alias("pairs"), avg("log_ratio").alias("log_ratio"))
    )
    # For each run, only the step with the latest start date can start at the previous run.
    latest_steps = steps.groupBy("price_date").agg(
        F.max(struct("seen_before", "pairs", "log_ratio")).alias("step")
    )
    link = when(
        col("step.seen_before") == lag("price_date").over(run_window), col("step")
    )
    log_ratio = coalesce("link.log_ratio", lit(0.0))
    return latest_steps.withColumn("link", link).select(
        "price_date",
        coalesce("link.pairs", lit(0)).alias("pairs"),
        exp(log_ratio).alias("link_ratio"),
        (100 * exp(F.sum(log_ratio).over(run_window))).alias("rent_index"),
    )


def compute_repeat_index(history: History) -> DataFrame:
    """Compute a monthly index of opening rents from addresses listed in at least two months.

    Fits the fixed-effects model ``ln(rent) = address effect + month effect`` by least squares. Spark
    eliminates the address effects and aggregates the normal equations for the month effects. The system's
    size depends only on the number of months, so it is solved exactly on the driver. The index is null for
    months not connected to the first month through shared addresses.
    """
    openings = get_first_and_last_rents(history.prices).join(
        history.properties, "prop_id"
    )
    address_stats = checkpoint(
        openings.groupBy("address", trunc("first_date", "month").alias("month"))
        .agg(count("*").alias("n"), F.sum(log("first_price")).alias("log_sum"))
        .groupBy("address")
        .agg(
            map_from_entries(
                collect_list(struct("month", struct("n", "log_sum")))
            ).alias("months"),
            F.sum("n").alias("address_n"),
            (F.sum("log_sum") / F.sum("n")).alias("address_mean"),
        )
        .where(size("months") > 1)
    )
    address_months = address_stats.select(
        "*", explode("months").alias("month_start", "own")
    )
    months = sorted(
        row.month_start
        for row in address_months.select("month_start").distinct().collect()
    )
    weight = col("own.n") / col("address_n")
    overlaps = (
        F.sum(weight * coalesce(col("months")[lit(month)]["n"], lit(0)))
        for month in months
    )
    equations = checkpoint(
        address_months.groupBy("month_start").agg(
            F.sum("own.n").alias("observations"),
            array(*overlaps).alias("overlaps"),
            F.sum(col("own.log_sum") - col("own.n") * col("address_mean")).alias(
                "excess"
            ),
        )
    )
    index_values = lit(_solve_monthly_index(sorted(equations.collect()))).cast(
        "array<double>"
    )
    position = array_position(lit(months).cast("array<date>"), col("month_start")).cast(
        "int"
    )
    return equations.select(
        "month_start",
        "observations",
        element_at(index_values, position).alias("rent_index"),
    )


def _solve_monthly_index(equations: Sequence[Row]) -> list[float | None]:
    """Solve the normal equations, sorted by month, for each month's index. The first month's effect is zero."""
    if not equations:
        return []
    _, observations, overlaps, demeaned_sums = map(np.array, zip(*equations))
    is_connected = np.arange(len(equations)) == 0
    while (frontier := overlaps[is_connected].any(axis=0) & ~is_connected).any():
        is_connected |= frontier
    free_idx = np.flatnonzero(is_connected)[1:]
    effects = np.zeros(len(equations))
    effects[free_idx] = np.linalg.solve(
        (np.diag(observations) - overlaps)[np.ix_(free_idx, free_idx)],
        demeaned_sums[free_idx],
    )
    return [
        float(100 * np.exp(effect)) if connected else None
        for effect, connected in zip(effects, is_connected)
    ]


def like_for_like_index(spark: SparkSession, location: str) -> DataFrame:
    """Return a chained index of asking rents, based on listings present in consecutive runs."""
    return compute_chained_index(TableCatalog(spark, location).read(PRICES))


def repeat_rent_index(spark: SparkSession, location: str) -> DataFrame:
    """Return a monthly index of opening rents that controls for differences between addresses."""
    return compute_repeat_index(History.open(spark, location))
