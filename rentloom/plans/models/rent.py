"""Estimate the rent of a two-bedroom home from its location and listing date.

Log rent is modelled as a linear time trend plus effects for the neighbourhood, postal area, block and
address. Each effect is the mean residual after the coarser levels, shrunk toward zero for small samples,
so an unseen address falls back to the coarser effects. Fitting takes one aggregation per level, and the
effects stay in DataFrames, so the model scales with the number of addresses.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    struct,
    trim,
    trunc,
    unix_date,
    upper,
    when,
)

from rentloom.functions.cards import spelling_key
from rentloom.functions.geo import grid_cell_columns, postal_area
from rentloom.operators import quantiles
from rentloom.operators.joins import lookup_join
from rentloom.plans.history import History, get_first_and_last_rents, latest_run_date
from rentloom.session import checkpoint

# Shrinkage strength: the number of zero-residual pseudo-observations added to each group.
_PRIOR_WEIGHT = 3

# Clip each price to between half and double its estimate, to limit the effect of outliers such as sale prices.
_MAX_RESIDUAL = math.log(2)


def predict_rents(examples: DataFrame) -> DataFrame:
    """Train on the rows with a ``known_price``, and add an ``estimated_price`` to every row.

    ``examples`` must have the property columns and ``first_date``. Estimates are null if no price is known.
    """
    levels = {
        "neighbourhood": struct(*grid_cell_columns(50)),
        "area": postal_area(upper(trim("postcode"))),
        "block": struct(*grid_cell_columns()),
        "building": spelling_key(col("address")),
    }
    df = checkpoint(examples.withColumns(levels))
    df = df.withColumn(
        "estimate", _fit_market_trend(df.where(col("known_price").isNotNull()))
    )
    for level in levels:
        residual = log("known_price") - col("estimate")
        # Decimal sums are order-independent, so the estimates don't depend on the partitioning.
        clipped = greatest(
            least(residual, lit(_MAX_RESIDUAL)), lit(-_MAX_RESIDUAL)
        ).cast("decimal(8,7)")
        effect = F.sum(clipped).cast("double") / (count("*") + _PRIOR_WEIGHT)
        effects = (
            df.where(col("known_price").isNotNull())
            .groupBy(level)
            .agg(effect.alias("effect"))
        )
        df = lookup_join(df, checkpoint(effects), [level], ["prop_id"])
        df = df.withColumn(
            "estimate", col("estimate") + coalesce("effect", lit(0.0))
        ).drop("effect")
    return df.select(
        *examples.columns, F.round(exp("estimate"), 2).alias("estimated_price")
    )


def backtest_recent_rents(
    history: History, holdout_period: timedelta = timedelta(weeks=8)
) -> DataFrame:
    """Return the actual and estimated opening rents of recent listings, training only on older ones."""
    is_recent = col("first_date") > date_sub(
        latest_run_date(history.prices), holdout_period.days
    )
    examples = (
        get_first_and_last_rents(history.prices)
        .select(
            "prop_id",
            "first_date",
            "first_price",
            when(~is_recent, col("first_price")).alias("known_price"),
        )
        .join(history.properties, "prop_id")
    )
    estimates = predict_rents(examples).where(col("known_price").isNull())
    return estimates.select("prop_id", "first_date", "first_price", "estimated_price")


def estimate_rent(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the opening rent of listings first seen in the last eight weeks, training on earlier ones."""
    return backtest_recent_rents(History.open(spark, location))


def _fit_market_trend(training: DataFrame) -> Column:
    """Fit a linear trend to the log of the monthly median rents, and evaluate it at each row's ``first_date``."""
    middle_of_month = (unix_date(trunc("first_date", "month")) + 14).alias("day")
    monthly_levels = (
        quantiles.histogram(training, [middle_of_month], "known_price")
        .groupBy("day")
        .agg(log(quantiles.median("known_price")).alias("level"))
    )
    trend = monthly_levels.agg(
        avg("day"), F.round(avg("level"), 8), F.round(regr_slope("level", "day"), 8)
    )
    mean_day, mean_level, slope = trend.first()
    if mean_level is None:
        return lit(None).cast("double")
    drift = (slope or 0.0) * (unix_date("first_date") - mean_day)
    return mean_level + greatest(least(drift, lit(_MAX_RESIDUAL)), lit(-_MAX_RESIDUAL))
