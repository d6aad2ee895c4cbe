"""Forecasts of each area's median rent.

Most listings carry over between runs, so medians change gradually. The forecast is an exponentially smoothed
level, adjusted by a damped share of the long-run market-wide drift. Per-area drift is not used because it is
mostly noise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from rentloom.plans.history import ALL_AREAS, History, get_run_dates
from rentloom.plans.mart.views import rent_facts
from rentloom.session import checkpoint

# Weight of each run in the smoothed level, relative to the following run.
_SMOOTHING_FACTOR = 0.15

# Drift is the median daily growth rate over a lag of _DRIFT_RUNS runs, capped by the available history.
# _DAMPING is the fraction of that drift applied to the forecast.
_DRIFT_RUNS = 26
_DAMPING = 0.5


def forecast_medians(facts: DataFrame, forecast_dates: Sequence[date]) -> DataFrame:
    """Return a ``forecast_median`` on each of ``forecast_dates`` for every area with a median in ``facts``."""
    area_window = Window.partitionBy("area_code").orderBy(desc("price_date"))
    median = col("median_price")
    day = unix_date("price_date")
    weight = col("weight")
    series = facts.where(median.isNotNull())

    market_series = series.where(col("area_code") == ALL_AREAS)
    lag = max(1, min(_DRIFT_RUNS, market_series.count() - 1))
    lagged_median, lagged_day = (
        lead(column, lag).over(area_window) for column in (median, day)
    )
    daily_growth = ((try_divide(median, lagged_median) - 1) / (day - lagged_day)).alias(
        "growth"
    )
    drift = market_series.select(daily_growth).agg(F.median("growth")).scalar()

    levels = (
        series.withColumn(
            "weight", F.pow(lit(_SMOOTHING_FACTOR), row_number().over(area_window))
        )
        .groupBy("area_code")
        .agg(
            (F.sum(weight * median) / F.sum(weight)).alias("level"),
            (F.sum(weight * day) / F.sum(weight)).alias("level_day"),
        )
    )
    forecast = col("level") * (
        1 + _DAMPING * coalesce(drift, lit(0.0)) * (day - col("level_day"))
    )
    return levels.withColumn(
        "price_date", explode(lit(list(forecast_dates)).cast("array<date>"))
    ).select("area_code", "price_date", F.round(forecast, 2).alias("forecast_median"))


def backtest(history: History, horizon_runs: int = 8) -> DataFrame:
    """Forecast the last ``horizon_runs`` runs from the earlier ones, and return forecast and actual medians."""
    holdout_dates = get_run_dates(history.prices)[-horizon_runs:]
    facts = checkpoint(
        rent_facts(history).select("area_code", "price_date", "median_price")
    )
    return (
        forecast_medians(
            facts.where(~col("price_date").isin(holdout_dates)), holdout_dates
        )
        .join(facts, ["area_code", "price_date"], "left")
        .select(
            "area_code",
            "price_date",
            col("median_price").alias("actual_median"),
            "forecast_median",
        )
    )


def forecast_area_rent(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each area's median rent eight runs ahead, backtested on the latest eight runs."""
    return backtest(History.open(spark, location))
