"""A stratified sample of the price history, small enough for the dashboard to import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from rentloom.operators.sampling import stratified_sample
from rentloom.plans.history import History


def sample_by_month_and_area(
    history: History, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` price rows per month and area, weighted so that estimated totals are unbiased."""
    month = trunc("price_date", "month").alias("month")
    prices = history.sightings.select(
        "prop_id", "price_date", "area_code", "price", month
    )
    return stratified_sample(
        prices, ["month", "area_code"], ["prop_id", "price_date"], sample_size, seed
    ).drop("month")


def dashboard_sample(spark: SparkSession, location: str) -> DataFrame:
    """Return a deterministic, weighted sample of 100 price rows per month and area; unknown areas form one group."""
    return sample_by_month_and_area(History.open(spark, location))
