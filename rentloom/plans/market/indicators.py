"""Compare rents with the overnight interest rate and the index fund's closing price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from rentloom.operators.joins import as_of_join
from rentloom.plans.history import History
from rentloom.plans.mart.views import rent_facts
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import CLOSES, RATES


def with_indicators(
    df: DataFrame, as_of_date: Column, rates: DataFrame, closes: DataFrame
) -> DataFrame:
    """As-of join the latest rate and non-null closing price on or before ``as_of_date``."""
    with_rate = as_of_join(df, as_of_date, rates, "rate_date")
    return as_of_join(
        with_rate,
        as_of_date,
        closes.where(col("close_price").isNotNull()),
        "close_date",
    )


def compute_correlations(
    facts: DataFrame,
    rates: DataFrame,
    closes: DataFrame,
    lags: Sequence[int] = (0, 28, 91),
) -> DataFrame:
    """Compute the Pearson correlation between median rent and each indicator, per area and lag in days.

    The correlation is null if there are fewer than three pairs or either series is constant.
    """
    lagged = facts.withColumn("lag_days", explode(lit(list(lags))))
    series = (
        with_indicators(lagged, date_sub("price_date", "lag_days"), rates, closes)
        .withColumns(
            {
                "rate": col("iumsoia").cast("double"),
                "close": col("close_price").cast("double"),
            }
        )
        .unpivot(
            ["area_code", "lag_days", "median_price"],
            ["rate", "close"],
            "indicator",
            "level",
        )
    )
    rent = when(col("level").isNotNull(), col("median_price"))
    level = when(col("median_price").isNotNull(), col("level"))
    is_defined = (
        (count(rent) >= 3) & (F.min(rent) < F.max(rent)) & (F.min(level) < F.max(level))
    )
    pearson = try_divide(covar_pop(rent, level), stddev_pop(rent) * stddev_pop(level))
    return series.groupBy("area_code", "indicator", "lag_days").agg(
        count(rent).alias("pairs"), when(is_defined, pearson).alias("correlation")
    )


def rents_with_indicators(spark: SparkSession, location: str) -> DataFrame:
    """Return the median rent per date and area, with the interest rate and closing price as of that date."""
    store = TableCatalog(spark, location)
    medians = rent_facts(History.of(store)).select(
        "price_date", "area_code", "median_price"
    )
    return with_indicators(
        medians, col("price_date"), store.read(RATES), store.read(CLOSES)
    )


def rent_indicator_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Correlate each area's median rent with both indicators at lags of 0, 4 and 13 weeks."""
    store = TableCatalog(spark, location)
    return compute_correlations(
        rent_facts(History.of(store)), store.read(RATES), store.read(CLOSES)
    )
