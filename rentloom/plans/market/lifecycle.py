"""Listing lifecycle reports: rent changes, spells, turnover and time on market."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    product,
    row_number,
    try_divide,
    when,
)

from rentloom.operators.intervals import number_episodes
from rentloom.operators.joins import lookup_join
from rentloom.plans.history import History, latest_run_date
from rentloom.session import checkpoint
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import PRICES


def find_rent_changes(prices: DataFrame) -> DataFrame:
    """Return each rent that differs from the listing's previous non-null rent, regardless of the time gap."""
    return (
        prices.where(col("price").isNotNull())
        .select(
            "prop_id",
            "price_date",
            lag("price_date").over(_listing_window()).alias("previous_date"),
            lag("price").over(_listing_window()).alias("old_price"),
            col("price").alias("new_price"),
        )
        .where(col("old_price") != col("new_price"))
        .withColumn("change_ratio", try_divide("new_price", "old_price"))
        .withColumn("change_no", row_number().over(_listing_window()))
    )


def compute_spells(
    prices: DataFrame, max_gap: timedelta = timedelta(days=14)
) -> DataFrame:
    """Sessionize each listing's price rows into spells on the market, split at gaps longer than ``max_gap``."""
    priced_date = when(col("price").isNotNull(), col("price_date"))
    first_date = F.min("price_date")
    last_date = F.max("price_date")
    return (
        number_episodes(
            prices, ["prop_id"], "price_date", "price_date", max_gap, "spell_no"
        )
        .groupBy("prop_id", "spell_no")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (datediff(last_date, first_date) + 1).alias("days_listed"),
            count("*").alias("sightings"),
            min_by("price", priced_date).alias("first_price"),
            max_by("price", priced_date).alias("last_price"),
        )
        .withColumn("is_open", col("last_date") == latest_run_date(prices))
    )


def compute_turnover(history: History) -> DataFrame:
    """Count new, continuing, returned and removed listings per run and area."""
    run_window = Window.orderBy("price_date")
    runs = (
        history.prices.select("price_date")
        .distinct()
        .withColumns(
            {
                "previous_run": lag("price_date").over(run_window),
                "next_run": lead("price_date").over(run_window),
            }
        )
    )
    observations = history.sightings.withColumns(
        {
            "seen_before": lag("price_date").over(_listing_window()),
            "seen_next": lead("price_date").over(_listing_window()),
        }
    )
    status_counts = (
        lookup_join(
            observations, checkpoint(runs), ["price_date"], ["prop_id"], "inner"
        )
        .groupBy("price_date", "next_run", "area_code")
        .agg(
            count_if(col("seen_before").isNull()).alias("first_seen"),
            count_if(col("seen_before") == col("previous_run")).alias("continuing"),
            count_if(col("seen_before") < col("previous_run")).alias("returned"),
            count_if(~col("seen_next").eqNullSafe(col("next_run"))).alias("leaving"),
        )
    )
    # Removed listings are reported on the first run they are missing from.
    is_same_run = col("reported_on") == col("price_date")
    return (
        status_counts.withColumn(
            "reported_on", explode(array("price_date", "next_run"))
        )
        .where(is_same_run | (col("leaving") > 0))
        .groupBy("reported_on", "area_code")
        .agg(
            *(
                F.sum(when(is_same_run, col(status)).otherwise(0)).alias(status)
                for status in ("first_seen", "continuing", "returned")
            ),
            F.sum(when(is_same_run, 0).otherwise(col("leaving"))).alias("gone"),
        )
        .withColumnRenamed("reported_on", "price_date")
    )


def compute_survival_curves(history: History) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listing duration for each listed area.

    Listings in the latest run are right-censored: they count as at risk for their observed duration.
    Listings in the first run are excluded because their start dates are unknown.
    """
    first_run = history.prices.agg(F.min("price_date")).scalar()
    lifetimes = (
        history.prices.groupBy("prop_id")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
        .where(col("first_date") > first_run)
        .withColumn("has_ended", col("last_date") < latest_run_date(history.prices))
        .join(
            history.properties_with_areas.where(col("area_code").isNotNull()), "prop_id"
        )
    )
    area_window = Window.partitionBy("area_code")
    survival = product(1 - col("ended") / col("at_risk")).over(
        area_window.orderBy("days_listed")
    )
    return (
        lifetimes.groupBy(
            "area_code", datediff("last_date", "first_date").alias("days_listed")
        )
        .agg(count("*").alias("listings"), count_if("has_ended").alias("ended"))
        .withColumn(
            "at_risk", F.sum("listings").over(area_window.orderBy(desc("days_listed")))
        )
        .where(col("ended") > 0)
        .select(
            "area_code",
            "days_listed",
            "at_risk",
            "ended",
            survival.alias("still_listed"),
        )
    )


def price_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return every increase and decrease in each listing's asking rent."""
    return find_rent_changes(TableCatalog(spark, location).read(PRICES))


def listing_spells(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the price history into spells on the market, with their duration and first and last rent."""
    return compute_spells(TableCatalog(spark, location).read(PRICES))


def listing_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of new, continuing, returned and removed listings per run and area."""
    return compute_turnover(History.open(spark, location))


def time_on_market_curve(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of listings still advertised after each number of days, per area."""
    return compute_survival_curves(History.open(spark, location))


def _listing_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by date. A listing has at most one row per day."""
    return Window.partitionBy("prop_id").orderBy("price_date")
