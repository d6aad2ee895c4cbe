"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from rentloom.plans.history import History, with_all_areas_rows
from rentloom.session import new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import SCRAPED_CARDS, Table

PERCENTILES = (10, 25, 50, 75, 90)

# Unlisted and unknown areas are aggregated under a null area code.
MONTHLY_LISTINGS = Table(
    "monthly_listings",
    {
        "area_code": "string",
        "month_start": "date",
        "price_rows": "bigint",
        "listing_sketch": "binary",
    },
    key=("area_code", "month_start"),
)

# HyperLogLog with 2**14 buckets has a standard error of 0.8% and takes 8 KB.
_SKETCH_LG_K = 14


def estimate_rent_percentiles(history: History, rank_error: float = 0.002) -> DataFrame:
    """Estimate rent percentiles per date and area. Each is an observed price within ``rank_error`` in rank."""
    rents = with_all_areas_rows(history.where(col("price").isNotNull()).sightings)
    percentiles = percentile_approx(
        "price", [p / 100 for p in PERCENTILES], round(1 / rank_error)
    )
    return rents.groupBy("price_date", "area_code").agg(
        count("*").alias("priced_rows"),
        *(percentiles[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
    )


def build_monthly_sketches(history: History) -> DataFrame:
    """Compute the price row count and a HyperLogLog sketch of listing ids per area and month."""
    return history.sightings.groupBy(
        "area_code", trunc("price_date", "month").alias("month_start")
    ).agg(
        count("*").alias("price_rows"),
        hll_sketch_agg("prop_id", _SKETCH_LG_K).alias("listing_sketch"),
    )


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct listings per area by month, by year and in ``total``."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("total"),
    )
    return (
        with_all_areas_rows(sketches)
        .withColumn("period_label", explode(periods))
        .groupBy("area_code", "period_label")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            hll_sketch_estimate(hll_union_agg("listing_sketch")).alias("listings"),
        )
    )


def find_frequent_ids(cards: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the ``id_text`` values that account for at least ``min_support`` of a search's cards.

    The sketch tracks enough ids to keep the frequency error below a quarter of ``min_support``. Filtering at
    three quarters of ``min_support`` therefore gives no false negatives, but may include ids with
    frequencies as low as half of ``min_support``.
    """
    top_k = expr(
        f"approx_top_k(id_text, {round(2 / min_support)}, {round(25 / min_support)})"
    )
    return (
        cards.where(col("id_text").isNotNull())
        .groupBy("search_id")
        .agg(count("*").alias("search_cards"), top_k.alias("top"))
        .select("search_id", "search_cards", inline("top"))
        .where(col("count") >= 0.75 * min_support * col("search_cards"))
        .select(
            "search_id",
            col("item").alias("id_text"),
            "search_cards",
            col("count").alias("card_estimate"),
        )
    )


def approx_rent_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate rent percentiles, from the 10th to the 90th, per date and area."""
    return estimate_rent_percentiles(History.open(spark, location))


def approx_distinct_listings(spark: SparkSession, location: str) -> DataFrame:
    """Write monthly sketches per area and use them to estimate distinct listing counts."""
    sketch_store = Warehouse(spark, new_scratch_folder(spark, "summaries"))
    with sketch_store.transaction():
        sketch_store.replace(
            MONTHLY_LISTINGS, build_monthly_sketches(History.open(spark, location))
        )
    return estimate_distinct_listings(sketch_store.read(MONTHLY_LISTINGS))


def approx_frequent_listings(spark: SparkSession, location: str) -> DataFrame:
    """Find promoted listings that account for at least 1% of a search's cards, using approximate counts."""
    return find_frequent_ids(TableFolder(spark, location).read(SCRAPED_CARDS))
