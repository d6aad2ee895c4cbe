"""Streaming queries over scraped cards for the latest rent per listing and price drop alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from rentloom.operators.ranking import keep_first_per_key
from rentloom.plans.extract.cards import get_cards_with_valid_price
from rentloom.plans.history import get_run_dates
from rentloom.session import checkpoint, new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.streaming.changelog import ChangeLog
from rentloom.streaming.runner import (
    MAX_FOLDERS,
    start_transactional_sink,
    merge_difference,
)
from rentloom.tables import PRICES, SCRAPED_CARDS, Table

LATEST_LISTINGS = ChangeLog(
    Table(
        "latest_listings",
        {
            "prop_id": "bigint",
            "first_seen": "date",
            "last_seen": "date",
            "price": "int",
            "address": "string",
        },
        key=("prop_id",),
    )
)

# Append-only history of the first known price per listing and run; the row with the lowest card_id is current.
SEEN_PRICES = Table(
    "seen_prices",
    {**PRICES.columns, "card_id": "bigint"},
    key=(*PRICES.key, "card_id"),
    date_column="price_date",
    partitioned=True,
)
PRICE_DROPS = Table(
    "price_drops",
    {
        "prop_id": "bigint",
        "run_date": "date",
        "previous_date": "date",
        "old_price": "int",
        "new_price": "int",
    },
    key=("prop_id", "run_date"),
    date_column="run_date",
    partitioned=True,
)


def start_latest_listings(
    cards: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per listing with its first and last seen dates and the first card of its latest run."""
    recency_key = struct("run_date", bitwise_not("card_id"))
    listings = (
        get_cards_with_valid_price(cards)
        .groupBy("prop_id")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            max_by(struct("price", "address"), recency_key).alias("card"),
        )
        .select("prop_id", "first_seen", "last_seen", "card.*")
    )
    return start_transactional_sink(
        "latest_listings",
        listings,
        target,
        partial(LATEST_LISTINGS.upsert, target),
        interval,
    )


def current_listings(target: Warehouse) -> DataFrame:
    """Return the latest listings with ``is_current``, computed on read to avoid rewriting all rows on each run."""
    listings = LATEST_LISTINGS.read(target)
    return listings.withColumn(
        "is_current", col("last_seen") == listings.agg(F.max("last_seen")).scalar()
    )


def find_price_drops(prices: DataFrame, min_percent: int) -> DataFrame:
    """Return the prices that are at least ``min_percent`` percent below the listing's previous price."""
    listing_window = Window.partitionBy("prop_id").orderBy("price_date")
    return prices.select(
        "prop_id",
        col("price_date").alias("run_date"),
        lag("price_date").over(listing_window).alias("previous_date"),
        lag("price").over(listing_window).alias("old_price"),
        col("price").alias("new_price"),
    ).where(
        col("new_price").cast("bigint") * 100
        <= col("old_price").cast("bigint") * (100 - min_percent)
    )


def start_price_drops(
    cards: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    min_percent: int = 5,
) -> StreamingQuery:
    """Incrementally maintain the price drop alerts table. Zero prices are ignored.

    When a listing's price changes for a run, it is compared again with the previous and next runs, so a late card
    can retract an alert as well as raise one. The streaming state tracks each listing's run dates, so only the
    affected date partitions are read and only changed alerts are written.
    """

    def process_batch(updates: DataFrame) -> None:
        target.append(SEEN_PRICES, updates.where("price_date IS NOT NULL"))
        target.compact(SEEN_PRICES, MAX_FOLDERS)
        run_pairs = checkpoint(_get_affected_run_pairs(updates))
        affected_dates = get_run_dates(
            run_pairs.select(
                explode(array("previous_date", "run_date")).alias("price_date")
            )
        )
        seen_prices = (
            target.read(SEEN_PRICES)
            .where(col("price_date").isin(affected_dates))
            .join(run_pairs, "prop_id", "left_semi")
        )
        partition_filter = col("run_date").isin(affected_dates)
        alert_versions = target.read(PRICE_DROPS).where(
            partition_filter
        ), find_price_drops(
            keep_first_per_key(seen_prices, PRICES.key, ["card_id"]), min_percent
        )
        old_alerts, new_alerts = (
            df.join(run_pairs, list(PRICE_DROPS.key), "left_semi")
            for df in alert_versions
        )
        merge_difference(target, PRICE_DROPS, old_alerts, new_alerts, partition_filter)

    # In addition to one group per listing and run, a group with a null date collects all of the listing's run dates.
    prices = (
        get_cards_with_valid_price(cards)
        .where("price > 0")
        .withColumn("price_date", explode(array("run_date", lit(None))))
    )
    first_prices = prices.groupBy(*PRICES.key).agg(
        F.min("card_id").alias("card_id"),
        min_by("price", "card_id").alias("price"),
        sort_array(collect_set("run_date")).alias("runs"),
    )
    return start_transactional_sink(
        "price_drops", first_prices, target, process_batch, interval
    )


def stream_current_listings(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed cards and return each listing's latest rent and whether it is still active."""
    target = Warehouse(spark, new_scratch_folder(spark, "stream"))
    start_latest_listings(
        TableFolder(spark, location).stream(SCRAPED_CARDS), target
    ).awaitTermination()
    return current_listings(target)


def stream_price_drops(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed cards and return alerts for price drops of 5% or more between consecutive observations."""
    target = Warehouse(spark, new_scratch_folder(spark, "stream"))
    start_price_drops(
        TableFolder(spark, location).stream(SCRAPED_CARDS), target
    ).awaitTermination()
    return target.read(PRICE_DROPS)


def _get_affected_run_pairs(updates: DataFrame) -> DataFrame:
    """Return each listing's consecutive (``previous_date``, ``run_date``) pairs in which either run was updated."""
    listings = updates.groupBy("prop_id").agg(
        collect_list("price_date").alias("changed"),
        max_by("runs", isnull("price_date")).alias("runs"),
    )
    runs = listings.select("*", posexplode("runs").alias("number", "run_date")).where(
        "number > 0"
    )
    run_pairs = runs.withColumn("previous_date", get("runs", col("number") - 1))
    affected_pairs = run_pairs.where(
        arrays_overlap("changed", array("previous_date", "run_date"))
    )
    return affected_pairs.select("prop_id", "previous_date", "run_date")
