"""Scrape audits: reconcile scraped data with the store, and check runs against the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    percentile,
    sequence,
    struct,
    weekday,
    when,
)

from rentloom.functions.cards import spelling_key
from rentloom.functions.common import first_matching_condition
from rentloom.plans.extract.cards import (
    get_first_prices,
    get_cards_with_valid_id,
    with_parsed_fields,
    get_cards_with_valid_price,
)
from rentloom.plans.history import get_run_dates
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import PRICES, PROPERTIES, SCRAPED_CARDS

# The scrape runs on Mondays and Fridays; Spark's ``weekday`` counts from 0 on Monday.
SCHEDULED_WEEKDAYS = (0, 4)


def reconcile_prices(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Count listings per landed run whose scraped and stored rents match, differ or exist on one side only."""
    runs = cards.select(col("run_date").alias("price_date")).distinct()
    landed = get_first_prices(get_cards_with_valid_price(cards)).select(
        *PRICES.key, col("price").alias("landed_price")
    )
    stored = prices.where(col("price_date").isin(get_run_dates(runs))).withColumn(
        "is_stored", lit(True)
    )
    is_landed = col("landed_price").isNotNull()
    is_stored = col("is_stored").isNotNull()
    prices_match = col("landed_price").eqNullSafe(col("price"))
    counts = (
        landed.join(stored, list(PRICES.key), "full")
        .groupBy("price_date")
        .agg(
            count_if(is_landed & is_stored & prices_match).alias("same_price"),
            count_if(is_landed & is_stored & ~prices_match).alias("other_price"),
            count_if(~is_stored).alias("only_landed"),
            count_if(~is_landed).alias("only_stored"),
        )
    )
    return runs.join(counts, "price_date", "left").fillna(0)


def find_changed_addresses(cards: DataFrame, properties: DataFrame) -> DataFrame:
    """Return properties whose stored address differs from their latest non-empty scraped address."""
    latest_cards = (
        get_cards_with_valid_id(cards.where(col("address") != ""))
        .groupBy("prop_id")
        .agg(F.max(struct("run_date", "card_id", "address")).alias("card"))
    )
    stored_address = col("address")
    latest_address = col("card.address")
    return (
        properties.join(latest_cards, "prop_id")
        .where(stored_address != latest_address)
        .select(
            "prop_id",
            stored_address.alias("stored_address"),
            latest_address.alias("latest_address"),
            col("card.run_date").alias("last_seen"),
            (spelling_key(stored_address) == spelling_key(latest_address)).alias(
                "spelling_only"
            ),
        )
    )


def find_recurring_listings(cards: DataFrame) -> DataFrame:
    """Return listings that appeared on multiple pages of the same search in one run.

    Aggregating in stages avoids skew: a listing that appears on every page is never counted in a single task.
    """
    total_cards = F.sum("cards").alias("cards")
    return (
        get_cards_with_valid_id(cards)
        .groupBy("prop_id", "run_date", "search_id", "page_no")
        .agg(countDistinct("card_id").alias("cards"))
        .groupBy("prop_id", "run_date", "search_id")
        .agg(count("*").alias("pages"), total_cards)
        .groupBy("prop_id", "run_date")
        .agg(F.max("pages").alias("pages"), total_cards)
        .groupBy("prop_id")
        .agg(
            count_if(col("pages") > 1).alias("featured_runs"),
            count("*").alias("runs_seen"),
            F.max("pages").alias("max_pages"),
            total_cards,
        )
        .where(col("featured_runs") > 0)
    )


def build_run_calendar(
    prices: DataFrame, weekdays: tuple[int, ...] = SCHEDULED_WEEKDAYS
) -> DataFrame:
    """Label each scheduled or actual run date in the price history as ``ok``, ``missed`` or ``extra``."""
    runs = prices.groupBy("price_date").agg(count("*").alias("rows"))
    # An unpartitioned window is safe here because there is only one row per day.
    previous_date = lag("price_date").over(Window.orderBy("price_date"))
    date_range = sequence(coalesce(date_add("previous", 1), "price_date"), "price_date")
    has_run = col("run_date") == col("price_date")
    is_scheduled = weekday("run_date").isin(*weekdays)
    return (
        runs.withColumn("previous", previous_date)
        .withColumn("run_date", explode(date_range))
        .where(has_run | is_scheduled)
        .select(
            "run_date",
            when(~has_run, "missed")
            .when(~is_scheduled, "extra")
            .otherwise("ok")
            .alias("run_status"),
            when(has_run, col("rows")).otherwise(0).alias("price_rows"),
            datediff("run_date", "previous").alias("days_since_previous"),
        )
    )


def check_search_volumes(
    cards: DataFrame, lookback_runs: int = 8, tolerance: float = 2.0
) -> DataFrame:
    """Compare each search's listing count per run with its median over the previous ``lookback_runs`` runs.

    The ``verdict`` is ``low`` or ``high`` beyond a factor of ``tolerance``, and ``first`` for a search's first run.
    """
    lookback_window = (
        Window.partitionBy("search_id")
        .orderBy("run_date")
        .rowsBetween(-lookback_runs, -1)
    )
    volume = col("listings")
    baseline = col("usual_listings")
    rules = {
        "first": baseline.isNull(),
        "low": volume * tolerance < baseline,
        "high": volume > baseline * tolerance,
    }
    return (
        with_parsed_fields(cards)
        .groupBy("search_id", "run_date")
        .agg(countDistinct("prop_id").alias("listings"))
        .withColumn("usual_listings", percentile(volume, 0.5).over(lookback_window))
        .withColumn("verdict", coalesce(first_matching_condition(rules), lit("usual")))
    )


def reconcile_cards_with_store(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile scraped rents with stored rents for each run."""
    catalog = TableCatalog(spark, location)
    return reconcile_prices(catalog.read(SCRAPED_CARDS), catalog.read(PRICES))


def stale_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Find stored addresses that have since changed on the site. Insert-only loads never update them."""
    catalog = TableCatalog(spark, location)
    return find_changed_addresses(catalog.read(SCRAPED_CARDS), catalog.read(PROPERTIES))


def featured_listings(spark: SparkSession, location: str) -> DataFrame:
    """Find featured listings, which repeat across the pages of a search and inflate the raw card counts."""
    return find_recurring_listings(TableCatalog(spark, location).read(SCRAPED_CARDS))


def missed_runs(spark: SparkSession, location: str) -> DataFrame:
    """Report missed and extra runs against the Monday and Friday schedule, with each run's stored row count."""
    return build_run_calendar(TableCatalog(spark, location).read(PRICES))


def search_volume_drift(spark: SparkSession, location: str) -> DataFrame:
    """Compare each search's listing count with its recent runs. A sudden drop suggests a blocked scrape."""
    return check_search_volumes(TableCatalog(spark, location).read(SCRAPED_CARDS))
