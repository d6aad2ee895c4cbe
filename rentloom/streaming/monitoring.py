"""Scraper monitoring: data quality metrics for cards, and sessionization to track search retries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from rentloom.operators.intervals import number_episodes
from rentloom.plans.extract.cards import with_parsed_fields
from rentloom.plans.history import date_partition_filter
from rentloom.session import checkpoint, new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.streaming.copies import deduplicate_stream
from rentloom.streaming.runner import start_transactional_sink, merge, merge_difference
from rentloom.tables import SCRAPED_CARDS, Table

_DEFECT_COLUMNS = dict.fromkeys(("bad_ids", "bad_prices", "no_address"), "bigint")

# These tables are partitioned by day, so a batch reads and rewrites only the partitions it affects.
SEARCH_HEALTH = Table(
    "search_health",
    {
        "window_start": "timestamp_ntz",
        "search_id": "bigint",
        "cards": "bigint",
        **_DEFECT_COLUMNS,
        "day": "date",
    },
    key=("window_start", "search_id"),
    date_column="day",
    partitioned=True,
)
SCRAPE_HEALTH = Table(
    "scrape_health",
    {
        "window_start": "timestamp_ntz",
        "cards": "bigint",
        "searches": "bigint",
        **_DEFECT_COLUMNS,
        "day": "date",
    },
    key=("window_start",),
    date_column="day",
    partitioned=True,
    summary=True,
)
SCRAPE_SESSIONS = Table(
    "scrape_sessions",
    {
        "search_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "run_date": "date",
        "cards": "bigint",
        "last_page": "int",
        "day": "date",
    },
    key=("search_id", "started_at"),
    date_column="day",
    partitioned=True,
)


def start_scrape_health(
    cards: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    window: str = "10 minutes",
) -> StreamingQuery:
    """Count distinct cards and their defects per tumbling window, both per search and overall."""
    defect_flags = with_parsed_fields(cards).select(
        "card_id",
        "search_id",
        "scraped_at",
        col("prop_id").isNull().alias("bad_ids"),
        col("price").isNull().alias("bad_prices"),
        (coalesce("address", lit("")) == "").alias("no_address"),
    )
    search_metrics = (
        deduplicate_stream(defect_flags, "card_id")
        .groupBy(F.window("scraped_at", window), "search_id")
        .agg(
            count("*").alias("cards"),
            *(count_if(name).alias(name) for name in _DEFECT_COLUMNS),
        )
        .withColumns(
            {"window_start": col("window.start"), "day": to_date("window.start")}
        )
    )

    def process_batch(updates: DataFrame) -> None:
        partition_filter = date_partition_filter(updates, "day")
        merge(target, SEARCH_HEALTH, updates, partition_filter)
        totals = (
            target.read(SEARCH_HEALTH)
            .where(partition_filter)
            .groupBy("window_start", "day")
            .agg(
                count("*").alias("searches"),
                *(F.sum(name).alias(name) for name in ("cards", *_DEFECT_COLUMNS)),
            )
            .join(
                updates.select("window_start").distinct(), "window_start", "left_semi"
            )
        )
        merge(target, SCRAPE_HEALTH, checkpoint(totals), partition_filter)

    return start_transactional_sink(
        "scrape_health", search_metrics, target, process_batch, interval
    )


def start_scrape_sessions(
    cards: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each search's cards into scrape attempts, splitting on gaps longer than ``max_gap``.

    Cards in the same tumbling window of length ``max_gap`` always share a session, so each batch is pre-aggregated
    to one partial session per search and window. These are merged with the search's existing sessions, so a late
    card can bridge two of them. Spark's built-in session windows would emit only sessions closed by a watermark.
    Sessions are partitioned by end date, so those that ended well before a batch are pruned from the read.
    """
    projected_cards = cards.select(
        "card_id", "search_id", "scraped_at", "run_date", "page_no"
    )

    def aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
        return sessions.groupBy("search_id", group_key).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("run_date").alias("run_date"),
            F.sum("cards").alias("cards"),
            F.max("last_page").alias("last_page"),
            to_date(F.max("ended_at")).alias("day"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        event_time = col("scraped_at")
        single_card_sessions = batch_df.withColumns(
            {
                "started_at": event_time,
                "ended_at": event_time,
                "cards": lit(1),
                "last_page": col("page_no"),
            }
        )
        window = F.window(event_time, f"{max_gap // timedelta(seconds=1)} seconds")
        partial_sessions = checkpoint(
            SCRAPE_SESSIONS.conform(aggregate_sessions(single_card_sessions, window))
        )
        partition_filter = col("day") >= lit(
            partial_sessions.agg(to_date(F.min("started_at") - lit(max_gap))).first()[0]
        )
        existing_sessions = (
            target.read(SCRAPE_SESSIONS)
            .where(partition_filter)
            .join(partial_sessions.select("search_id"), "search_id", "left_semi")
        )
        unmerged_sessions = existing_sessions.unionByName(partial_sessions)
        sessionized = number_episodes(
            unmerged_sessions,
            ["search_id"],
            "started_at",
            "ended_at",
            max_gap,
            "session",
        )
        merge_difference(
            target,
            SCRAPE_SESSIONS,
            existing_sessions,
            aggregate_sessions(sessionized, col("session")),
            partition_filter,
        )

    return start_transactional_sink(
        "scrape_sessions",
        deduplicate_stream(projected_cards, "card_id"),
        target,
        process_batch,
        interval,
    )


def stream_scrape_health(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed cards and return ten-minute counts of invalid IDs, invalid prices and missing addresses."""
    target = Warehouse(spark, new_scratch_folder(spark, "stream"))
    start_scrape_health(
        TableFolder(spark, location).stream(SCRAPED_CARDS), target
    ).awaitTermination()
    return target.read(SCRAPE_HEALTH).drop("day")


def stream_scrape_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed cards and return each search's scrape sessions, for tracking retries and durations."""
    target = Warehouse(spark, new_scratch_folder(spark, "stream"))
    start_scrape_sessions(
        TableFolder(spark, location).stream(SCRAPED_CARDS), target
    ).awaitTermination()
    return target.read(SCRAPE_SESSIONS).drop("day")
