"""Match newly scraped addresses with geocoder responses, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, min_by, when
from pyspark.sql.streaming import StreamingQuery

from rentloom.functions.cards import geocode_request
from rentloom.plans.extract.geocodes import get_located_responses
from rentloom.session import new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.streaming.changelog import ChangeLog
from rentloom.streaming.runner import start_transactional_sink
from rentloom.tables import GEOCODE_PRIMARY, SCRAPED_CARDS, Table

GEOCODE_MATCHES = ChangeLog(
    Table(
        "geocode_matches",
        {
            "request": "string",
            "first_scraped_at": "timestamp_ntz",
            "response_id": "bigint",
            "wait_seconds": "bigint",
        },
        key=("request",),
    )
)


def start_geocode_matches(
    cards: DataFrame,
    responses: DataFrame,
    target: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each scraped request with its first response that contains a location, if any, and the latency.

    A stream-stream join would keep every row in state and fan out the cards of a promoted address
    across its responses. Aggregating the union instead keeps one small state row per request.
    """
    requests = cards.select(
        geocode_request(col("address")).alias("request"), "scraped_at"
    ).dropna()
    located_responses = get_located_responses(responses).select(
        "request", "response_id", "fetched_at"
    )
    latency = greatest("fetched_at", "first_scraped_at") - col("first_scraped_at")
    matches = (
        requests.unionByName(located_responses, allowMissingColumns=True)
        .groupBy("request")
        .agg(
            F.min("scraped_at").alias("first_scraped_at"),
            F.min("response_id").alias("response_id"),
            min_by("fetched_at", "response_id").alias("fetched_at"),
        )
        .where(col("first_scraped_at").isNotNull())
        .withColumn(
            "wait_seconds", when(col("response_id").isNotNull(), latency.cast("bigint"))
        )
    )
    return start_transactional_sink(
        "geocode_matches",
        matches,
        target,
        partial(GEOCODE_MATCHES.upsert, target),
        interval,
    )


def stream_geocode_match(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed cards and geocoder responses into the geocode matches table and return it."""
    landing = TableFolder(spark, location)
    target = Warehouse(spark, new_scratch_folder(spark, "stream"))
    start_geocode_matches(
        landing.stream(SCRAPED_CARDS), landing.stream(GEOCODE_PRIMARY), target
    ).awaitTermination()
    return GEOCODE_MATCHES.read(target)
