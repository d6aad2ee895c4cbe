"""Streaming extraction of cards from landed result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from rentloom.plans.extract.pages import extract_cards
from rentloom.session import new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.streaming.copies import deduplicate_stream
from rentloom.streaming.runner import with_trigger
from rentloom.tables import RESULT_PAGES, Table

PAGE_CARDS = Table(
    "page_cards",
    {
        "page_id": "bigint",
        "pos": "int",
        "search_id": "bigint",
        "page_no": "int",
        "run_date": "date",
        "id_text": "string",
        "price_text": "string",
        "address": "string",
    },
    key=("page_id", "pos"),
)


def start_page_cards(
    pages: DataFrame, target: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Append each page's cards to ``page_cards`` exactly once, even if the page is delivered more than once.

    Cards are extracted before deduplication, so no HTML is shuffled and the state store holds only page IDs.
    Spark's file sink makes the appends atomic.
    """
    parsed_pages = pages.withColumn("cards", extract_cards(col("html"))).drop("html")
    cards = PAGE_CARDS.conform(
        deduplicate_stream(parsed_pages, "page_id").select("*", inline("cards"))
    )
    writer = cards.writeStream.format("parquet").option(
        "checkpointLocation", f"{target.location}/_streams/page_cards"
    )
    return with_trigger(writer, interval).start(target.path(PAGE_CARDS))


def stream_page_cards(spark: SparkSession, location: str) -> DataFrame:
    """Stream the landed result pages and return the extracted cards."""
    target = TableFolder(spark, new_scratch_folder(spark, "stream"))
    start_page_cards(
        TableFolder(spark, location).stream(RESULT_PAGES), target
    ).awaitTermination()
    return target.read(PAGE_CARDS)
