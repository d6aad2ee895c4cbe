"""Extract listing cards from raw result pages and check crawl completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    transform,
)

from rentloom.functions import html
from rentloom.sources.folder import TableFolder
from rentloom.tables import RESULT_PAGES

# CSS class names and pagination button title used by the listing site.
CARD_CLASS = "l-searchResult"
ANCHOR_CLASS = "propertyCard-anchor"
PRICE_CLASS = "propertyCard-priceValue"
ADDRESS_CLASS = "propertyCard-address"
NEXT_PAGE_TITLE = "Next page"

_CARD_COLUMNS = ("page_id", "pos", "run_date", "id_text", "price_text", "address")


def extract_cards(page_html: Column) -> Column:
    """Parse a page's HTML into an array of card structs: ``pos``, ``id_text``, ``price_text`` and ``address``.

    Extraction is scoped to each card's element, so a missing field is null and is never read from an
    adjacent card.
    """

    def parse_card(card: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("pos"),
            html.extract_first_attribute(card, ANCHOR_CLASS, "id").alias("id_text"),
            html.extract_first_text(card, PRICE_CLASS).alias("price_text"),
            html.extract_first_attribute(card, ADDRESS_CLASS, "title").alias("address"),
        )

    return transform(html.elements(html.tokenize(page_html), CARD_CLASS), parse_card)


def extract_distinct_page_cards(pages: DataFrame) -> DataFrame:
    """Extract the cards from each distinct page. Deduplication runs after extraction, when rows are small."""
    return (
        pages.select("page_id", inline(extract_cards(col("html"))), "run_date")
        .select(*_CARD_COLUMNS)
        .distinct()
    )


def summarise_crawls(pages: DataFrame) -> DataFrame:
    """Return page counts, card counts and a completeness flag for each search and run."""
    tokens = col("tokens")
    fetches = pages.withColumn("tokens", html.tokenize(col("html"))).select(
        "search_id",
        "run_date",
        "page_no",
        "page_id",
        coalesce(
            array_size(html.find_class_positions(tokens, CARD_CLASS)), lit(0)
        ).alias("cards"),
        html.has_disabled_button(tokens, NEXT_PAGE_TITLE).alias("is_last"),
    )
    latest_fetches = fetches.groupBy("search_id", "run_date", "page_no").agg(
        countDistinct("page_id").alias("fetches"),
        max_by("cards", "page_id").alias("cards"),
        max_by("is_last", "page_id").alias("is_last"),
    )
    has_no_gaps = (col("first_page") == 1) & (col("pages_scanned") == col("last_page"))
    return (
        latest_fetches.groupBy("search_id", "run_date")
        .agg(
            F.sum("fetches").alias("fetches"),
            count("*").alias("pages_scanned"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.sum("cards").alias("cards"),
            count_if(col("cards") == 0).alias("empty_pages"),
            max_by("is_last", "page_no").alias("reached_end"),
        )
        .withColumn(
            "complete", col("reached_end") & (col("empty_pages") == 0) & has_no_gaps
        )
        .drop("first_page")
    )


def extract_page_cards(spark: SparkSession, location: str) -> DataFrame:
    """Extract the raw id, price text and address of every card on the landed result pages."""
    return extract_distinct_page_cards(TableFolder(spark, location).read(RESULT_PAGES))


def crawl_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each search in each run was crawled from its first page to its last.

    If a page was fetched more than once, its latest fetch is used.
    """
    return summarise_crawls(TableFolder(spark, location).read(RESULT_PAGES))
