"""Parse scraped cards into typed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rentloom.functions.cards import listing_id, monthly_rent
from rentloom.functions.common import with_pushdown_barrier
from rentloom.operators.ranking import keep_first_per_key
from rentloom.sources.folder import TableFolder
from rentloom.tables import SCRAPED_CARDS


def with_parsed_fields(cards: DataFrame) -> DataFrame:
    """Add parsed ``prop_id`` and ``price`` columns, each null where its source text is malformed."""
    return cards.withColumns(
        {
            "prop_id": listing_id(col("id_text")),
            "price": monthly_rent(col("price_text")),
        }
    )


def get_cards_with_valid_id(cards: DataFrame) -> DataFrame:
    """Return cards with a valid listing id, adding ``prop_id``."""
    return cards.select(
        "*", with_pushdown_barrier(prop_id=listing_id(col("id_text")))
    ).where("prop_id IS NOT NULL")


def get_cards_with_valid_price(cards: DataFrame) -> DataFrame:
    """Return cards with a valid listing id and monthly rent, adding ``prop_id`` and ``price``."""
    parsed_cards = get_cards_with_valid_id(cards).select(
        "*", with_pushdown_barrier(price=monthly_rent(col("price_text")))
    )
    return parsed_cards.where("price IS NOT NULL")


def get_first_prices(
    priced_cards: DataFrame, id_columns: tuple[str, ...] = SCRAPED_CARDS.key
) -> DataFrame:
    """Return the first rent per listing and run as ``prop_id``, ``price_date``, ``price`` and the source card's key.

    ``id_columns`` must uniquely identify a card and sort cards in capture order.
    """
    price_observations = priced_cards.select(
        "prop_id", col("run_date").alias("price_date"), "price", *id_columns
    )
    return keep_first_per_key(price_observations, ["prop_id", "price_date"], id_columns)


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Return the first card per listing and run unchanged, with the group's distinct card count in ``copies``."""
    columns = [
        "prop_id",
        "run_date",
        "card_id",
        "search_id",
        "page_no",
        "pos",
        "price_text",
        "address",
    ]
    distinct_cards = get_cards_with_valid_id(cards).select(*columns).distinct()
    return keep_first_per_key(
        distinct_cards, ["prop_id", "run_date"], ["card_id"], copies=count("*")
    )


def parse_cards(spark: SparkSession, location: str) -> DataFrame:
    """Parse each distinct card's listing id and monthly rent as numbers, returning null for malformed text."""
    cards = with_parsed_fields(TableFolder(spark, location).read(SCRAPED_CARDS))
    return cards.select(
        "card_id", "prop_id", col("run_date").alias("price_date"), "price"
    ).distinct()


def dedupe_first_cards(spark: SparkSession, location: str) -> DataFrame:
    """Return one card per listing and run, removing duplicates from featured listings and overlapping searches."""
    return deduplicate_cards(TableFolder(spark, location).read(SCRAPED_CARDS))
