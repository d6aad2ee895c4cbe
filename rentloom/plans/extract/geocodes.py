"""Parse locations from landed geocoder responses and join them to cards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, countDistinct, lit, when

from rentloom.functions.cards import address_key, geocode_request, request_key
from rentloom.functions.common import call_succeeded, with_pushdown_barrier, to_decimal
from rentloom.functions.geocodes import (
    Place,
    alternate_place,
    parse_json_body,
    primary_place,
)
from rentloom.operators.joins import lookup_join
from rentloom.operators.ranking import keep_first_per_key
from rentloom.plans.extract.cards import with_parsed_fields
from rentloom.session import checkpoint
from rentloom.sources.folder import TableFolder, TableSource
from rentloom.tables import GEOCODE_ALTERNATE, GEOCODE_PRIMARY, SCRAPED_CARDS, Table


@dataclass(frozen=True)
class Geocoder:
    """A geocoding service with its response landing table and parser."""

    name: str
    responses: Table
    read_place: Callable[[Column], Place]


PRIMARY = Geocoder("primary", GEOCODE_PRIMARY, primary_place)
ALTERNATE = Geocoder("alternate", GEOCODE_ALTERNATE, alternate_place)


def parse_responses(responses: DataFrame, geocoder: Geocoder = PRIMARY) -> DataFrame:
    """Parse each response into an ``outcome`` and, if located, a ``postcode``, ``latitude`` and ``longitude``.

    The outcome is ``failed`` for an unsuccessful call, ``empty`` for a response without two numeric
    coordinates, and ``located`` otherwise. Requires no shuffle and supports streaming DataFrames.
    """
    succeeded = call_succeeded(col("http_status"))
    place = geocoder.read_place(col("document"))
    is_located = col("latitude").isNotNull() & col("longitude").isNotNull()
    return (
        responses.withColumn(
            "document",
            when(succeeded, parse_json_body(responses.sparkSession, col("body"))),
        )
        .select(
            "response_id",
            "request",
            "fetched_at",
            "http_status",
            with_pushdown_barrier(**place._asdict()),
        )
        .select(
            "response_id",
            "request",
            "fetched_at",
            when(is_located, "located")
            .when(succeeded, "empty")
            .otherwise("failed")
            .alias("outcome"),
            *(when(is_located, col(field)).alias(field) for field in Place._fields),
        )
    )


def get_located_responses(
    responses: DataFrame, geocoder: Geocoder = PRIMARY
) -> DataFrame:
    """Return the parsed responses that contain a location."""
    return (
        parse_responses(responses, geocoder)
        .where(col("outcome") == "located")
        .drop("outcome")
    )


def get_first_locations(
    landing: TableSource, geocoders: Sequence[Geocoder] = (PRIMARY,)
) -> DataFrame:
    """Return the earliest location per request from the first of ``geocoders`` that resolved it.

    ``stored_latitude`` and ``stored_longitude`` are the coordinates cast to the store's types, or null on
    overflow. Casting here runs once per address rather than once per card.
    """
    located_responses = (
        get_located_responses(landing.read(geocoder.responses), geocoder).withColumns(
            {"geocoder": lit(geocoder.name), "preference": lit(preference)}
        )
        for preference, geocoder in enumerate(geocoders)
    )
    located_responses = reduce(DataFrame.unionByName, located_responses).drop(
        "fetched_at"
    )
    return keep_first_per_key(
        located_responses, ["request"], ["preference", "response_id"]
    ).select(
        "request",
        "geocoder",
        *Place._fields,
        to_decimal(col("latitude"), 10, 8).alias("stored_latitude"),
        to_decimal(col("longitude"), 11, 8).alias("stored_longitude"),
    )


def build_location_lookup(
    landing: TableSource, geocoders: Sequence[Geocoder] = (PRIMARY,)
) -> DataFrame:
    """Checkpoint the result of :func:`get_first_locations` for reuse across :func:`with_locations` calls."""
    return checkpoint(get_first_locations(landing, geocoders))


def with_locations(
    cards: DataFrame, locations: DataFrame, spread_by: Sequence[str] = SCRAPED_CARDS.key
) -> DataFrame:
    """Left join cards to locations by address, handling key skew from promoted listings."""
    cards = cards.withColumn("key", address_key(col("address")))
    locations = locations.withColumn("key", request_key(col("request"))).drop("request")
    return lookup_join(cards, locations, ["key"], spread_by).drop("key")


def find_unresolved_requests(
    cards: DataFrame, responses: DataFrame, geocoder: Geocoder = PRIMARY
) -> DataFrame:
    """Return the distinct unresolved geocode requests for ``cards``, with their card and attempt counts."""
    request_history = (
        parse_responses(responses, geocoder)
        .groupBy("request")
        .agg(
            countDistinct("response_id").alias("attempts"),
            bool_or(col("outcome") == "located").alias("done"),
        )
    )
    required_requests = (
        cards.where(col("address").isNotNull())
        .groupBy(address_key(col("address")).alias("key"))
        .agg(
            countDistinct("card_id").alias("cards"),
            F.min("run_date").alias("first_run_date"),
        )
        .select(geocode_request(col("key")).alias("request"), "cards", "first_run_date")
    )
    return (
        required_requests.join(request_history, "request", "left")
        .fillna({"attempts": 0, "done": False})
        .where(~col("done"))
        .drop("done")
    )


def parse_geocode_primary(spark: SparkSession, location: str) -> DataFrame:
    """Return the outcome, postcode and coordinates of each distinct response from the primary geocoder."""
    return _distinct_responses(TableFolder(spark, location), PRIMARY)


def parse_geocode_alternate(spark: SparkSession, location: str) -> DataFrame:
    """Return the outcome, postcode and coordinates of each distinct response from the alternate geocoder."""
    return _distinct_responses(TableFolder(spark, location), ALTERNATE)


def listing_frame(spark: SparkSession, location: str) -> DataFrame:
    """Return a denormalised view of a scrape: each distinct card with its id, rent, postcode and coordinates."""
    landing = TableFolder(spark, location)
    cards = with_parsed_fields(landing.read(SCRAPED_CARDS)).select(
        "card_id", "run_date", "prop_id", "price", "address"
    )
    return (
        with_locations(cards, build_location_lookup(landing))
        .select(*cards.columns, *Place._fields)
        .distinct()
    )


def pending_geocode_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return pending requests for the primary geocoder, deduplicated to avoid paying for the same call twice."""
    landing = TableFolder(spark, location)
    return find_unresolved_requests(
        landing.read(SCRAPED_CARDS), landing.read(GEOCODE_PRIMARY)
    )


def _distinct_responses(landing: TableSource, geocoder: Geocoder) -> DataFrame:
    return (
        parse_responses(landing.read(geocoder.responses), geocoder)
        .drop("fetched_at")
        .distinct()
    )
