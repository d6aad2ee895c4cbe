"""Parse, standardise and match the listing site's inconsistently formatted addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
    upper,
    when,
)

from rentloom.functions import addresses as parts
from rentloom.functions.cards import geocode_request
from rentloom.functions.common import with_pushdown_barrier
from rentloom.functions.geo import postal_area
from rentloom.operators.joins import lookup_join
from rentloom.operators.similarity import find_similar_texts
from rentloom.plans.extract.geocodes import get_first_locations, get_located_responses
from rentloom.session import checkpoint
from rentloom.sources.warehouse import TableCatalog
from rentloom.tables import GEOCODE_PRIMARY, PROPERTIES, SCRAPED_CARDS

_NAMED_PARTS = ("building", "street", "district")
_PARTS = (
    "flat",
    "building",
    "house_number",
    "street",
    "district",
    "postcode",
    "remark",
)


def split_addresses(df: DataFrame) -> DataFrame:
    """Add a column for each ``address`` component, uppercasing codes and expanding abbreviations."""
    text = col("_text")
    name_parts = col("_names")
    street_position = col("_position")
    street = try_element_at(name_parts, street_position)
    building = parts.blank_to_null(
        array_join(F.slice(name_parts, 1, street_position - 1), ", ")
    )
    return (
        df.select("*", with_pushdown_barrier(_text=parts.clean_address(col("address"))))
        .withColumns(
            {"remark": parts.extract_remark(text), "_text": parts.strip_remark(text)}
        )
        .withColumn("_names", parts.extract_name_parts(text))
        .withColumn("_position", parts.find_street_position(name_parts))
        .select(
            *df.columns,
            parts.extract_flat(text).alias("flat"),
            parts.expand_abbreviation(building).alias("building"),
            parts.blank_to_null(
                upper(regexp_extract(street, parts.HOUSE_NUMBER_PATTERN, 1))
            ).alias("house_number"),
            parts.expand_abbreviation(
                regexp_replace(street, parts.HOUSE_NUMBER_PATTERN, "")
            ).alias("street"),
            get(name_parts, street_position).alias("district"),
            parts.extract_postcode(text).alias("postcode"),
            "remark",
        )
    )


def build_standard_addresses(cards: DataFrame, locations: DataFrame) -> DataFrame:
    """Split each distinct address into canonically spelled components and combine them as ``standard_address``.

    The geocoded postcode is used if the parsed postcode is missing or is only a matching area code.
    A missing district is filled with the most frequent district in the same postal area.
    """
    geocoded_postcodes = locations.select(
        "request",
        parts.extract_postcode(parts.clean_address(col("postcode"))).alias("geocoded"),
    )
    parsed_addresses = split_addresses(_distinct_addresses(cards)).join(
        geocoded_postcodes, "request", "left"
    )
    use_geocoded = col("postcode").isNull() | (
        col("postcode") == postal_area(col("geocoded"))
    )
    df = checkpoint(
        parsed_addresses.withColumn(
            "postcode", when(use_geocoded, col("geocoded")).otherwise(col("postcode"))
        ).select("address", *_PARTS, postal_area(col("postcode")).alias("area"))
    )
    spellings = checkpoint(_get_canonical_spellings(df))
    districts = _most_common_per_key(
        df.dropna(subset=["area", "district"]),
        "area",
        initcap("district"),
        "usual_district",
    )
    df = lookup_join(df, checkpoint(districts), ["area"], ["address"])
    df = df.withColumn("district", coalesce("district", "usual_district"))
    for part in _NAMED_PARTS:
        df = lookup_join(
            df.withColumn("lowered", lower(part)), spellings, ["lowered"], ["address"]
        )
        df = df.withColumn(part, coalesce("spelling", initcap(part))).drop("spelling")

    flat = concat(lit("Flat "), "flat")
    street = parts.blank_to_null(concat_ws(" ", "house_number", "street"))
    standard_address = parts.blank_to_null(
        concat_ws(", ", flat, "building", street, "district", "postcode")
    )
    return df.select("address", *_PARTS, standard_address.alias("standard_address"))


def suggest_address_matches(
    cards: DataFrame,
    responses: DataFrame,
    properties: DataFrame,
    threshold: float = 0.7,
) -> DataFrame:
    """Fuzzy match addresses with no geocoded location to stored addresses, omitting those with no match."""
    unlocated_addresses = _distinct_addresses(cards).join(
        get_located_responses(responses).select("request").distinct(),
        "request",
        "left_anti",
    )
    texts, corpus = (
        df.select(col("address").alias("text"))
        for df in (unlocated_addresses, properties)
    )
    return find_similar_texts(texts, corpus, threshold).toDF(
        "address", "matched_address", "similarity"
    )


def standardise_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Split each scraped address into flat, building, house number, street, district and postcode."""
    landing = TableCatalog(spark, location)
    return build_standard_addresses(
        landing.read(SCRAPED_CARDS), get_first_locations(landing)
    )


def match_unlocated_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Fuzzy match scraped addresses that the geocoder could not locate to stored addresses."""
    catalog = TableCatalog(spark, location)
    return suggest_address_matches(
        catalog.read(SCRAPED_CARDS),
        catalog.read(GEOCODE_PRIMARY),
        catalog.read(PROPERTIES),
    )


def _distinct_addresses(cards: DataFrame) -> DataFrame:
    return (
        cards.select("address")
        .dropna()
        .distinct()
        .withColumn("request", geocode_request(col("address")))
    )


def _get_canonical_spellings(df: DataFrame) -> DataFrame:
    """Return the most frequent properly cased ``spelling`` per ``lowered`` name, preserving forms like McAdam."""
    names = df.select(explode(array(*_NAMED_PARTS)).alias("name")).withColumn(
        "lowered", lower("name")
    )
    has_invalid_case = col("name").rlike(r"\A\p{Ll}|\p{Lu}{2}")
    return _most_common_per_key(
        names.where(~has_invalid_case), "lowered", col("name"), "spelling"
    )


def _most_common_per_key(
    df: DataFrame, key: str, value: Column, output_column: str
) -> DataFrame:
    value_counts = df.groupBy(key, value.alias(output_column)).count()
    return value_counts.groupBy(key).agg(
        F.max(struct("count", output_column))[output_column].alias(output_column)
    )
