"""Parsing of JSON responses from the two geocoding services.

Bodies are parsed as variants rather than against a fixed schema. This distinguishes numbers from numeric
strings and prevents unexpected data in unused fields from affecting the extracted fields.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rentloom.functions.common import let


class Place(NamedTuple):
    """The geocoding result for an address. Fields missing from the response are null."""

    postcode: Column
    latitude: Column
    longitude: Column


def parse_json_body(spark: SparkSession, body: Column) -> Column:
    """Parse a response body for :func:`primary_place` or :func:`alternate_place`. Return null for invalid JSON.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is wrapped in an
    array with its own hash as a sentinel. The body can't contain that hash, so the sentinel is the second element
    only if the body is exactly one value. Also enables the session setting Spark needs to accept duplicate JSON keys.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(body).cast("string")
    wrapped = try_parse_json(concat(lit("["), body, lit(',"'), sentinel, lit('"]')))
    return let(
        wrapped,
        lambda document: when(
            try_variant_get(document, "$[1]", "string") == sentinel, document
        ),
    )


def primary_place(document: Column) -> Place:
    """Extract the primary geocoder's first result, looking up the postcode by address component type."""
    result_path = "$[0].results[0]"
    components = try_variant_get(
        document,
        f"{result_path}.address_components",
        "array<struct<long_name:string,types:array<string>>>",
    )
    postcode_components = F.filter(
        components, lambda component: get(component["types"], 0).contains("postal_code")
    )
    return Place(
        postcode=get(postcode_components, 0)["long_name"],
        latitude=_extract_number(document, f"{result_path}.geometry.location.lat"),
        longitude=_extract_number(document, f"{result_path}.geometry.location.lng"),
    )


def alternate_place(document: Column) -> Place:
    """Extract the alternate geocoder's first resource, using the coordinates of its first geocode point."""
    resource_path = "$[0].resourceSets[0].resources[0]"
    return Place(
        postcode=try_variant_get(
            document, f"{resource_path}.address.postalCode", "string"
        ),
        latitude=_extract_number(
            document, f"{resource_path}.geocodePoints[0].coordinates[0]"
        ),
        longitude=_extract_number(
            document, f"{resource_path}.geocodePoints[0].coordinates[1]"
        ),
    )


def _extract_number(document: Column, path: str) -> Column:
    # Serializing to JSON preserves the quotes around numeric strings, so they cast to null.
    return to_json(try_variant_get(document, path, "variant")).try_cast("double")
