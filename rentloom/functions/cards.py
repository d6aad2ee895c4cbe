"""Parsing and normalization of a listing card's id, rent and address fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    translate,
    when,
)

# Appended to every address, so that the geocoder doesn't pick a street of the same name elsewhere.
REGION_SUFFIX = ", London, UK"


def listing_id(id_text: Column) -> Column:
    """Parse the numeric id from a string such as ``prop0042``. Return null unless the entire string matches."""
    return when(
        id_text.rlike(r"\Aprop[0-9]{1,18}\z"),
        substring(id_text, 5, 18).try_cast("bigint"),
    )


def monthly_rent(price_text: Column) -> Column:
    """Parse a rent such as ``£1,950 pcm`` into pounds. Return null for weekly rents, pence, ranges, etc."""
    amount = substr(price_text, lit(2), length(price_text) - len("£ pcm"))
    return when(
        price_text.rlike(r"\A£[0-9,]+ pcm\z"), replace(amount, lit(",")).try_cast("int")
    )


def geocode_request(address: Column) -> Column:
    """Build the request string used to geocode an address and to look up its response."""
    return replace(concat(address, lit(REGION_SUFFIX)), lit(" "), lit("%20"))


def address_key(address: Column) -> Column:
    """Build a join key that is equivalent to the geocode request, but shorter and much cheaper to compute."""
    return replace(address, lit("%20"), lit(" "))


def request_key(request: Column) -> Column:
    """Recover the :func:`address_key` from a geocode request, or null if no address could produce the request."""
    decoded = address_key(request)
    key = left(decoded, length(decoded) - len(REGION_SUFFIX))
    return when(geocode_request(key) == request, key)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spelling_key(text: Column) -> Column:
    """Normalize text to lowercase ASCII alphanumerics, so case, spacing and punctuation variants share a key."""
    return lower_ascii(regexp_replace(text, "[^A-Za-z0-9]+", ""))
